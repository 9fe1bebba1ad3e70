"""Reference SQL (DuckDB dialect) for the queries whose result is exact.

Written independently of the Spark plans as a check on them: window functions over the whole
table, plain joins, no distributed tricks. Each query is one statement over the raw tables
registered as views under their own names (``raw_orders`` ...): the shared ``STAR_SCHEMA_CTES``
rebuild the star schema, then a query-specific tail selects the result. Queries with p-values,
sampling or approximate counts have no entry.
"""

from __future__ import annotations

from ledgerline.sources.raw import RAW_SCHEMAS


def _ts(col: str) -> str:
    """DuckDB expression parsing a mixed ISO / US timestamp text column (else NULL)."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
        f"THEN try_strptime(left({t}, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(left(rpad("
        f"regexp_extract({t}, '\\.(\\d+)$', 1), 6, '0'), 6) AS BIGINT)) "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S') END")


def _money(col: str) -> str:
    """DuckDB expression parsing money text into DECIMAL(18,2) (else NULL)."""
    t = f"trim(replace(regexp_replace({col}, '[Rr]\\$', '', 'g'), ',', ''))"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


_ORDER_TS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date")

STAR_SCHEMA_CTES = f"""
WITH o_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
    order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
    order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
  FROM raw_orders),
o_dedup AS (SELECT * EXCLUDE (rn) FROM o_ranked WHERE rn = 1),
c_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id DESC NULLS LAST,
    customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) AS rn
  FROM raw_customers),
customers AS (SELECT * EXCLUDE (rn) FROM c_ranked WHERE rn = 1),
dim_customer AS (
  SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix FROM (
    SELECT customer_unique_id, customer_city, coalesce(customer_state, 'Unknown') AS customer_state,
      customer_zip_code_prefix,
      row_number() OVER (PARTITION BY customer_unique_id
                         ORDER BY coalesce(customer_state, 'Unknown') = 'Unknown', customer_id) AS rn
    FROM customers) WHERE rn = 1),
pcost AS (SELECT product_id, CAST(round(product_cost, 2) AS DECIMAL(18,2)) AS catalogue_cost FROM raw_product_costs),
pjoin AS (SELECT p.*, c.catalogue_cost FROM raw_products p LEFT JOIN pcost c USING (product_id)),
cost_ranked AS (
  SELECT catalogue_cost, row_number() OVER (ORDER BY catalogue_cost) AS r, count(*) OVER () AS n
  FROM pjoin WHERE catalogue_cost IS NOT NULL),
cost_median AS (
  SELECT CASE WHEN count(*) = 1 THEN max(catalogue_cost)
              ELSE CAST(sum(catalogue_cost) * 0.5 AS DECIMAL(18,2)) END AS median
  FROM cost_ranked WHERE r IN ((n + 1) // 2, (n + 2) // 2)),
dim_product AS (
  SELECT product_id,
    CASE WHEN lower(trim(product_category_name)) IS NULL OR lower(trim(product_category_name)) = ''
         THEN 'unknown' ELSE lower(trim(product_category_name)) END AS product_category_name,
    CAST(product_weight_g AS DOUBLE) AS product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    CAST(coalesce(catalogue_cost, (SELECT median FROM cost_median)) AS DECIMAL(18,2)) AS product_cost
  FROM pjoin),
dim_seller AS (
  SELECT seller_id, coalesce(seller_city, 'unknown') AS seller_city, seller_state, seller_zip_code_prefix
  FROM raw_sellers),
items_parsed AS (SELECT *, {_money('price')} AS p, {_money('freight_value')} AS f FROM raw_order_items),
items_valid AS (
  SELECT order_id, order_item_id, product_id, seller_id, p AS price, f AS freight_value
  FROM items_parsed WHERE p >= 0 AND f >= 0),
line_totals AS (
  SELECT order_id, sum(price + freight_value) AS v, count(*) AS n_lines FROM items_valid GROUP BY order_id),
orders_parsed AS (
  SELECT o.order_id, c.customer_unique_id, o.order_status,
    {', '.join(f'{_ts("o." + c)} AS {c}' for c in _ORDER_TS)}, l.v, l.n_lines
  FROM o_dedup o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN line_totals l ON o.order_id = l.order_id),
orders_with_lines AS (
  SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp,
    CAST(order_purchase_timestamp AS DATE) AS order_purchase_date, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS DOUBLE)
      / 86400000000.0 AS delivery_delay_days,
    CAST(coalesce(v, 0) AS DECIMAL(18,2)) AS order_value, coalesce(n_lines, 0) AS n_lines
  FROM orders_parsed),
fact_orders AS (SELECT * EXCLUDE (n_lines) FROM orders_with_lines),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
    coalesce(CAST(d.product_cost AS DECIMAL(20,4)), CAST(CAST(i.price AS DECIMAL(20,4)) * 0.65 AS DECIMAL(20,4)))
      AS item_cost,
    CAST(round(i.price - coalesce(CAST(d.product_cost AS DECIMAL(20,4)),
                                  CAST(CAST(i.price AS DECIMAL(20,4)) * 0.65 AS DECIMAL(20,4))), 2) AS DECIMAL(18,2))
      AS item_margin
  FROM items_valid i LEFT JOIN dim_product d ON i.product_id = d.product_id
  WHERE i.order_id IN (SELECT order_id FROM fact_orders)),
fact_payments AS (
  SELECT order_id, payment_sequential, regexp_replace(lower(trim(payment_type)), '\\s+', '_', 'g') AS payment_type,
    payment_installments, CAST(round(payment_value, 2) AS DECIMAL(18,2)) AS payment_value
  FROM raw_payments WHERE order_id IN (SELECT order_id FROM fact_orders)),
fact_reviews AS (
  SELECT * FROM (
    SELECT review_id, order_id, review_score, {_ts('review_creation_date')} AS review_creation_date,
      {_ts('review_answer_timestamp')} AS review_answer_timestamp
    FROM raw_reviews WHERE order_id IN (SELECT order_id FROM fact_orders))
  WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL),
date_bounds AS (
  SELECT min(order_purchase_date) AS lo, max(CAST(order_estimated_delivery_date AS DATE)) AS hi FROM fact_orders),
dim_date AS (
  SELECT strftime(d, '%Y-%m-%d') AS date_key, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month_number,
    strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_name, CAST(weekofyear(d) AS INT) AS week_of_year,
    dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INT) AS quarter
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM date_bounds)),
delivered AS (SELECT * FROM fact_orders WHERE order_status = 'delivered' AND order_purchase_date IS NOT NULL),
rfm_base AS (
  SELECT customer_unique_id, max(order_purchase_date) AS last_order_date, count(*) AS frequency,
    CAST(sum(order_value) AS DECIMAL(18,2)) AS monetary,
    CAST(date_diff('day', max(order_purchase_date), (SELECT max(order_purchase_date) FROM delivered)) AS INT)
      AS recency_days
  FROM delivered GROUP BY customer_unique_id),
rfm_pos AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) AS r_pos,
    row_number() OVER (ORDER BY frequency, customer_unique_id) AS f_pos,
    row_number() OVER (ORDER BY monetary, customer_unique_id) AS m_pos,
    ntile(4) OVER (ORDER BY recency_days DESC, customer_unique_id) AS r_nt,
    ntile(4) OVER (ORDER BY frequency, customer_unique_id) AS f_nt,
    ntile(4) OVER (ORDER BY monetary, customer_unique_id) AS m_nt,
    count(*) OVER () AS n
  FROM rfm_base),
rfm_scores AS (
  SELECT customer_unique_id, last_order_date, frequency, monetary, recency_days,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (r_pos - 1) + n - 2) // (n - 1)) END AS INT) AS r_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (f_pos - 1) + n - 2) // (n - 1)) END AS INT) AS f_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (m_pos - 1) + n - 2) // (n - 1)) END AS INT) AS m_score
  FROM rfm_pos),
rfm_segments AS (
  SELECT s.*, CAST(r_score + f_score + m_score AS INT) AS rfm_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
         WHEN r_score >= 3 THEN 'Potential Loyalists'
         WHEN f_score >= 3 THEN 'At Risk (was frequent)'
         ELSE 'Hibernating / Lost' END AS segment,
    c.customer_state
  FROM rfm_scores s LEFT JOIN dim_customer c USING (customer_unique_id)),
first_buy AS (SELECT customer_unique_id, min(order_purchase_date) AS f FROM delivered GROUP BY 1),
cohort_active AS (
  SELECT DISTINCT d.customer_unique_id, strftime(fb.f, '%Y-%m') AS cohort_month,
    (year(d.order_purchase_date) - year(fb.f)) * 12 + month(d.order_purchase_date) - month(fb.f) AS month_index
  FROM delivered d JOIN first_buy fb USING (customer_unique_id)),
cohort_counts AS (
  SELECT cohort_month, month_index, count(*) AS active_customers FROM cohort_active GROUP BY 1, 2),
cohort_retention AS (
  SELECT c.cohort_month, CAST(c.month_index AS INT) AS month_index, c.active_customers,
    z.active_customers AS cohort_customers, round(100.0 * c.active_customers / z.active_customers, 2) AS retention_pct
  FROM cohort_counts c JOIN cohort_counts z ON z.cohort_month = c.cohort_month AND z.month_index = 0),
dominant AS (
  SELECT order_id, order_item_id, price, product_category_name FROM (
    SELECT i.order_id, i.order_item_id, i.price, d.product_category_name,
      row_number() OVER (PARTITION BY i.order_id ORDER BY i.price DESC, i.order_item_id) AS rn
    FROM fact_order_items i LEFT JOIN dim_product d ON i.product_id = d.product_id) WHERE rn = 1),
review_rows AS (
  SELECT r.review_id, o.order_id, o.customer_unique_id, c.customer_state, dm.product_category_name,
    o.delivery_delay_days, r.review_score
  FROM fact_orders o JOIN fact_reviews r ON o.order_id = r.order_id
    LEFT JOIN dominant dm ON o.order_id = dm.order_id
    LEFT JOIN dim_customer c ON o.customer_unique_id = c.customer_unique_id
  WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL AND r.review_score IS NOT NULL
    AND c.customer_state IS NOT NULL),
category_summary AS (
  SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank,
    CAST(rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS INT) AS margin_pct_rank
  FROM (
    SELECT d.product_category_name, count(*) AS items_sold, CAST(sum(i.price) AS DECIMAL(18,2)) AS revenue,
      CAST(sum(i.item_margin) AS DECIMAL(18,2)) AS total_margin,
      CASE WHEN sum(i.price) <> 0
           THEN round(100.0 * CAST(sum(i.item_margin) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE), 2) END AS margin_pct
    FROM fact_order_items i JOIN dim_product d ON i.product_id = d.product_id GROUP BY 1))
"""

# Query-specific tails, appended to STAR_SCHEMA_CTES.
_TAILS: dict[str, str] = {
    "clean_orders": "SELECT * FROM fact_orders",
    "build_dim_customer": "SELECT * FROM dim_customer",
    "build_dim_product": "SELECT * FROM dim_product",
    "build_dim_seller": "SELECT * FROM dim_seller",
    "build_dim_date": "SELECT * FROM dim_date",
    "clean_order_items": "SELECT * FROM fact_order_items",
    "clean_payments": "SELECT * FROM fact_payments",
    "clean_reviews": "SELECT * FROM fact_reviews",
    "star_schema_load": """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews""",
    "cleaning_log": """
, steps AS (
  SELECT 1 AS step_no, 'drop_duplicate_orders' AS step, (SELECT count(*) FROM raw_orders) AS rows_before,
    (SELECT count(*) FROM o_dedup) AS rows_after, NULL AS filled
  UNION ALL SELECT 2, 'drop_duplicate_customers', (SELECT count(*) FROM raw_customers),
    (SELECT count(*) FROM customers), NULL
  UNION ALL SELECT 3, 'map_orders_to_customer', (SELECT count(*) FROM o_dedup), (SELECT count(*) FROM fact_orders), NULL
  UNION ALL SELECT 4, 'drop_invalid_item_values', (SELECT count(*) FROM raw_order_items),
    (SELECT count(*) FROM items_valid), NULL
  UNION ALL SELECT 5, 'impute_customer_state', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers),
    (SELECT count(*) FROM customers WHERE customer_state IS NULL)
  UNION ALL SELECT 6, 'impute_product_category', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM raw_products),
    (SELECT count(*) FROM raw_products WHERE trim(product_category_name) IS NULL OR trim(product_category_name) = '')
  UNION ALL SELECT 7, 'impute_product_cost', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM raw_products),
    (SELECT count(*) FROM pjoin WHERE catalogue_cost IS NULL)
  UNION ALL SELECT 8, 'impute_seller_city', (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM raw_sellers),
    (SELECT count(*) FROM raw_sellers WHERE seller_city IS NULL)
  UNION ALL SELECT 9, 'finalize_reviews', (SELECT count(*) FROM raw_reviews), (SELECT count(*) FROM fact_reviews), NULL)
SELECT step_no, step, rows_before, rows_after, coalesce(filled, rows_before - rows_after) AS affected,
  round(100.0 * coalesce(filled, rows_before - rows_after) / rows_before, 2) AS pct
FROM steps""",
    "rfm_base": "SELECT * FROM rfm_base",
    "rfm_scores": "SELECT *, CAST(r_score + f_score + m_score AS INT) AS rfm_score FROM rfm_scores",
    "rfm_scores_ntile": """
SELECT customer_unique_id, recency_days, frequency, monetary, CAST(r_nt AS INT) AS r_score, CAST(f_nt AS INT) AS f_score,
  CAST(m_nt AS INT) AS m_score, CAST(r_nt + f_nt + m_nt AS INT) AS rfm_score FROM rfm_pos""",
    "rfm_segments": "SELECT * FROM rfm_segments",
    "rfm_segment_summary": """
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(18,2)) AS total_revenue,
  round(CAST(avg(monetary) AS DOUBLE), 2) AS avg_monetary, round(avg(frequency), 2) AS avg_frequency,
  round(avg(recency_days), 2) AS avg_recency_days,
  round(100.0 * CAST(sum(monetary) AS DOUBLE) / CAST((SELECT sum(monetary) FROM rfm_segments) AS DOUBLE), 2)
    AS pct_of_revenue,
  round(100.0 * count(*) / (SELECT count(*) FROM rfm_segments), 2) AS pct_of_customers
FROM rfm_segments GROUP BY segment""",
    "revenue_top_share": """
, ranked AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS rk FROM rfm_base),
tot AS (SELECT count(*) AS n, sum(monetary) AS t FROM rfm_base),
fr AS (SELECT * FROM (VALUES (CAST(0.10 AS DECIMAL(4,2))), (CAST(0.20 AS DECIMAL(4,2)))) v(p)),
ks AS (SELECT p, CAST(greatest(1, round_even(n * p, 0)) AS BIGINT) AS k, t FROM fr, tot)
SELECT CAST(p AS DOUBLE) AS top_fraction, k,
  round(100.0 * CAST((SELECT sum(monetary) FROM ranked WHERE rk <= k) AS DOUBLE) / CAST(t AS DOUBLE), 2)
    AS top_share_pct
FROM ks""",
    "revenue_gini": """
, ranked AS (SELECT monetary, row_number() OVER (ORDER BY monetary, customer_unique_id) AS i FROM rfm_base)
SELECT count(*) AS n_customers, CAST(sum(monetary) AS DECIMAL(18,2)) AS total_revenue,
  2.0 * CAST(sum(i * monetary) AS DOUBLE) / (count(*) * CAST(sum(monetary) AS DOUBLE))
    - (count(*) + 1.0) / count(*) AS gini
FROM ranked""",
    "lorenz_curve": """
, ord AS (
  SELECT row_number() OVER w AS i, sum(monetary) OVER (w ROWS UNBOUNDED PRECEDING) AS c,
    count(*) OVER () AS n, sum(monetary) OVER () AS t
  FROM rfm_base WINDOW w AS (ORDER BY monetary, customer_unique_id)),
stepped AS (SELECT *, greatest(1, n // 100) AS step FROM ord)
SELECT CAST((i - 1) // step AS INT) AS point_no, i / n AS x, CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS y
FROM stepped WHERE (i - 1) % step = 0""",
    "customer_revenue_pareto": """
, p AS (
  SELECT customer_unique_id, monetary AS total_revenue, rank() OVER (ORDER BY monetary DESC) AS rk,
    count(*) OVER () AS n, sum(monetary) OVER () AS g,
    sum(monetary) OVER (ORDER BY monetary DESC, customer_unique_id ROWS UNBOUNDED PRECEDING) AS run,
    row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS rn
  FROM rfm_base)
SELECT customer_unique_id, total_revenue,
  CASE WHEN n <= 1 THEN 0.0 ELSE round(100.0 * (rk - 1) / (n - 1), 2) END AS pct_of_customers_above,
  round(100.0 * CAST(run AS DOUBLE) / CAST(g AS DOUBLE), 2) AS cum_pct_of_revenue
FROM p WHERE rn <= 20""",
    "at_risk_customers": """
SELECT customer_unique_id, last_order_date, recency_days, frequency, monetary, segment
FROM rfm_segments WHERE recency_days > 180""",
    "at_risk_summary": """
SELECT 180 AS cutoff_days, max(last_order_date) AS dataset_end_date,
  count(*) FILTER (WHERE recency_days > 180) AS n_at_risk_customers,
  round(100.0 * count(*) FILTER (WHERE recency_days > 180) / count(*), 2) AS pct_of_customers_at_risk,
  CAST(coalesce(sum(monetary) FILTER (WHERE recency_days > 180), 0) AS DECIMAL(18,2)) AS at_risk_revenue,
  round(100.0 * CAST(coalesce(sum(monetary) FILTER (WHERE recency_days > 180), 0) AS DOUBLE)
        / CAST(sum(monetary) AS DOUBLE), 2) AS pct_of_revenue_at_risk,
  CAST(sum(monetary) AS DECIMAL(18,2)) AS total_revenue
FROM rfm_base""",
    "segment_by_state": """
SELECT customer_state, segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(18,2)) AS revenue,
  avg(recency_days) AS avg_recency_days
FROM rfm_segments GROUP BY 1, 2""",
    "top_segment_revenue_pct": """
, champ AS (SELECT count(*) AS champions_customers,
                   CAST(coalesce(sum(monetary), 0) AS DECIMAL(18,2)) AS champions_revenue
            FROM rfm_segments WHERE segment = 'Champions'),
tot AS (SELECT CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(18,2)) AS total_revenue FROM fact_order_items)
SELECT champions_customers, champions_revenue, total_revenue,
  CASE WHEN total_revenue <> 0 THEN CAST(champions_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
    AS top_segment_revenue_pct
FROM champ, tot""",
    "rfm_top_spenders": """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS INT) AS position, customer_unique_id,
  recency_days, frequency, monetary, CAST(r_nt AS INT) AS r_score, CAST(f_nt AS INT) AS f_score,
  CAST(m_nt AS INT) AS m_score
FROM rfm_pos QUALIFY position <= 20""",
    "longest_inactive_customers": """
SELECT CAST(row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) AS INT) AS position,
  customer_unique_id, last_order_date, monetary AS lifetime_value, recency_days AS days_since_last_order,
  CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS is_at_risk
FROM rfm_base QUALIFY position <= 20""",
    "customer_first_month": """
SELECT customer_unique_id, strftime(min(order_purchase_date), '%Y-%m') AS cohort_month,
  min(order_purchase_date) AS first_purchase_date, count(*) AS delivered_orders
FROM delivered GROUP BY 1""",
    "cohort_retention": "SELECT * FROM cohort_retention",
    "cohort_matrix": "SELECT cohort_month, max(cohort_customers) AS cohort_customers, "
                     + ", ".join(f"max(retention_pct) FILTER (WHERE month_index = {i}) AS m{i}" for i in range(13))
                     + " FROM cohort_retention GROUP BY 1",
    "cohort_curve": """
SELECT month_index, count(*) AS n_cohorts, round(avg(retention_pct), 2) AS avg_retention_pct
FROM cohort_retention WHERE month_index <= 8 GROUP BY 1 HAVING count(*) >= 5""",
    "month1_retention_headline": """
SELECT count(DISTINCT cohort_month) AS n_cohorts,
  round(avg(retention_pct) FILTER (WHERE month_index = 1), 2) AS avg_month1_retention_pct,
  count(*) FILTER (WHERE month_index = 1) AS avg_month1_retention_n_cohorts
FROM cohort_retention""",
    "monthly_trend": """
SELECT strftime(order_purchase_date, '%Y-%m') AS month, count(*) AS orders,
  CAST(sum(order_value) AS DECIMAL(18,2)) AS revenue
FROM delivered GROUP BY 1""",
    "revenue_mtd": """
, daily AS (
  SELECT strftime(o.order_purchase_date, '%Y-%m-%d') AS date_key, sum(i.price + i.freight_value) AS rev
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  WHERE o.order_purchase_date IS NOT NULL GROUP BY 1)
SELECT d.date_key, CAST(coalesce(rev, 0) AS DECIMAL(18,2)) AS day_revenue,
  CAST(sum(coalesce(rev, 0)) OVER (PARTITION BY left(d.date_key, 7) ORDER BY d.date_key ROWS UNBOUNDED PRECEDING)
       AS DECIMAL(18,2)) AS revenue_mtd
FROM dim_date d LEFT JOIN daily ON d.date_key = daily.date_key""",
    "revenue_month_over_month": """
, m AS (
  SELECT strftime(o.order_purchase_date, '%Y-%m') AS month, sum(i.price + i.freight_value) AS revenue
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  WHERE o.order_purchase_date IS NOT NULL GROUP BY 1)
SELECT a.month, CAST(a.revenue AS DECIMAL(18,2)) AS revenue, CAST(b.revenue AS DECIMAL(18,2)) AS revenue_prior_month,
  CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
       THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS mom_growth
FROM m a LEFT JOIN m b ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""",
    "order_status_by_month": """
SELECT strftime(order_purchase_date, '%Y-%m') AS month, order_status, count(*) AS orders
FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2""",
    "measures_by_quarter": """
, per_order AS (
  SELECT o.order_id, o.order_purchase_date, sum(i.price + i.freight_value) AS rev
  FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year(order_purchase_date) AS INT) AS year, CAST(quarter(order_purchase_date) AS INT) AS quarter,
  count(*) AS total_orders, CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(sum(rev), 0) AS DOUBLE) / count(*) AS avg_order_value
FROM per_order GROUP BY 1, 2""",
    "orders_by_weekday": """
, per_order AS (
  SELECT o.order_id, o.order_purchase_date, sum(i.price + i.freight_value) AS rev
  FROM fact_orders o LEFT JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT d.day_name, d.is_weekend, count(*) AS total_orders, CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) AS total_revenue
FROM per_order p JOIN dim_date d ON d.date_key = strftime(p.order_purchase_date, '%Y-%m-%d') GROUP BY 1, 2""",
    "dataset_overview": """
SELECT (SELECT count(*) FROM fact_orders) AS total_orders,
  (SELECT count(*) FROM fact_orders WHERE order_status = 'delivered') AS delivered_orders,
  (SELECT count(*) FROM dim_customer) AS total_customers,
  (SELECT count(DISTINCT customer_unique_id) FROM fact_orders WHERE order_status = 'delivered')
    AS customers_with_delivered_order,
  (SELECT CAST(coalesce(sum(order_value), 0) AS DECIMAL(18,2)) FROM fact_orders WHERE order_status = 'delivered')
    AS delivered_revenue,
  (SELECT count(*) FROM dim_product) AS n_products, (SELECT count(*) FROM dim_seller) AS n_sellers,
  (SELECT min(order_purchase_date) FROM fact_orders) AS first_purchase_date,
  (SELECT max(order_purchase_date) FROM fact_orders) AS last_purchase_date""",
    "kpi_measures": """
, k AS (
  SELECT (SELECT count(*) FROM fact_orders) AS total_orders,
    (SELECT CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(18,2)) FROM fact_order_items) AS total_revenue,
    (SELECT count(*) FROM dim_customer) AS total_customers,
    (SELECT CAST(coalesce(sum(item_margin), 0) AS DECIMAL(18,2)) FROM fact_order_items) AS total_margin,
    (SELECT sum(price) FROM fact_order_items) AS price_sum,
    (SELECT avg(review_score) FROM fact_reviews) AS avg_review_score,
    (SELECT avg(delivery_delay_days) FROM fact_orders) AS avg_delivery_delay_days,
    (SELECT count(*) FROM rfm_base WHERE recency_days > 180) AS at_risk_customers,
    (SELECT CAST(coalesce(sum(monetary), 0) AS DECIMAL(18,2)) FROM rfm_base WHERE recency_days > 180)
      AS at_risk_revenue)
SELECT total_orders, total_revenue, total_customers,
  CASE WHEN total_orders <> 0 THEN CAST(total_revenue AS DOUBLE) / total_orders END AS avg_order_value,
  total_margin, CASE WHEN price_sum <> 0 THEN CAST(total_margin AS DOUBLE) / CAST(price_sum AS DOUBLE) END
    AS margin_pct,
  avg_review_score, avg_delivery_delay_days, at_risk_customers,
  CASE WHEN total_customers <> 0 THEN at_risk_customers / total_customers END AS pct_customers_at_risk,
  at_risk_revenue
FROM k""",
    "measures_by_state": """
, o AS (SELECT f.*, c.customer_state FROM fact_orders f JOIN dim_customer c USING (customer_unique_id)),
ord AS (SELECT customer_state, count(*) AS total_orders, avg(delivery_delay_days) AS avg_delivery_delay_days
        FROM o GROUP BY 1),
lin AS (SELECT o.customer_state, sum(i.price + i.freight_value) AS rev, sum(i.item_margin) AS margin,
               sum(i.price) AS price_sum
        FROM fact_order_items i JOIN o ON i.order_id = o.order_id GROUP BY 1),
rev AS (SELECT o.customer_state, avg(r.review_score) AS avg_review_score
        FROM fact_reviews r JOIN o ON r.order_id = o.order_id GROUP BY 1)
SELECT ord.customer_state, total_orders, CAST(coalesce(lin.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(lin.rev, 0) AS DOUBLE) / total_orders AS avg_order_value,
  CAST(coalesce(lin.margin, 0) AS DECIMAL(18,2)) AS total_margin,
  CASE WHEN lin.price_sum <> 0 THEN CAST(lin.margin AS DOUBLE) / CAST(lin.price_sum AS DOUBLE) END AS margin_pct,
  rev.avg_review_score, avg_delivery_delay_days
FROM ord LEFT JOIN lin USING (customer_state) LEFT JOIN rev USING (customer_state)""",
    "measures_by_category": """
SELECT d.product_category_name, count(DISTINCT i.order_id) AS orders,
  CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(i.item_margin) AS DECIMAL(18,2)) AS total_margin,
  CASE WHEN sum(i.price) <> 0 THEN CAST(sum(i.item_margin) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END AS margin_pct
FROM fact_order_items i JOIN dim_product d ON i.product_id = d.product_id GROUP BY 1""",
    "customer_orders_history": """
SELECT c.customer_unique_id, c.customer_state, count(o.order_id) AS orders,
  count(o.order_id) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
  CAST(coalesce(sum(o.order_value), 0) AS DECIMAL(18,2)) AS lifetime_value,
  min(o.order_purchase_date) AS first_purchase_date, max(o.order_purchase_date) AS last_purchase_date
FROM dim_customer c LEFT JOIN fact_orders o ON c.customer_unique_id = o.customer_unique_id GROUP BY 1, 2""",
    "category_summary": "SELECT * FROM category_summary",
    "category_headline": """
SELECT count(*) AS n_categories,
  arg_min(product_category_name, (-revenue, product_category_name)) AS top_revenue_category,
  max(revenue) AS top_revenue_amount,
  arg_min(product_category_name, (-margin_pct, product_category_name)) FILTER (WHERE margin_pct IS NOT NULL)
    AS best_margin_category,
  max(margin_pct) AS best_margin_pct,
  arg_min(product_category_name, (margin_pct, product_category_name)) FILTER (WHERE margin_pct IS NOT NULL)
    AS worst_margin_category,
  min(margin_pct) AS worst_margin_pct,
  round(100.0 * CAST(sum(total_margin) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE), 2) AS overall_margin_pct
FROM category_summary""",
    "top_categories": """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name) AS INT) AS position,
  product_category_name, revenue, total_margin, margin_pct
FROM category_summary QUALIFY position <= 10""",
    "dominant_category_per_order": "SELECT * FROM dominant",
    "order_review_dataset": "SELECT * FROM review_rows",
    "delay_demeaned_orders": """
SELECT review_id, customer_state,
  delivery_delay_days - avg(delivery_delay_days) OVER (PARTITION BY customer_state) AS delay_demeaned,
  review_score - avg(review_score) OVER (PARTITION BY customer_state) AS score_demeaned
FROM review_rows""",
    "state_delay_review": """
SELECT customer_state, count(*) AS orders, round(avg(delivery_delay_days), 2) AS avg_delivery_delay_days,
  round(avg(review_score), 2) AS avg_review_score
FROM review_rows GROUP BY 1""",
    "review_by_dominant_category": """
SELECT product_category_name, count(*) AS reviews, round(avg(delivery_delay_days), 2) AS avg_delivery_delay_days,
  round(avg(review_score), 2) AS avg_review_score
FROM review_rows GROUP BY 1""",
    "seller_delivery_performance": """
, so AS (SELECT DISTINCT i.seller_id, o.order_id, o.delivery_delay_days FROM fact_order_items i
         JOIN fact_orders o ON i.order_id = o.order_id WHERE o.order_status = 'delivered'),
sc AS (SELECT so.seller_id, avg(r.review_score) AS score FROM so JOIN fact_reviews r ON r.order_id = so.order_id GROUP BY 1),
pe AS (SELECT seller_id, count(*) AS n, 100.0 * count(*) FILTER (delivery_delay_days > 0) / nullif(count(delivery_delay_days), 0) AS late
       FROM so GROUP BY 1)
SELECT s.seller_id, coalesce(pe.n, 0) AS delivered_orders, pe.late AS late_pct, sc.score AS avg_review_score
FROM dim_seller s LEFT JOIN pe ON s.seller_id = pe.seller_id LEFT JOIN sc ON s.seller_id = sc.seller_id""",
    "measures_by_product_category_month": """
SELECT p.product_category_name, strftime(o.order_purchase_date, '%Y-%m') AS month,
  CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(i.item_margin) AS DECIMAL(18,2)) AS total_margin,
  CAST(sum(i.item_margin) AS DOUBLE) / nullif(CAST(sum(i.price) AS DOUBLE), 0) AS margin_pct
FROM fact_order_items i JOIN dim_product p ON i.product_id = p.product_id JOIN fact_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_date IS NOT NULL GROUP BY 1, 2""",
    "measures_by_month": """
, om AS (SELECT order_id, strftime(order_purchase_date, '%Y-%m') AS month, delivery_delay_days
         FROM fact_orders WHERE order_purchase_date IS NOT NULL),
ord AS (SELECT month, count(*) AS total_orders, avg(delivery_delay_days) AS avg_delay FROM om GROUP BY 1),
lin AS (SELECT om.month, sum(i.price + i.freight_value) AS rev, sum(i.item_margin) AS margin, sum(i.price) AS price_sum
        FROM fact_order_items i JOIN om ON i.order_id = om.order_id GROUP BY 1),
rev AS (SELECT om.month, avg(r.review_score) AS avg_score FROM fact_reviews r JOIN om ON r.order_id = om.order_id
        GROUP BY 1)
SELECT ord.month, total_orders, CAST(coalesce(lin.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(lin.rev, 0) AS DOUBLE) / total_orders AS avg_order_value,
  CAST(coalesce(lin.margin, 0) AS DECIMAL(18,2)) AS total_margin,
  CASE WHEN lin.price_sum <> 0 THEN CAST(lin.margin AS DOUBLE) / CAST(lin.price_sum AS DOUBLE) END AS margin_pct,
  rev.avg_score AS avg_review_score, ord.avg_delay AS avg_delivery_delay_days
FROM ord LEFT JOIN lin USING (month) LEFT JOIN rev USING (month)""",
    "measures_by_seller_state": """
, ls AS (SELECT i.order_id, s.seller_state, i.price, i.freight_value, i.item_margin
         FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
           LEFT JOIN dim_seller s ON i.seller_id = s.seller_id),
os AS (SELECT DISTINCT order_id, seller_state FROM ls),
ord AS (SELECT os.seller_state, count(*) AS total_orders, avg(o.delivery_delay_days) AS avg_delay
        FROM os JOIN fact_orders o ON os.order_id = o.order_id GROUP BY 1),
lin AS (SELECT seller_state, sum(price + freight_value) AS rev, sum(item_margin) AS margin, sum(price) AS price_sum
        FROM ls GROUP BY 1),
rev AS (SELECT os.seller_state, avg(r.review_score) AS avg_score
        FROM os JOIN fact_reviews r ON os.order_id = r.order_id GROUP BY 1)
SELECT ord.seller_state, total_orders, CAST(coalesce(lin.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(lin.rev, 0) AS DOUBLE) / total_orders AS avg_order_value,
  CAST(coalesce(lin.margin, 0) AS DECIMAL(18,2)) AS total_margin,
  CASE WHEN lin.price_sum <> 0 THEN CAST(lin.margin AS DOUBLE) / CAST(lin.price_sum AS DOUBLE) END AS margin_pct,
  rev.avg_score AS avg_review_score, ord.avg_delay AS avg_delivery_delay_days
FROM ord LEFT JOIN lin ON ord.seller_state IS NOT DISTINCT FROM lin.seller_state
  LEFT JOIN rev ON ord.seller_state IS NOT DISTINCT FROM rev.seller_state""",
    "state_delay_review_sql": """
SELECT c.customer_state, count(*) AS delivered_orders, round(avg(o.delivery_delay_days), 2) AS avg_delivery_delay_days,
  round(avg(r.review_score), 2) AS avg_review_score
FROM fact_orders o JOIN dim_customer c ON o.customer_unique_id = c.customer_unique_id
  JOIN fact_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' GROUP BY 1""",
    "late_delivery_share_by_state": """
SELECT c.customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE o.delivery_delay_days > 0) AS late_orders,
  100.0 * count(*) FILTER (WHERE o.delivery_delay_days > 0) / count(*) AS late_pct
FROM fact_orders o JOIN dim_customer c ON o.customer_unique_id = c.customer_unique_id
WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL GROUP BY 1""",
    "primary_payment_per_order": """
SELECT order_id, payment_sequential, payment_type, payment_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential) AS rn
  FROM fact_payments) WHERE rn = 1""",
    "payment_summary": """
SELECT *, CAST(rank() OVER (ORDER BY avg_payment_value DESC) AS INT) AS value_rank FROM (
  SELECT payment_type, count(DISTINCT order_id) AS orders, round(avg(payment_value), 2) AS avg_payment_value,
    round(avg(payment_installments), 2) AS avg_installments
  FROM fact_payments GROUP BY 1)""",
    "payment_reconciliation": """
SELECT * FROM (
  SELECT o.order_id, o.order_value, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
    CAST(coalesce(p.paid, 0) - o.order_value AS DECIMAL(18,2)) AS difference
  FROM fact_orders o LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM fact_payments GROUP BY 1) p
    ON o.order_id = p.order_id)
WHERE difference <> 0""",
    "seller_revenue_ranking": """
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank FROM (
  SELECT i.seller_id, s.seller_state, count(*) AS lines, CAST(sum(i.price) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(i.freight_value) AS DECIMAL(18,2)) AS freight, CAST(sum(i.item_margin) AS DECIMAL(18,2)) AS margin
  FROM fact_order_items i LEFT JOIN dim_seller s ON i.seller_id = s.seller_id GROUP BY 1, 2)""",
    "dq_review_score_range": """
SELECT review_score, count(*) AS review_count FROM fact_reviews
WHERE review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5 GROUP BY 1""",
    "dq_category_domain": "SELECT product_category_name, count(*) AS products FROM dim_product GROUP BY 1",
    "dq_payment_type_domain": """
SELECT payment_type, count(*) AS payments,
  payment_type IN ('credit_card', 'bank_transfer', 'voucher', 'debit_card', 'wallet') AS known
FROM fact_payments GROUP BY 1""",
    "invalid_item_quarantine": """
SELECT order_id, order_item_id, price, freight_value, reason FROM (
  SELECT i.*, CASE WHEN i.p IS NULL THEN 'unparseable_price' WHEN i.f IS NULL THEN 'unparseable_freight'
                   WHEN i.p < 0 THEN 'negative_price' WHEN i.f < 0 THEN 'negative_freight'
                   WHEN i.order_id NOT IN (SELECT order_id FROM fact_orders) THEN 'unknown_order' END AS reason
  FROM items_parsed i) WHERE reason IS NOT NULL""",
}


def _dq_primary_keys() -> str:
    from ledgerline.plans.quality import PRIMARY_KEYS

    parts = []
    for table, keys in PRIMARY_KEYS.items():
        cols = ", ".join(keys)
        null_any = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT {cols} FROM {table} GROUP BY {cols} HAVING count(*) > 1)) AS duplicate_keys, "
            f"(SELECT count(*) FROM {table} WHERE {null_any}) AS null_keys")
    return ("SELECT *, duplicate_keys = 0 AND null_keys = 0 AS passed FROM ("
            + " UNION ALL ".join(parts) + ")")


def _dq_not_null() -> str:
    from ledgerline.plans.quality import NOT_NULL_COLUMNS

    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
             f"FROM {t}" for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    return "SELECT *, null_count = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


def _dq_foreign_keys() -> str:
    from ledgerline.plans.quality import FOREIGN_KEYS

    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphan = f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        parts.append(f"SELECT '{child}.{col}' AS child, '{parent}.{pcol}' AS parent, "
                     f"count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
                     f"count(DISTINCT {col}) FILTER (WHERE {orphan}) AS distinct_orphans FROM {child}")
    return "SELECT *, orphan_rows = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


def _raw_null_profile() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            c = field.name
            missing = f"{c} IS NULL OR trim({c}) = ''" if field.dataType.simpleString() == "string" else f"{c} IS NULL"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {missing}) AS missing FROM {table}")
    return ("SELECT *, round(100.0 * missing / rows, 2) AS pct_missing FROM ("
            + " UNION ALL ".join(parts) + ")")


def _unparseable_timestamps() -> str:
    from ledgerline.plans.quality import RAW_TIMESTAMP_COLUMNS

    parts = []
    for table, c in RAW_TIMESTAMP_COLUMNS:
        t = f"trim({c})"
        iso = (f"(regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
               f"AND try_strptime(left({t}, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
        us = (f"(regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
              f"AND try_strptime({t}, '%m/%d/%Y %H:%M:%S') IS NOT NULL)")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {t} = '') AS blanks, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} <> '' AND NOT coalesce({iso}, false) "
            f"AND NOT coalesce({us}, false)) AS unparseable, "
            f"count(*) FILTER (WHERE coalesce({us}, false)) AS us_format, "
            f"count(*) FILTER (WHERE coalesce({iso}, false)) AS iso_format FROM {table}")
    return " UNION ALL ".join(parts)


def query_sql(name: str) -> str:
    """The complete reference statement of one query."""
    if name == "dq_primary_keys":
        tail = _dq_primary_keys()
    elif name == "dq_not_null":
        tail = _dq_not_null()
    elif name == "dq_foreign_keys":
        tail = _dq_foreign_keys()
    elif name == "raw_null_profile":
        return _raw_null_profile()
    elif name == "unparseable_timestamps":
        return _unparseable_timestamps()
    else:
        tail = _TAILS[name]
    return STAR_SCHEMA_CTES + tail.lstrip("\n")


REFERENCE_QUERIES: tuple[str, ...] = (*_TAILS, "dq_primary_keys", "dq_not_null", "dq_foreign_keys",
                                      "raw_null_profile", "unparseable_timestamps")


def all_queries() -> dict[str, str]:
    """Reference statements by query name."""
    return {name: query_sql(name) for name in REFERENCE_QUERIES}
