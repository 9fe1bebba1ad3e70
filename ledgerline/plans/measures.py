"""The BI model's measures over the star schema, whole and sliced.

Satellites of ``fact_orders`` (lines, reviews) are aggregated to order grain before they meet it,
so a filter context never fans out over two satellites at once, and person-level slices
aggregate orders per person before joining the customer dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.operators.joins import attach_dimension
from ledgerline.operators.scalars import with_scalars
from ledgerline.plans.rfm import AT_RISK_DAYS


def line_totals_per_order(fact_order_items: DataFrame) -> DataFrame:
    """Per order: sums of price, freight and margin over its lines."""
    return fact_order_items.groupBy("order_id").agg(
        F.sum("price").alias("price_sum"), F.sum("freight_value").alias("freight_sum"),
        F.sum("item_margin").alias("margin_sum"))


def review_totals_per_order(fact_reviews: DataFrame) -> DataFrame:
    """Per order: sum and count of its review scores."""
    return fact_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))


def total_line_revenue(fact_order_items: DataFrame) -> DataFrame:
    """One row: price + freight over all lines, all statuses."""
    return fact_order_items.agg(
        F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"))


def kpi_measures(fact_orders: DataFrame, fact_order_items: DataFrame, fact_reviews: DataFrame,
                 dim_customer: DataFrame, rfm_base: DataFrame, cutoff_days: int = AT_RISK_DAYS) -> DataFrame:
    """The headline measures over all data (unrounded)."""
    orders = fact_orders.agg(F.count(F.lit(1)).alias("total_orders"),
                             F.avg("delivery_delay_days").alias("avg_delivery_delay_days"))
    lines = fact_order_items.agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("rev"), F.sum("item_margin").alias("margin"),
        F.sum("price").alias("price"))
    reviews = fact_reviews.agg(F.avg("review_score").alias("avg_review_score"))
    customers = dim_customer.agg(F.count(F.lit(1)).alias("total_customers"))
    risky = F.col("recency_days") > cutoff_days
    risk = rfm_base.agg(F.count_if(risky).alias("at_risk_customers"),
                        F.sum(F.when(risky, F.col("monetary"))).alias("at_risk_revenue"))
    joined = with_scalars(orders, lines, reviews, customers, risk)
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(18,2)")
    return joined.select(
        F.col("total_orders").cast("bigint").alias("total_orders"), rev.alias("total_revenue"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        F.try_divide(rev.cast("double"), F.col("total_orders").cast("double")).alias("avg_order_value"),
        F.coalesce(F.col("margin"), F.lit(0)).cast("decimal(18,2)").alias("total_margin"),
        F.when(F.col("price") != 0, F.col("margin").cast("double") / F.col("price").cast("double")).alias("margin_pct"),
        F.col("avg_review_score").cast("double").alias("avg_review_score"),
        F.col("avg_delivery_delay_days").cast("double").alias("avg_delivery_delay_days"),
        F.col("at_risk_customers").cast("bigint").alias("at_risk_customers"),
        F.try_divide(F.col("at_risk_customers").cast("double"), F.col("total_customers").cast("double"))
        .alias("pct_customers_at_risk"),
        F.coalesce(F.col("at_risk_revenue"), F.lit(0)).cast("decimal(18,2)").alias("at_risk_revenue"))


def measures_by_state(fact_orders: DataFrame, fact_order_items: DataFrame, fact_reviews: DataFrame,
                      dim_customer: DataFrame) -> DataFrame:
    """The order, revenue, margin, review and delay measures per buyer state (unrounded)."""
    orders = (fact_orders.select("order_id", "customer_unique_id", "delivery_delay_days")
              .join(line_totals_per_order(fact_order_items), "order_id", "left")
              .join(review_totals_per_order(fact_reviews), "order_id", "left"))
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("o"), F.sum("price_sum").alias("p"), F.sum("freight_sum").alias("f"),
        F.sum("margin_sum").alias("m"), F.sum("score_sum").alias("ss"), F.sum("score_n").alias("sn"),
        F.sum("delivery_delay_days").alias("ds"), F.count("delivery_delay_days").alias("dn"))
    per_state = (per_person.join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id")
                 .groupBy("customer_state")
                 .agg(*[F.sum(c).alias(c) for c in ("o", "p", "f", "m", "ss", "sn", "ds", "dn")]))
    rev = (F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("f"), F.lit(0))).cast("decimal(18,2)")
    return per_state.select(
        "customer_state", F.col("o").cast("bigint").alias("total_orders"), rev.alias("total_revenue"),
        F.try_divide(rev.cast("double"), F.col("o").cast("double")).alias("avg_order_value"),
        F.coalesce(F.col("m"), F.lit(0)).cast("decimal(18,2)").alias("total_margin"),
        F.when(F.col("p") != 0, F.col("m").cast("double") / F.col("p").cast("double")).alias("margin_pct"),
        F.try_divide(F.col("ss").cast("double"), F.col("sn").cast("double")).alias("avg_review_score"),
        F.try_divide(F.col("ds"), F.col("dn").cast("double")).alias("avg_delivery_delay_days"),
    ).orderBy("customer_state")


def _measure_columns(o: str, p: str, f: str, m: str, ss: str, sn: str, ds: str, dn: str) -> list:
    """Order, revenue, margin, review and delay measures from additive partial sums."""
    rev = (F.coalesce(F.col(p), F.lit(0)) + F.coalesce(F.col(f), F.lit(0))).cast("decimal(18,2)")
    return [F.col(o).cast("bigint").alias("total_orders"), rev.alias("total_revenue"),
            F.try_divide(rev.cast("double"), F.col(o).cast("double")).alias("avg_order_value"),
            F.coalesce(F.col(m), F.lit(0)).cast("decimal(18,2)").alias("total_margin"),
            F.when(F.col(p) != 0, F.col(m).cast("double") / F.col(p).cast("double")).alias("margin_pct"),
            F.try_divide(F.col(ss).cast("double"), F.col(sn).cast("double")).alias("avg_review_score"),
            F.try_divide(F.col(ds).cast("double"), F.col(dn).cast("double")).alias("avg_delivery_delay_days")]


def measures_by_month(fact_orders: DataFrame, fact_order_items: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """The headline measures per purchase month (``yyyy-MM``), every order status, unrounded.

    Lines and reviews are summed to order grain first, so each order meets one row of each
    satellite; the month group-by then combines map-side over a handful of keys."""
    orders = (fact_orders.filter(F.col("order_purchase_date").isNotNull())
              .select("order_id", month_key("order_purchase_date").alias("month"), "delivery_delay_days")
              .join(line_totals_per_order(fact_order_items), "order_id", "left")
              .join(review_totals_per_order(fact_reviews), "order_id", "left"))
    per_month = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("o"), F.sum("price_sum").alias("p"), F.sum("freight_sum").alias("f"),
        F.sum("margin_sum").alias("m"), F.sum("score_sum").alias("ss"), F.sum("score_n").alias("sn"),
        F.sum("delivery_delay_days").alias("ds"), F.count("delivery_delay_days").alias("dn"))
    return per_month.select("month", *_measure_columns("o", "p", "f", "m", "ss", "sn", "ds", "dn")).orderBy("month")


def measures_by_seller_state(fact_orders: DataFrame, fact_order_items: DataFrame, fact_reviews: DataFrame,
                             dim_seller: DataFrame) -> DataFrame:
    """The measures per seller state, through the seller relationship of the model.

    An order counts once in every seller state it has a line from; revenue and margin are those
    of the lines sold from that state, and the order's delay and reviews count once per state.
    Lines whose seller is missing from the dimension form the NULL state, so no line is lost.
    Lines are first summed to (order, seller state), so the join to orders and reviews stays at
    order grain and a dominant state is combined map-side before its shuffle."""
    lines = (attach_dimension(fact_order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "item_margin"),
                              dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
             .groupBy("order_id", "seller_state")
             .agg(F.sum("price").alias("price_sum"), F.sum("freight_value").alias("freight_sum"),
                  F.sum("item_margin").alias("margin_sum")))
    rows = (lines.join(fact_orders.select("order_id", "delivery_delay_days"), "order_id")
            .join(review_totals_per_order(fact_reviews), "order_id", "left"))
    per_state = rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("o"), F.sum("price_sum").alias("p"), F.sum("freight_sum").alias("f"),
        F.sum("margin_sum").alias("m"), F.sum("score_sum").alias("ss"), F.sum("score_n").alias("sn"),
        F.sum("delivery_delay_days").alias("ds"), F.count("delivery_delay_days").alias("dn"))
    return per_state.select("seller_state", *_measure_columns("o", "p", "f", "m", "ss", "sn", "ds", "dn")) \
        .orderBy("seller_state")


def customer_orders_history(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per person of the customer dimension: orders, delivered orders, lifetime value (all
    statuses) and first / last purchase date; persons without orders keep zeros and NULL dates."""
    per_person = fact_orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.sum("order_value").alias("lifetime_value"), F.min("order_purchase_date").alias("first_purchase_date"),
        F.max("order_purchase_date").alias("last_purchase_date"))
    return dim_customer.select("customer_unique_id", "customer_state").join(per_person, "customer_unique_id", "left") \
        .select("customer_unique_id", "customer_state",
                F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
                F.coalesce("lifetime_value", F.lit(0)).cast("decimal(18,2)").alias("lifetime_value"),
                "first_purchase_date", "last_purchase_date")


def dataset_overview(fact_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_seller: DataFrame) -> DataFrame:
    """Headline sizes of the clean data: orders, customers, delivered revenue and date range."""
    delivered = F.col("order_status") == "delivered"
    orders = fact_orders.agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(delivered).alias("delivered_orders"),
        F.count_distinct(F.when(delivered, F.col("customer_unique_id"))).alias("customers_with_delivered_order"),
        F.sum(F.when(delivered, F.col("order_value"))).alias("delivered_revenue"),
        F.min("order_purchase_date").alias("first_purchase_date"),
        F.max("order_purchase_date").alias("last_purchase_date"))
    dims = [dim_customer.agg(F.count(F.lit(1)).alias("total_customers")),
            dim_product.agg(F.count(F.lit(1)).alias("n_products")),
            dim_seller.agg(F.count(F.lit(1)).alias("n_sellers"))]
    return with_scalars(orders, *dims).select(
        F.col("total_orders").cast("bigint"), F.col("delivered_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"), F.col("customers_with_delivered_order").cast("bigint"),
        F.coalesce("delivered_revenue", F.lit(0)).cast("decimal(18,2)").alias("delivered_revenue"),
        F.col("n_products").cast("bigint"), F.col("n_sellers").cast("bigint"),
        "first_purchase_date", "last_purchase_date")
