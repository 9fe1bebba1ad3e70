from ledgerline.operators.cleaning import exact_mean
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.star import Star
from tests.fixtures import customer, item, order, product, raw_tables


def _star(spark):
    raw = raw_tables(
        spark,
        raw_orders=[
            # o1 extracted twice: the later extract (ISO with fraction, delivered) wins.
            order("o1", "c1", "shipped", "01/05/2016 10:00:00", extracted="2016-01-06 00:00:00"),
            order("o1", "c1", "delivered", "2016-01-05 10:00:00.250", delivered="2016-01-21 12:00:00",
                  estimated="2016-01-20 00:00:00", extracted="2016-01-25 00:00:00"),
            order("o1", "c1", "delivered", "2016-01-05 10:00:00.250", delivered="2016-01-21 12:00:00",
                  estimated="2016-01-20 00:00:00", extracted="2016-01-25 00:00:00"),
            order("o2", "c2", "delivered", "2016-01-01 08:00:00", estimated="2016-01-03 00:00:00"),
            order("o3", "c-unknown", "delivered", "2016-01-02 08:00:00"),
        ],
        raw_customers=[customer("c1", "p1", state=None), customer("c1", "p1", state=None),
                       customer("c2", "p1", state="RJ"), customer("c3", "p2", state=None)],
        raw_order_items=[item("o1", 1, "100.00", "10.00", product="pa"), item("o1", 2, "100.00", "0.00", product="px"),
                         item("o2", 1, "-1.00"), item("o9", 1, "5.00")],
        raw_products=[product("pa"), product("pb", None), product("pc", " TOYS ")],
        raw_product_costs=[("pa", 40.0)],
        raw_sellers=[("s1", 1, None, "SP")],
        raw_payments=[("o1", 1, " Credit Card", 1, 210.0), ("o9", 1, "voucher", 1, 5.0)],
        raw_reviews=[("r1", "o1", 5, None, None, "2016-01-22 00:00:00", "01/23/2016 10:00:00"),
                     ("r2", "o1", 4, None, None, "2016-01-22 00:00:00", "bad"),
                     ("r3", "o9", 3, None, None, "2016-01-22 00:00:00", "2016-01-23 00:00:00")],
    )
    return Star(raw)


def test_fact_orders(spark):
    rows = {r.order_id: r for r in _star(spark).fact_orders.collect()}
    assert set(rows) == {"o1", "o2"}  # o3 has no known customer
    o1, o2 = rows["o1"], rows["o2"]
    assert o1.order_status == "delivered" and o1.customer_unique_id == "p1"
    assert o1.order_purchase_timestamp == dt.datetime(2016, 1, 5, 10, 0, 0, 250000)
    assert o1.delivery_delay_days == 1.5
    assert o1.order_value == Decimal("210.00")
    assert o2.order_value == Decimal("0.00") and o2.delivery_delay_days is None


def test_dim_customer_known_state_wins(spark):
    rows = {r.customer_unique_id: r.customer_state for r in _star(spark).dim_customer.collect()}
    assert rows == {"p1": "RJ", "p2": "Unknown"}


def test_items_cost_margin_and_fk(spark):
    rows = {(r.order_id, r.order_item_id): r for r in _star(spark).fact_order_items.collect()}
    assert set(rows) == {("o1", 1), ("o1", 2)}
    assert rows[("o1", 1)].item_cost == Decimal("40.0000") and rows[("o1", 1)].item_margin == Decimal("60.00")
    assert rows[("o1", 2)].item_cost == Decimal("65.0000") and rows[("o1", 2)].item_margin == Decimal("35.00")


def test_products_median_and_category(spark):
    rows = {r.product_id: r for r in _star(spark).dim_product.collect()}
    assert rows["pb"].product_category_name == "unknown" and rows["pc"].product_category_name == "toys"
    assert rows["pb"].product_cost == Decimal("40.00")


def test_median_even_count(spark):
    raw = raw_tables(spark, raw_products=[product(p) for p in "abcde"],
                     raw_product_costs=[("a", 1.0), ("b", 3.0), ("d", 10.0), ("e", 4.0)])
    costs = {r.product_id: r.product_cost for r in Star(raw).dim_product.collect()}
    assert costs["c"] == Decimal("3.50")


def test_payments_reviews_sellers(spark):
    star = _star(spark)
    pays = star.fact_payments.collect()
    assert [(p.order_id, p.payment_type) for p in pays] == [("o1", "credit_card")]
    assert [r.review_id for r in star.fact_reviews.collect()] == ["r1"]
    assert star.dim_seller.first().seller_city == "unknown"


def test_dim_date(spark):
    raw = raw_tables(spark, raw_orders=[order("o", "c", "delivered", "2016-01-01 10:00:00",
                                              estimated="2016-01-03 00:00:00")],
                     raw_customers=[customer("c", "p")])
    rows = Star(raw).dim_date.orderBy("date_key").collect()
    assert [r.date_key for r in rows] == ["2016-01-01", "2016-01-02", "2016-01-03"]
    assert [r.week_of_year for r in rows] == [53, 53, 53]
    assert [r.is_weekend for r in rows] == [False, True, True]
    assert rows[0].month_name == "January" and rows[0].day_name == "Friday" and rows[0].quarter == 1


def test_cleaning_log(spark):
    log = {r.step: r for r in _star(spark).cleaning_log.collect()}
    assert (log["drop_duplicate_orders"].rows_before, log["drop_duplicate_orders"].rows_after) == (5, 3)
    assert log["drop_duplicate_customers"].affected == 1
    assert log["map_orders_to_customer"].affected == 1
    assert log["drop_invalid_item_values"].affected == 1
    assert log["impute_customer_state"].affected == 2
    assert log["impute_product_category"].affected == 1
    assert log["impute_product_cost"].affected == 2
    assert log["impute_seller_city"].affected == 1
    assert log["finalize_reviews"].rows_after == 1
    assert [r.step_no for r in _star(spark).cleaning_log.orderBy("step_no").collect()] == list(range(1, 10))


def test_quarantine_covers_every_dropped_line(spark):
    from ledgerline.plans.quality import invalid_item_quarantine

    star = _star(spark)
    quarantined = invalid_item_quarantine(star.order_items, star.fact_orders)
    reasons = {(r.order_id, r.order_item_id): r.reason for r in quarantined.collect()}
    assert reasons == {("o2", 1): "negative_price", ("o9", 1): "unknown_order"}
    kept = star.fact_order_items.count()
    assert kept + len(reasons) == star.raw.raw_order_items.count()
    assert quarantined.select("order_id").join(star.fact_order_items, "order_id", "left_semi") \
        .filter(F.col("order_id") == "o1").count() == 0


def test_exact_mean_rounds_once(spark):
    # Mean 0.00499975: rounded to six places first it would become 0.01.
    values = spark.range(40_000).selectExpr("CAST(IF(id < 19999, 0.01, 0) AS DECIMAL(18,2)) AS x")
    assert values.agg(exact_mean("x")).first()[0] == 0
