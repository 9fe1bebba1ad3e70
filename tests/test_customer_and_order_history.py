"""Cross-selling, fulfilment stages, segment moves and revisions, against figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.plans.category import category_cross_sell
from ledgerline.plans.delivery import fulfilment_stages_by_state
from ledgerline.plans.rfm import rfm_segment_migration
from ledgerline.plans.star import Star, order_line_totals
from ledgerline.plans.trends import revenue_revisions
from tests.compare import diff_rows
from tests.fixtures import customer, item, order, product, raw_tables


def test_categories_bought_by_the_same_persons(spark):
    people = {"o1": "a", "o2": "a", "o3": "b", "o4": "c", "o5": "d"}
    star = Star(raw_tables(
        spark, raw_customers=[customer(f"c-{o}", p) for o, p in people.items()],
        raw_orders=[order(o, f"c-{o}", "canceled" if o == "o5" else "delivered", "2016-01-05 10:00:00") for o in people],
        raw_products=[product("p1", "toys"), product("p2", "books")],
        raw_order_items=[item("o1", 1, "5.00", product="p1"), item("o1", 2, "5.00", product="p1"), item("o2", 1, "5.00", product="p2"),
                         item("o3", 1, "5.00", product="p1"), item("o4", 1, "5.00", product="p2"), item("o4", 2, "5.00", product="gone"),
                         item("o5", 1, "5.00", product="p1"), item("o5", 2, "5.00", product="p2")]))
    got = category_cross_sell(star.fact_orders, star.fact_order_items, star.dim_product).collect()
    assert [tuple(r) for r in got] == [("books", "toys", 2, 2, 1, pytest.approx(1 * 3 / 4))]


def test_stages_add_up_to_the_delay(spark):
    stamps = dict(approved="2016-01-02 00:00:00", carrier="2016-01-07 00:00:00", delivered="2016-01-10 12:00:00", estimated="2016-01-09 00:00:00")
    star = Star(raw_tables(
        spark, raw_customers=[customer("c1", "a"), customer("c2", "b"), customer("c3", "b")],
        raw_orders=[order("o1", "c1", "delivered", "2016-01-01 00:00:00", **stamps), order("o2", "c2", "delivered", "01/01/2016 12:00:00", **stamps),
                    order("o3", "c3", "delivered", "2016-01-01 00:00:00")],
        raw_order_items=[item("o1", 1, "-1")]))  # the limit of this line is 2016-01-06, a day before the carrier came
    got = fulfilment_stages_by_state(star.fact_orders, star.raw.raw_order_items, star.dim_customer).collect()
    assert [tuple(r) for r in got] == [("SP", 2, 0.75, 5.0, 3.5, 7.75, 50.0)]
    assert 0.75 + 5.0 + 3.5 - 7.75 == 1.5


def test_customers_move_between_segments(spark):
    day = dt.date(2016, 12, 31)
    # Four customers of old; a and b bought again, e is new.
    rows = [("a", 300, 10), ("b", 290, 10), ("b", 280, 10), ("c", 270, 10), ("d", 180, 10), ("a", 20, 5), ("b", 179, 7), ("e", 0, 1)]
    orders = spark.createDataFrame([(p, "delivered", day - dt.timedelta(ago), Decimal(value)) for p, ago, value in rows],
                                   "customer_unique_id string, order_status string, order_purchase_date date, order_value decimal(18,2)")
    got = rfm_segment_migration(orders).collect()
    assert sum(r.customers for r in got) == 5 and sum(r.revenue_since for r in got) == 13
    new = [r for r in got if r.segment_before == "New"]
    assert len(new) == 1 and (new[0].customers, new[0].revenue_since, new[0].pct_of_before) == (1, 1, 100.0)
    for before in {r.segment_before for r in got}:
        assert sum(r.pct_of_before for r in got if r.segment_before == before) == pytest.approx(100)
    assert rfm_segment_migration(orders.where("false")).count() == 0


def test_later_extracts_restate_months(spark):
    rows = [order("o1", "c1", "shipped", "2016-01-05 10:00:00", extracted="2016-01-31 23:00:00"),
            order("o1", "c1", "delivered", "2016-01-05 10:00:00", extracted="2016-02-10 00:00:00"),
            order("o2", "c1", "delivered", "2016-01-06 10:00:00", extracted="2016-01-20 00:00:00"),
            order("o2", "c1", "canceled", "2016-01-06 10:00:00", extracted="2016-04-01 00:00:00"),
            order("o3", "nobody", "delivered", "2016-01-06 10:00:00", extracted="2016-01-20 00:00:00")]
    star = Star(raw_tables(spark, raw_customers=[customer("c1", "a")], raw_orders=[*rows, rows[1]],
                           raw_order_items=[item("o1", 1, "9.00"), item("o2", 1, "4.00")]))
    got = revenue_revisions(star.raw.raw_orders, star.customer_map, order_line_totals(star.valid_items)).collect()
    assert [tuple(r) for r in got] == [
        ("2016-01", "2016-01", 1, Decimal("5.00"), 1, Decimal("5.00")), ("2016-02", "2016-01", 2, Decimal("15.00"), 1, Decimal("10.00")),
        ("2016-04", "2016-01", 1, Decimal("10.00"), -1, Decimal("-5.00"))]


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_revisions_add_up_to_the_trend(spark, request, folder):
    path = request.getfixturevalue(folder)
    total = jobs.revenue_revisions(spark, path).groupBy("month").agg({"orders_change": "sum", "revenue_change": "sum"}).collect()
    trend = jobs.monthly_trend(spark, path).collect()
    assert not diff_rows([(r["month"], r["sum(orders_change)"], r["sum(revenue_change)"]) for r in total if r["sum(orders_change)"]],
                         [tuple(r) for r in trend])
