import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans.analytics import Analytics
from ledgerline.plans.star import Star
from tests.fixtures import customer, item, order, raw_tables


def _analytics(spark, orders, customers, items=()):
    return Analytics(Star(raw_tables(spark, raw_orders=list(orders), raw_customers=list(customers),
                                     raw_order_items=list(items))))


def test_cohort_retention_counts_months_not_orders(spark):
    a = _analytics(
        spark,
        [order("o1", "c1", "delivered", "2016-01-05 00:00:00"), order("o2", "c1", "delivered", "2016-01-20 00:00:00"),
         order("o3", "c1", "delivered", "2016-03-02 00:00:00"), order("o4", "c2", "delivered", "2016-02-10 00:00:00"),
         order("o5", "c2", "canceled", "2016-04-10 00:00:00")],
        [customer("c1", "p1"), customer("c2", "p2")])
    rows = sorted(tuple(r) for r in a.cohort_retention.collect())
    assert rows == [("2016-01", 0, 1, 1, 100.0), ("2016-01", 2, 1, 1, 100.0), ("2016-02", 0, 1, 1, 100.0)]
    head = a.month1_retention_headline.first()
    assert head.n_cohorts == 2 and head.avg_month1_retention_pct is None and head.avg_month1_retention_n_cohorts == 0
    matrix = {r.cohort_month: r for r in a.cohort_matrix.collect()}
    assert matrix["2016-01"].m2 == 100.0 and matrix["2016-01"].m1 is None


def test_at_risk_cutoff_is_strict(spark):
    a = _analytics(
        spark,
        [order("o1", "c1", "delivered", "2016-07-01 00:00:00"), order("o2", "c2", "delivered", "2016-01-03 00:00:00"),
         order("o3", "c3", "delivered", "2016-01-02 00:00:00")],
        [customer("c1", "p1"), customer("c2", "p2"), customer("c3", "p3")],
        [item("o1", 1, "10.00"), item("o2", 1, "20.00"), item("o3", 1, "30.00")])
    base = {r.customer_unique_id: r.recency_days for r in a.rfm_base.collect()}
    assert base == {"p1": 0, "p2": 180, "p3": 181}
    assert [r.customer_unique_id for r in a.at_risk_customers.collect()] == ["p3"]
    summary = a.at_risk_summary.first()
    assert summary.n_at_risk_customers == 1 and summary.at_risk_revenue == Decimal("31.00")
    assert summary.dataset_end_date == dt.date(2016, 7, 1)


def test_prior_month_does_not_bridge_gaps(spark):
    a = _analytics(
        spark,
        [order("o1", "c1", "delivered", "2016-01-05 00:00:00"), order("o2", "c1", "shipped", "2016-03-05 00:00:00"),
         order("o3", "c1", "canceled", "2016-04-05 00:00:00", estimated="2016-05-01 00:00:00")],
        [customer("c1", "p1")],
        [item("o1", 1, "10.00", "0.00"), item("o2", 1, "20.00", "0.00"), item("o3", 1, "30.00", "0.00")])
    rows = {r.month: r for r in a.revenue_month_over_month.collect()}
    assert rows["2016-03"].revenue_prior_month is None and rows["2016-03"].mom_growth is None
    assert rows["2016-04"].revenue_prior_month == Decimal("20.00") and rows["2016-04"].mom_growth == pytest.approx(0.5)
    mtd = {r.date_key: r.revenue_mtd for r in a.revenue_mtd.collect()}
    assert mtd["2016-01-05"] == Decimal("10.00") and mtd["2016-01-31"] == Decimal("10.00")
    assert mtd["2016-02-01"] == Decimal("0.00") and "2016-01-04" not in mtd


def _spenders(spark, amounts):
    orders = [order(f"o{i}", f"c{i}", "delivered", "2016-01-05 00:00:00") for i in range(len(amounts))]
    customers = [customer(f"c{i}", f"p{i}") for i in range(len(amounts))]
    items = [item(f"o{i}", 1, f"{v:.2f}", "0.00") for i, v in enumerate(amounts)]
    return _analytics(spark, orders, customers, items)


def test_gini_extremes(spark):
    assert _spenders(spark, [5, 5, 5, 5]).revenue_gini.first().gini == pytest.approx(0.0)
    assert _spenders(spark, [0, 0, 0, 40]).revenue_gini.first().gini == pytest.approx(0.75)


def test_top_share_and_lorenz(spark):
    a = _spenders(spark, [10, 20, 30, 40, 50, 60, 70, 80, 90, 100])
    shares = {r.top_fraction: (r.k, r.top_share_pct) for r in a.revenue_top_share.collect()}
    assert shares == {0.1: (1, round(100 * 100 / 550, 2)), 0.2: (2, round(100 * 190 / 550, 2))}
    lorenz = sorted(tuple(r) for r in a.lorenz_curve.collect())
    assert len(lorenz) == 10 and lorenz[-1][1:] == (1.0, 1.0) and lorenz[0][2] == pytest.approx(10 / 550)


def test_segments_follow_first_matching_rule(spark):
    from pyspark.sql import functions as F

    from ledgerline.plans.rfm import segment_of

    df = spark.createDataFrame([(4, 4), (4, 3), (3, 1), (2, 3), (2, 2)], "r int, f int")
    got = [r[0] for r in df.select(segment_of(F.col("r"), F.col("f"))).collect()]
    assert got == ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk (was frequent)",
                   "Hibernating / Lost"]


@pytest.mark.parametrize("k,slow", [(1, 1), (2, 1), (3, 1), (21, 10)])
def test_slow_state_split(spark, k, slow):
    from ledgerline.plans.delivery import ttest_slow_states

    rows = [(f"r{s}_{j}", "o", "p", f"S{s:02d}", None, float(s) + j * 0.1, 1 + (s + j) % 5)
            for s in range(k) for j in range(3)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, customer_unique_id string, "
                                     "customer_state string, product_category_name string, "
                                     "delivery_delay_days double, review_score int")
    got = ttest_slow_states(df).first()
    assert len(got.slow_states) == slow and got.n_slow == 3 * slow and got.n_fast == 3 * (k - slow)
    assert got.slow_states == sorted(f"S{s:02d}" for s in range(k - slow, k))
