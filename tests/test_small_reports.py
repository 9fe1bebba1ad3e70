"""Variance tests and the scatter chart, against figures worked out by hand."""

from decimal import Decimal

import pytest

from ledgerline.plans.category import anova_price_by_category
from ledgerline.plans.delivery import delay_demeaned_orders, delay_review_regression, delay_review_scatter, regression_line_ends
from ledgerline.plans.payments import anova_order_value_by_payment_type


def test_price_variance_by_category(spark):
    lines = [(f"o{k}", 1, product, Decimal(price)) for k, (product, price) in enumerate([("a", 1), ("a", 2), ("b", 3), ("b", 3), ("b", 6), ("c", 100)])]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string, price decimal(18,2)")
    products = spark.createDataFrame([("a", "toys"), ("b", "lamps"), ("c", "bikes")], "product_id string, product_category_name string")
    got = anova_price_by_category(items, products).first()
    # Toys 1 and 2, lamps 3, 3 and 6 about the mean 3; the only bike takes no part in the test.
    between, within = 2 * 1.5**2 + 3 * 1.0**2, 0.5 + 6.0
    assert got.f_statistic == pytest.approx(between / (within / 3)) and 0 < got.p_value < 1 and got.n_groups == 2
    assert tuple(got)[3:] == ("bikes", 100.0, "toys", 1.5)


def test_value_variance_by_payment_type(spark):
    orders = spark.createDataFrame([(f"o{k}", Decimal(v)) for k, v in enumerate([10, 20, 30, 50])], "order_id string, order_value decimal(18,2)")
    primary = spark.createDataFrame([("o0", "wallet"), ("o1", "wallet"), ("o2", "voucher"), ("o3", "voucher")], "order_id string, payment_type string")
    rows = {r.payment_type: r for r in anova_order_value_by_payment_type(orders, primary).collect()}
    assert rows.keys() == {"wallet", "voucher"}
    assert all(r.f_statistic == pytest.approx(625 / (250 / 2)) for r in rows.values())


def test_scatter_and_line_of_demeaned_scores(spark):
    rows = [(f"r{k}", "AB"[k % 2], float(k) + 50 * (k % 2), 5 - k // 4) for k in range(16)]
    data = spark.createDataFrame(rows, "review_id string, customer_state string, delivery_delay_days double, review_score int")
    demeaned = delay_demeaned_orders(data)
    points = {r.review_id: (r.delay_demeaned, r.score_demeaned) for r in delay_review_scatter(demeaned).collect()}
    assert len(points) == 16 and points["r0"] == (-7.0, 1.5) and points["r1"] == (-7.0, 1.5)
    few = [tuple(r) for r in delay_review_scatter(demeaned, points=5).collect()]
    assert len(few) == 5 and few == [tuple(r) for r in delay_review_scatter(demeaned.repartition(3), points=5).collect()]
    regression = delay_review_regression(data)
    slope = regression.where("model = 'state_fixed_effects'").first().slope
    assert {r.end: (r.x, r.y) for r in regression_line_ends(demeaned, regression).collect()} == {
        "min": (-7.0, pytest.approx(-7 * slope)), "max": (7.0, pytest.approx(7 * slope))}
