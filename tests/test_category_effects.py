"""Delay and score per category, against figures worked out by hand."""

import pytest

from ledgerline.plans.delivery import delay_effect_by_category, delay_review_regression

SCHEMA = "product_category_name string, customer_state string, delivery_delay_days double, review_score int"


def test_effect_of_delay_within_and_across_states(spark):
    # Within each state a day costs one point; state B is later by 2 days and lower by 1 point.
    rows = [("toys", "A", -1.0, 5), ("toys", "A", 0.0, 4), ("toys", "A", 1.0, 3),
            ("toys", "B", 1.0, 4), ("toys", "B", 2.0, 3), ("toys", "B", 3.0, 2),
            (None, "A", 9.0, 1)]
    got = delay_effect_by_category(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.product_category_name for r in got] == ["toys"] and got[0].n == 6
    # Centred sums: 4 and -4 within states; 10 and -7 over all rows.
    assert got[0].state_slope == pytest.approx(-1.0) and got[0].pooled_slope == pytest.approx(-0.7)
    assert got[0].confound_pct == pytest.approx(-30.0)
    assert got[0].state_p_value is None  # the line leaves no residual
    assert got[0].late_gap == pytest.approx(3.0 - 4.5)
    assert got[0].state_f == pytest.approx(1.5) and 0 < got[0].state_f_p_value < 1 and 0 < got[0].late_p_value < 1


def test_too_few_rows_or_no_variation_give_null(spark):
    rows = [("one", "A", 1.0, 5), ("flat", "A", 2.0, 3), ("flat", "A", 2.0, 3), ("flat", "B", -1.0, 3), ("flat", "B", -1.0, 3)]
    got = {r.product_category_name: r for r in delay_effect_by_category(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got["one"])[1:] == (1, *[None] * 8)
    assert got["flat"].pooled_slope == 0.0 and got["flat"].late_gap == 0.0
    assert [got["flat"][k] for k in ("state_slope", "state_p_value", "confound_pct", "late_p_value", "state_f", "state_f_p_value")] == [None] * 6


def test_one_category_equals_the_regression_over_all_rows(spark):
    rows = [("toys", "ABC"[i % 3], (i * 7 % 11) - 4.5, 1 + i * i % 5) for i in range(60)]
    data = spark.createDataFrame(rows, SCHEMA)
    got = delay_effect_by_category(data).first()
    want = {r.model: r for r in delay_review_regression(data).collect()}
    assert got.pooled_slope == pytest.approx(want["pooled"].slope)
    assert got.state_slope == pytest.approx(want["state_fixed_effects"].slope)
    assert got.state_p_value == pytest.approx(want["state_fixed_effects"].p_value)
    assert got.confound_pct == pytest.approx(want["pooled"].confound_pct)
