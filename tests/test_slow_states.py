"""Welch's test of slow against fast states, against figures worked out by hand."""

import pytest

from ledgerline.plans.delivery import ttest_slow_states

SCHEMA = "customer_state string, delivery_delay_days double, review_score int"


def test_sides_are_pooled_from_their_states(spark):
    rows = [("A", 9.0, 1), ("A", 9.0, 2), ("B", 8.0, 3), ("C", 1.0, 4), ("C", 1.0, 5), ("D", 0.0, 5), ("E", -1.0, 4)]
    got = ttest_slow_states(spark.createDataFrame(rows, SCHEMA)).first()
    assert got.slow_states == ["A", "B"] and (got.n_slow, got.n_fast) == (3, 4)
    assert (got.slow_avg_review, got.fast_avg_review) == (2.0, 4.5)
    assert (got.slow_avg_delay_days, got.fast_avg_delay_days) == (8.5, 0.0)
    # Sample variances 1 and 1/3, so the squared error is 1/3 + 1/12 = 5/12.
    assert got.t_statistic == pytest.approx(-2.5 / (5 / 12) ** 0.5)
    assert got.df == pytest.approx((5 / 12) ** 2 / ((1 / 3) ** 2 / 2 + (1 / 12) ** 2 / 3))


def test_one_state_or_none_gives_no_test(spark):
    one = ttest_slow_states(spark.createDataFrame([("A", 1.0, 4), ("A", 2.0, 5)], SCHEMA)).first()
    assert one.slow_states == ["A"] and one.n_fast == 0 and one.t_statistic is None and one.p_value is None
    none = ttest_slow_states(spark.createDataFrame([], SCHEMA)).first()
    assert none.slow_states == [] and none.n_slow == 0 and none.p_value is None
