import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.stats import (anova_from_moments, f_upper_p_value, fixed_effects_regress, group_moments,
                                        beta_lower_tail, linregress, t_two_sided_p_value)


def test_incomplete_beta_known_values():
    assert beta_lower_tail(1.0, 1.0, 0.3, 0.7) == pytest.approx(0.3)
    assert beta_lower_tail(2.0, 3.0, 0.4, 0.6) == pytest.approx(0.5248, abs=1e-4)
    assert t_two_sided_p_value(2.0, 10) == pytest.approx(0.07339, abs=1e-5)
    assert t_two_sided_p_value(0.0, 5) == pytest.approx(1.0)
    assert f_upper_p_value(1.484, 3, 30105) == pytest.approx(0.2166, abs=2e-4)
    assert f_upper_p_value(269.0, 3, 30105) < 1e-100


def _points(spark, n=200, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice("ABC")
        x = rnd.uniform(-5, 5) + {"A": 0, "B": 3, "C": -2}[g]
        y = 0.5 * x + {"A": 1, "B": -1, "C": 2}[g] + rnd.gauss(0, 1)
        rows.append((g, x, y))
    return rows, spark.createDataFrame(rows, "g string, x double, y double")


def _ols(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    syy = sum((y - my) ** 2 for y in ys)
    slope = sxy / sxx
    r = sxy / math.sqrt(sxx * syy)
    return slope, my - slope * mx, r


def test_linregress_matches_formulas(spark):
    rows, df = _points(spark)
    slope, intercept, r = _ols([x for _, x, _ in rows], [y for _, _, y in rows])
    got = linregress(df, "x", "y").first()
    assert got.slope == pytest.approx(slope) and got.intercept == pytest.approx(intercept)
    assert got.r == pytest.approx(r) and got.df == len(rows) - 2
    assert 0 <= got.p_value <= 1


def test_fixed_effects_equals_explicit_demeaning(spark):
    rows, df = _points(spark)
    means = {}
    for g in "ABC":
        gx = [x for gg, x, _ in rows if gg == g]
        gy = [y for gg, _, y in rows if gg == g]
        means[g] = (sum(gx) / len(gx), sum(gy) / len(gy))
    slope, _, r = _ols([x - means[g][0] for g, x, _ in rows], [y - means[g][1] for g, _, y in rows])
    got = fixed_effects_regress(df, "x", "y", "g").first()
    assert got.slope == pytest.approx(slope) and got.r == pytest.approx(r) and got.intercept == 0.0


def test_two_group_anova_is_pooled_t_squared(spark):
    a, b = [1.0, 2.0, 4.0, 7.0], [3.0, 5.0, 6.0, 9.0, 10.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "g string, v double")
    got = anova_from_moments(group_moments(df, "v", "g")).first()
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    sp = (sum((v - ma) ** 2 for v in a) + sum((v - mb) ** 2 for v in b)) / (len(a) + len(b) - 2)
    t = (ma - mb) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert got.f_statistic == pytest.approx(t * t)
    assert got.p_value == pytest.approx(t_two_sided_p_value(t, len(a) + len(b) - 2))
    assert got.n_groups == 2


def test_anova_ignores_singleton_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 4.0), ("b", 6.0), ("c", 100.0)],
                               "g string, v double")
    got = anova_from_moments(group_moments(df, "v", "g")).first()
    assert got.n_groups == 2 and got.n_total == 6
    assert got.f_statistic == pytest.approx((2 * 3 * (2 - 3) ** 2 / 1) / ((2 + 8) / 4))
    assert df.agg(F.max("v")).first()[0] == 100.0


@pytest.mark.parametrize("t", [0.01, 0.5, 1.96, 5.0])
def test_p_values_match_closed_forms_at_any_size(t):
    assert t_two_sided_p_value(t, 1) == pytest.approx(2 / math.pi * math.atan(1 / t), rel=1e-12)
    assert t_two_sided_p_value(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-12)
    assert t_two_sided_p_value(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-8)
    for df in (1, 7, 1e6, 1e12):
        assert f_upper_p_value(t, 2, df) == pytest.approx(math.exp(-df / 2 * math.log1p(2 * t / df)), rel=1e-12)
