"""Closed-form statistics from distributed moments.

Every test here reduces to per-group moments (count, mean, centred sums of squares), which Spark
computes in one aggregation with map-side partial aggregation; the closed forms then run on the
few resulting rows. The only Python is the p-value: a regularised incomplete beta function applied
as a vectorised pandas UDF to those small statistics rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerline.operators.scalars import with_scalars


# Nodes of double-exponential quadrature on (0, 1): distance from the nearer end, its side, and weight. They
# crowd at both ends so closely that a peak there is resolved however narrow it is.
_STEP = np.arange(-6.0, 6.0, 0.005)
_NEAR = 1.0 / (1.0 + np.exp(np.pi * np.sinh(np.abs(_STEP))))
_WEIGHT = np.pi * np.cosh(_STEP) * _NEAR * (1.0 - _NEAR)


def _log_area(a: float, b: float, low: float, high: float, low_rest: float, high_rest: float) -> float:
    """Log of the integral of (1 - u)^(a - 1) u^(b - 1) from ``low`` to ``high``, less that of the step.
    ``low_rest`` and ``high_rest`` are one minus the ends, given apart since they may be far smaller."""
    width = high - low if high < 0.5 else low_rest - high_rest
    if width <= 0.0:
        return -math.inf
    near = _NEAR * width
    u = np.where(_STEP < 0, low + near, high - near)
    rest = np.where(_STEP < 0, low_rest - near, high_rest + near)
    inside = (u > 0.0) & (rest > 0.0)
    u, rest = u[inside], rest[inside]
    log_rest = np.where(u < 0.5, np.log1p(-np.minimum(u, 0.5)), np.log(rest))
    heights = (a - 1.0) * log_rest + (b - 1.0) * np.log(u) + np.log(_WEIGHT[inside])
    top = heights.max()
    return float(top + math.log(np.exp(heights - top).sum()) + math.log(width))


def beta_lower_tail(a: float, b: float, x: float, y: float) -> float:
    """P(X < x) for X ~ Beta(a, b), with ``y`` = 1 - x given apart to keep its digits.

    The area on either side of x is integrated numerically, cut at the peak of the density so that each part
    rises towards one of its ends. Their ratio needs no gamma function, whose digits cancel for large a."""
    if not (a > 0 and b > 0) or math.isnan(x) or math.isnan(y):
        return float("nan")
    if x <= 0.0 or y <= 0.0:
        return 0.0 if x <= 0.0 else 1.0
    peak = min(max((b - 1.0) / (a + b - 2.0), 0.0), 1.0) if a > 1.0 and b > 1.0 else y
    cuts = sorted({(0.0, 1.0), (y, x), (peak, 1.0 - peak if peak != y else x), (1.0, 0.0)})
    areas = [(low[0] >= y, _log_area(a, b, low[0], high[0], low[1], high[1])) for low, high in zip(cuts[:-1], cuts[1:])]
    top = max(area for _, area in areas)
    parts = [(lower, math.exp(area - top)) for lower, area in areas]
    return sum(area for lower, area in parts if lower) / sum(area for _, area in parts)


def t_two_sided_p_value(t: float, df: float) -> float:
    """Two-sided p of Student's t with ``df`` degrees of freedom (df may be fractional)."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return beta_lower_tail(df / 2.0, 0.5, df / (df + t * t), t * t / (df + t * t))


def f_upper_p_value(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F(d1, d2) distribution."""
    if f is None or d1 is None or d2 is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return beta_lower_tail(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f))


def _clean(values: list[float]) -> pd.Series:
    return pd.Series([None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in values],
                     dtype="float64")


@pandas_udf(DoubleType())
def t_p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _clean([t_two_sided_p_value(a, b) if pd.notna(a) and pd.notna(b) else None
                   for a, b in zip(t.astype("float64"), df.astype("float64"))])


@pandas_udf(DoubleType())
def f_p_value_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _clean([f_upper_p_value(a, b, c) if pd.notna(a) and pd.notna(b) and pd.notna(c) else None
                   for a, b, c in zip(f.astype("float64"), d1.astype("float64"), d2.astype("float64"))])


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def settled(value: Column, tiny: float) -> Column:
    """``value``, or 0 if rounding alone may have left it: if its size is below ``tiny``."""
    return F.when(F.abs(value) < tiny, 0.0).otherwise(value) if tiny else value


def _with_grand_means(groups: DataFrame, by: Sequence[str], **means: str) -> DataFrame:
    """``groups``, a table of groups with n rows each, with the means over all rows that are equal in ``by``: each new
    column holds that of the column it names."""
    if not by:
        grand = groups.agg(*(F.try_divide(F.sum(F.col("n") * F.col(mean)), F.sum("n")).alias(name) for name, mean in means.items()))
        return with_scalars(groups, grand)
    same = Window.partitionBy(*by)  # over one row per group
    return groups.withColumns({name: F.try_divide(F.sum(F.col("n") * F.col(mean)).over(same), F.sum("n").over(same)) for name, mean in means.items()})


def pair_moments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per value of ``by``: rows without a NULL in ``x`` or ``y``, means, and centred sums of squares and products.

    This is the only step that reads the rows. Coarser groups follow from these with ``merged_moments``."""
    pair = _dbl(y), _dbl(x)
    return df.groupBy(*by).agg(
        F.regr_count(*pair).alias("n"), F.regr_avgx(*pair).alias("mean_x"), F.regr_avgy(*pair).alias("mean_y"),
        F.regr_sxx(*pair).alias("sxx"), F.regr_syy(*pair).alias("syy"), F.regr_sxy(*pair).alias("sxy"))


def merged_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Moments of the coarser groups ``by``: what lies within the finer ones, and what lies between their means."""
    n, mean_x, mean_y = F.col("n"), F.col("mean_x"), F.col("mean_y")
    groups = _with_grand_means(moments, by, _x="mean_x", _y="mean_y")
    dx, dy = mean_x - F.col("_x"), mean_y - F.col("_y")
    return groups.groupBy(*by).agg(
        F.sum(n).alias("n"), F.max("_x").alias("mean_x"), F.max("_y").alias("mean_y"), F.sum(F.col("sxx") + n * dx * dx).alias("sxx"),
        F.sum(F.col("syy") + n * dy * dy).alias("syy"), F.sum(F.col("sxy") + n * dx * dy).alias("sxy"))


def within_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Moments of the groups ``by`` after each finer group's means are taken off its rows."""
    return moments.groupBy(*by).agg(F.sum("n").alias("n"), F.lit(0.0).alias("mean_x"), F.lit(0.0).alias("mean_y"),
                                    *(F.sum(name).alias(name) for name in ("sxx", "syy", "sxy")))


def regression(moments: DataFrame, by: Sequence[str] = (), tiny: float = 0.0) -> DataFrame:
    """Least squares of y on x with intercept, a row for each row of ``moments``: ``by``, n, slope, intercept, r, r2,
    stderr, t, df and p_value. Sums and slopes below ``tiny`` count as 0; what would divide by 0 is NULL."""
    n = F.col("n")
    sxx, syy, sxy = settled(F.col("sxx"), tiny), settled(F.col("syy"), tiny), F.col("sxy")
    slope = settled(F.try_divide(sxy, sxx), tiny)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    df = n - 2
    stderr = F.when(df > 0, F.sqrt(F.try_divide(settled((F.lit(1.0) - r * r) * syy, tiny), sxx) / df))
    t = F.try_divide(slope, stderr)
    return moments.select(
        *by, n.cast("bigint").alias("n"), slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r.alias("r"), (r * r).alias("r2"), stderr.alias("stderr"), t.alias("t"), df.cast("bigint").alias("df"),
        t_p_value_udf(t, df.cast("double")).alias("p_value"))


def linregress(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """OLS fit of ``y`` on ``x`` per value of ``by``, or one over all rows (those with a NULL in either are ignored)."""
    return regression(pair_moments(df, x, y, by), by)


def fixed_effects_regress(df: DataFrame, x: str, y: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Within-group OLS: x and y demeaned by ``group``, then regressed with an intercept, per value of ``by``.

    Demeaning needs no window: the centred sums of the demeaned data are the sums of the
    per-group centred sums, so one grouped aggregation plus one global sum suffices. The
    intercept of demeaned data is exactly 0. Degrees of freedom stay n - 2 (no correction for the
    absorbed group means).
    """
    return regression(within_moments(pair_moments(df, x, y, [*by, group]), by), by)


def group_moments(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Per value of ``by`` and group: n, mean and centred sum of squares (n * population variance)."""
    v = _dbl(value)
    return (df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
            .groupBy(*by, group)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("ss")))


def anova_from_moments(moments: DataFrame, by: Sequence[str] = (), tiny: float = 0.0) -> DataFrame:
    """One-way ANOVA over groups of more than one value, per value of ``by``: f_statistic, p_value, n_groups (k), N.

    With ``by``, a value that has no such group has no row. Sums of squares below ``tiny`` count as 0."""
    test = _with_grand_means(moments.filter(F.col("n") > 1), by, _grand="mean")
    sums = test.groupBy(*by).agg(F.count("*").alias("k"), F.sum("n").alias("N"), F.sum("ss").alias("ssw"),
                                 F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"))
    k, n = F.col("k"), F.col("N")
    f_stat = F.when((k > 1) & (n > k), F.try_divide(settled(F.col("ssb"), tiny) / (k - 1), settled(F.col("ssw"), tiny) / (n - k)))
    return sums.select(
        *by, f_stat.alias("f_statistic"),
        f_p_value_udf(f_stat, (k - 1).cast("double"), (n - k).cast("double")).alias("p_value"),
        k.cast("int").alias("n_groups"), n.cast("bigint").alias("n_total"))


def welch_test(moments: DataFrame, first: str, by: Sequence[str] = (), tiny: float = 0.0) -> DataFrame:
    """Welch's test between the rows where the boolean column ``first`` holds and the rest, per value of ``by``: gap (of the
    means, first less rest), t_statistic, df and p_value.

    ``moments`` has n, mean and ss per value of ``by`` and ``first``. A side without rows leaves every figure NULL."""
    def side(rows: Column) -> tuple[Column, Column, Column]:
        return tuple(F.max(F.when(rows, F.col(name))) for name in ("n", "mean", "ss"))

    (n1, m1, s1), (n2, m2, s2) = side(F.col(first)), side(~F.col(first))
    sides = moments.groupBy(*by).agg(n1.alias("n1"), n2.alias("n2"), settled(m1 - m2, tiny).alias("gap"),
                                     settled(s1, tiny).alias("s1"), settled(s2, tiny).alias("s2"))
    n1, n2 = (F.when(F.col(n) > 1, F.col(n)) for n in ("n1", "n2"))
    return sides.select(*by, "gap", *welch_from_moments(n1, F.col("gap"), F.col("s1") / (n1 - 1), n2, F.lit(0.0), F.col("s2") / (n2 - 1)))


def welch_from_moments(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> list[Column]:
    """Welch's unequal-variance t-test of group 1 minus group 2: t, df, two-sided p."""
    a, b = v1 / n1, v2 / n2
    t = F.try_divide(m1 - m2, F.sqrt(a + b))
    df = F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))
    return [t.alias("t_statistic"), df.alias("df"), t_p_value_udf(t, df).alias("p_value")]


def gini_of_values(values: DataFrame, value: str) -> DataFrame:
    """Gini = 2*sum(i*x_i)/(n*sum x) - (n+1)/n over ascending places i, from a table of distinct values with ``rows`` each and
    ``rows_before`` of smaller ones: the places of equal values add up to rows * (rows_before + (rows + 1) / 2)."""
    rows, x = F.col("rows").cast("decimal(20,0)"), F.col(value)
    twice_places = rows * (2 * F.col("rows_before") + F.col("rows") + 1).cast("decimal(20,0)")
    sums = values.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"), F.sum(x * rows).alias("total"), F.sum(x.cast("double") * twice_places.cast("double")).alias("weighted"))
    n = F.col("n").cast("double")
    gini = F.try_divide(F.col("weighted"), n * F.col("total").cast("double")) - F.try_divide(n + 1, n)
    return sums.select(F.col("n"), F.col("total"), gini.alias("gini"))


__all__ = [
    "anova_from_moments", "beta_lower_tail", "f_upper_p_value", "fixed_effects_regress", "gini_of_values", "group_moments",
    "linregress", "merged_moments", "pair_moments", "regression", "t_two_sided_p_value", "welch_from_moments", "welch_test",
    "within_moments",
]
