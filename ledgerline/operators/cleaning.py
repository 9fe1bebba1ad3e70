"""Reusable cleaning operators: dedup, entity collapse, imputation, key mapping, FK filtering.

Each is one declarative DataFrame step. Deduplication and collapsing use aggregate functions over
structs (a total order, so the choice never depends on file or shuffle order) and benefit from
map-side partial aggregation, which keeps a hot key from piling its rows onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scalars import with_scalars


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], mostly_unique: bool = False,
                   copies: str | None = None) -> DataFrame:
    """One row per key: the row whose ``order_cols`` (then all other columns) are greatest.

    Exact repeats collapse to one row; ties on ``order_cols`` are broken by the remaining column
    values, so the result is deterministic. Copies are reduced before the shuffle, unless keys are ``mostly_unique``:
    then that would only cost a sort. ``copies`` names a column for the number of rows that each one stands for.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in (*order_cols, *rest)])
    dealt = df.repartition(*keys) if mostly_unique else df
    return (dealt.groupBy(*keys).agg(F.max(packed).alias("_row"), F.count(F.lit(1)).alias("_copies"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys], F.col("_copies").alias(copies or "_copies"))
            .select(*df.columns, *([copies] if copies else [])))


def collapse_entity(df: DataFrame, key: str, value_cols: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """One row per ``key`` whose ``value_cols`` come together from a single source row: the row
    with the smallest ``preference`` tuple."""
    order = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)])
    chosen = F.min_by(F.struct(*[F.col(c) for c in value_cols]), order)
    return df.groupBy(key).agg(chosen.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def exact_mean(col: str) -> Column:
    """Mean of a decimal column, rounded once, half up, to cents. ``avg`` would round to six places first."""
    return F.round(F.try_divide(F.sum(col), F.count(col).cast("decimal(18,0)")), 2)


def exact_median_decimal(df: DataFrame, col: str, dtype: str = "decimal(18,2)") -> DataFrame:
    """One-row DataFrame with the exact median of a cents column (mean of the two middle values
    for an even count), rounded half up to ``dtype``; NULL on no values.

    Rows are first counted by ranges of 65,536 cents. The counts tell which range holds the middle, and only the
    values in it are told apart, so no task holds all distinct values."""
    values = df.select((F.col(col) * 100).cast("bigint").alias("_cents")).where("_cents IS NOT NULL").withColumn("_range", F.shiftright("_cents", 16))
    n, up_to, total = F.count(F.lit(1)).alias("_n"), F.col("_up_to"), F.col("_total")
    lower, upper = F.floor((total + 1) / 2), F.floor((total + 2) / 2)  # places of the middle values
    ranges = values.groupBy("_range").agg(n).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range"))).alias("_up_to"), "_n", F.sum("_n").over(Window.partitionBy()).alias("_total"))
    middle = ranges.where((up_to >= lower) & (up_to - F.col("_n") < upper)).agg(
        F.min("_range").alias("_first"), F.max("_range").alias("_last"), F.min(up_to - F.col("_n")).alias("_before"), F.max(total).alias("_total"))
    inside = values.where(F.col("_range").between(middle.select("_first").scalar(), middle.select("_last").scalar())).groupBy("_cents").agg(n)
    placed = with_scalars(inside.select("_cents", F.sum("_n").over(Window.orderBy("_cents")).alias("_up_to")), middle.select("_before", "_total"))
    reached = up_to + F.col("_before")
    both = placed.agg(F.min(F.when(reached >= lower, F.col("_cents"))).alias("_lo"), F.min(F.when(reached >= upper, F.col("_cents"))).alias("_hi"))
    return both.select(((F.col("_lo") + F.col("_hi")).cast("decimal(20,0)") / F.lit(200)).cast(dtype).alias("median"))


def fk_filter(df: DataFrame, parent: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key exists in ``parent`` (a left-semi join: no parent columns, no
    duplication however many parent rows match)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(parent.select(*keys), keys, "left_semi")


def fk_orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` with a non-null key absent from ``parent`` (left-anti join)."""
    pk = parent_key or key
    parent_keys = parent.select(F.col(pk).alias(key))
    return df.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def step_row(step_no: int, step: str, before: Column, after: Column, affected: Column) -> list[Column]:
    """Columns of one cleaning-log row: counts plus percent affected, rounded to 2 decimals."""
    return [
        F.lit(step_no).cast("int").alias("step_no"), F.lit(step).alias("step"),
        before.cast("bigint").alias("rows_before"), after.cast("bigint").alias("rows_after"),
        affected.cast("bigint").alias("affected"),
        F.round(F.try_divide(affected.cast("double") * 100.0, before.cast("double")), 2).alias("pct"),
    ]
