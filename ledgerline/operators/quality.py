"""Data-quality checks as DataFrames: keys, NOT NULL, foreign keys, ranges, domains, profiles.

Each check is one aggregation pass over its table (all columns of a NOT NULL or null profile are
counted together with ``count_if``), never one action per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import strip
from ledgerline.operators.scalars import with_scalars


def check_unique(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: rows, key values held by more than one row, rows with a NULL key part, passed."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dupes = per_key.agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_keys"))
    return with_scalars(totals, dupes).select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.col("rows").cast("bigint"), F.col("duplicate_keys").cast("bigint"), F.col("null_keys").cast("bigint"),
        ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"))


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: its NULL count and whether it is zero (one pass over the table)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                      for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.null_count",
        (F.col("p.null_count") == 0).alias("passed"))


def check_foreign_key(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_name: str,
                      parent_column: str | None = None) -> DataFrame:
    """One row: child rows whose non-null key has no parent row, the distinct such keys, passed.

    Child keys are first reduced to (key, rows) pairs, so a hot key reaches the anti join as one
    row.
    """
    pc = parent_column or column
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    orphans = keys.join(parent.select(F.col(pc).alias(column)), column, "left_anti")
    stats = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"),
                        F.count(F.lit(1)).alias("distinct_orphans"))
    return stats.select(
        F.lit(f"{child_name}.{column}").alias("child"), F.lit(f"{parent_name}.{pc}").alias("parent"),
        F.col("orphan_rows").cast("bigint"), F.col("distinct_orphans").cast("bigint"),
        (F.col("orphan_rows") == 0).alias("passed"))


def out_of_range(df: DataFrame, column: str, lo: int, hi: int, count_name: str) -> DataFrame:
    """Distinct values outside [lo, hi] (NULL is not a value) with the rows holding each."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).between(lo, hi))
            .groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name)).orderBy(column))


def null_or_blank_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, values that are NULL or blank text, and their percentage."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}

    def missing(c: str):
        col = F.col(c)
        return col.isNull() | (strip(col) == "") if c in string_cols else col.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing"))
                      for c in df.columns])
    return counts.select(F.col("_rows"), F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", F.col("_rows").cast("bigint").alias("rows"),
        "p.missing",
        F.round(F.try_divide(F.col("p.missing") * 100.0, F.col("_rows").cast("double")), 2).alias("pct_missing"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, values that are not NULL, how many of them differ, and their total length if they are text.

    Equal values are counted together before they are shuffled, for all columns in one pass."""
    columns = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString() == "string") for f in df.schema.fields], "column_name string, _text boolean")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.explode(cells).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values"),
        F.sum(F.length("value") * F.col("n")).alias("length"))
    return columns.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (
            ("rows", "rows"), ("filled", "filled_values"), ("distinct_values", "distinct_values"))),
        F.when(F.col("_text"), F.coalesce("length", F.lit(0))).cast("bigint").alias("text_length"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with the same columns."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
