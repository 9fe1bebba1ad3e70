"""Global order statistics without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row to one task. Here the table is
range-partitioned on the full sort key instead (the key must be a total order, so a heavily tied
value is split across partitions by its tie-break column), sorted inside each partition and
numbered locally. The per-partition row counts form a table with one row per partition -- its size
is bounded by the partition count, not by the data -- whose prefix sums give each partition's
offset. A reliable ``checkpoint()`` pins the partition contents between the counting pass and the
numbering pass, so a lost executor cannot shift rows between partitions.

From the position ``p`` (1..n) the scores follow in closed form:

* equal-width quartiles of positions: ``max(1, ceil(4(p-1)/(n-1)))`` (1 when n = 1);
* NTILE(k): the first ``n mod k`` buckets hold one row more;
* top-k, Lorenz sampling and rank sums filter or group on ``p``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import StorageLevel

from ledgerline.session import ensure_checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint directory and cut its lineage.

    The frame is persisted for the duration of the write: the checkpoint job then reads the
    partitions the counting job just computed instead of running the whole lineage a second
    time. Once the files are written the persisted copy is released; the result reads the
    checkpoint files, so it survives the loss of any executor."""
    ensure_checkpoint_dir(df.sparkSession)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return persisted.checkpoint(eager=True)
    finally:
        persisted.unpersist()


def with_global_position(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                         total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``position_col`` = 1-based row number of each row in the total order ``order``.

    ``order`` must be a total order over the rows (end it with a unique key). Optionally adds
    ``total_col`` = the row count n on every row. Rows with NULL sort keys follow Spark's default
    null ordering of each sort expression.
    """
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    numbered = (ranged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(position_col,
                            (F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.col("_before") + 1).cast("bigint")))
    if total_col:
        numbered = numbered.withColumn(total_col, F.col("_total").cast("bigint"))
    return numbered.drop("_rid", "_part", "_before", "_total")


def value_distribution(df: DataFrame, value: str) -> DataFrame:
    """The distinct values of a decimal column with ``rows`` that hold each, and ``rows_before`` and ``sum_before`` of smaller
    values. NULL is no value.

    Rows with equal values count as one from the first map-side sum on, so whatever needs only values in order, and not who
    holds them, ranks no entities. The values are dealt by ranges; the totals of the ranges, one row each, give what lies
    before a range."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    ranged = reliable_checkpoint(counts.repartitionByRange(shuffle_partitions(df.sparkSession), value).withColumn("_part", F.spark_partition_id()))
    held = F.sum(F.col(value) * F.col("rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.sum("rows").alias("_n"), held.alias("_sum"))
               .select("_part", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum")))
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)

    def before(local: Column, offset: str) -> Column:
        return F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))

    return (ranged.withColumns({"_rows": F.sum("rows").over(within), "_held": held.over(within)}).join(F.broadcast(offsets), "_part")
            .select(value, "rows", before(F.col("_rows"), "_n").alias("rows_before"), before(F.col("_held"), "_sum").alias("sum_before")))


def quartile_of_position(position: Column, n: Column) -> Column:
    """Equal-width quartile of a position: max(1, ceil(4(p-1)/(n-1))), and 1 when n = 1."""
    p1 = position - 1
    ceil_div = F.floor((p1 * 4 + n - 2) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def ntile_of_position(position: Column, n: Column, buckets: int = 4) -> Column:
    """NTILE bucket of a position: ``buckets`` consecutive runs, the first n mod buckets one longer."""
    q = F.floor(n / buckets)
    m = n - q * buckets
    big = m * (q + 1)
    in_big = F.ceil(position / (q + 1))
    in_small = m + F.ceil((position - big) / F.greatest(q, F.lit(1)))
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def rank_by_value(df: DataFrame, value_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """SQL RANK over a small aggregate (categories, payment types, segments): 1 + rows with a
    strictly better value. Only for tables whose size is a domain size, never an entity count."""
    order = F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(order)).cast("int"))


def global_rank(df: DataFrame, value_col: str, key_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """SQL RANK over an entity-sized table, distributed: the rank of a value is the position of
    the first row holding it in (value, key) order, found with one aggregate per distinct value."""
    value_order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    positioned = with_global_position(df, [value_order, F.col(key_col).asc()], position_col="_pos")
    firsts = positioned.groupBy(value_col).agg(F.min("_pos").alias("_first"))
    return (positioned.join(firsts, positioned[value_col].eqNullSafe(firsts[value_col]))
            .drop(firsts[value_col])
            .withColumn(rank_col, F.col("_first").cast("int"))
            .drop("_pos", "_first"))
