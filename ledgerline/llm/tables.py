"""Input tables, and intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir, shuffle_partitions

# A table of at most this many narrow rows (ids, hashes, counts) may be broadcast.
BROADCAST_ROWS = 1_000_000
# Rows that go to Python at a time while a table is written. Rows hold whole texts or sets of n-grams, and a batch is held by
# the JVM, outside its heap, and by the worker, for every task.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Sums of so many sets of tasks are added up apart.
SUMMED_APART = 256
# Files written by ``stored`` and not yet discarded, by the table that reads them.
_PATHS: dict[int, tuple[DataFrame, str]] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hold batches for Python to ``BATCH_ROWS``, unless the session asks for smaller ones, and then set its own size again."""
    before = spark.conf.get(_BATCH_SETTING)
    if 0 < int(before) <= BATCH_ROWS:
        yield
        return
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back. The result
    depends on no executor, and columns that a later step does not need are not read again."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[id(table)] = (table, path)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` gave back and that no later step reads."""
    for table in tables:
        _, path = _PATHS.pop(id(table))
        place = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(place, True)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others packed into one, ``_others``, so that no name among them can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def brought_back(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` in their order, for a table made from what ``set_aside`` gave."""
    return [F.col(c) if c in used else F.col(f"_others.`{c}`") for c in docs.columns]


def concat(tables: Iterable[DataFrame]) -> DataFrame:
    first, *rest = tables
    for table in rest:
        first = first.unionByName(table)
    return first


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows; else as it is, for a shuffled
    join. Only for stored tables with narrow rows, as the rows are counted."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def added_in_steps(rows: DataFrame, key: str, add: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """One row per ``key`` from a table that has rows of every task. ``add`` makes one row of rows with the same key.

    It first adds up the rows of some tasks, and then their sums, so that no group grows with the number of tasks alone."""
    schema = rows.schema
    some = rows.withColumn("_some", F.spark_partition_id() % SUMMED_APART).groupBy(key, "_some").applyInPandas(lambda part: add(part.drop(columns="_some")), schema)
    return some.groupBy(key).applyInPandas(add, schema)


def running_totals(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``before`` and ``rows_before``: the sum of ``value`` and the number of rows that precede a
    row in the total order ``order``.

    Rows are dealt out by ranges of the order and summed within each range; the totals of the ranges,
    one row each, give what lies before a range. No task sees more than its range."""
    ranged = stored(df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"), F.count("*").alias("_rows"))
               .select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .withColumn("rows_before", F.count(F.lit(1)).over(within))
            .join(F.broadcast(offsets), "_range")
            .withColumn("before", F.col("before") + F.col("_sum"))
            .withColumn("rows_before", F.col("rows_before") + F.col("_rows"))
            .drop("_range", "_sum", "_rows"))
