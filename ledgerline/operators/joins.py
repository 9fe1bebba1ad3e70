"""Attach dimension columns to facts whose key may be hot: one seller, product or state may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shuffle_partitions

# A dimension of at most this many rows, cut to a few columns, is small enough for every executor.
BROADCAST_ROWS = 1_000_000


def attach_dimension(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner", limit: int = BROADCAST_ROWS) -> DataFrame:
    """``facts`` joined to ``dimension``, which has one row per ``key``, without dealing out the facts by it.

    The dimension goes to every executor if it has at most ``limit`` rows. Beyond that, each of its rows is copied once for
    each slice of the facts, and only key and slice together decide where a fact goes, so a hot key is spread over many tasks.
    ``how`` is inner or left. The dimension should come from a scan, as its rows are counted."""
    if dimension.limit(limit + 1).count() <= limit:
        return facts.join(F.broadcast(dimension), key, how)
    slices = max(2, int(shuffle_partitions(facts.sparkSession) ** 0.5))
    # A slice follows from the row itself, so that a task that runs again deals it out alike.
    sliced = facts.withColumn("_slice", F.pmod(F.xxhash64(*facts.columns), F.lit(slices)))
    copies = dimension.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
    return sliced.join(copies, [key, "_slice"], how).drop("_slice")
