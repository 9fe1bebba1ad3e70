"""Cut a corpus into contiguous shards of nearly equal bytes.

Documents are put in the order of their text's hash, so equal texts lie side by side. Global prefix
sums of the sizes, built from the totals of ranges, say where each document starts; cutting them at
equal targets gives the shards. A group of equal texts stays in one shard as long as it is no larger
than the largest single document, so the balance is that of cutting between documents; larger groups
are cut like other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import running_totals, stored

# Bytes that a document takes besides its text.
ROW_BYTES = 8


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard from 0 to
    ``shards`` - 1 and slot, the gapless place in the shard.

    A null text has the size and checksum of an empty one. Repeated rows get places of their own; a
    null doc_id sorts first. An empty table gives an empty result. Other columns are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_group"))
    placed = stored(running_totals(sized, [F.col("_group"), F.col("doc_id")], "size"), "placed")
    whole = placed.agg(F.sum("size").alias("total"), F.max("size").alias("largest")).first()
    total, largest = whole.total or 1, whole.largest or 0
    groups = (placed.groupBy("_group").agg(F.min("before").alias("_start"), F.sum("size").alias("_bytes"), F.count("*").alias("_n"))
              .where((F.col("_n") > 1) & (F.col("_bytes") <= largest)).select("_group", "_start"))
    start = F.coalesce(F.col("_start"), F.col("before")).cast("decimal(38,0)")
    cut = stored(placed.join(groups, "_group", "left")
                 .withColumn("shard", F.least(F.floor(start * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
                 .select("doc_id", "size", "text_crc32", "shard", "rows_before"), "shards")
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents in one folder per shard. ``doc_id`` must be a key of both."""
    docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id").write.partitionBy("shard").parquet(path)
