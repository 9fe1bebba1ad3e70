"""Exact deduplication: group by a 128-bit hash of the text without white space, keep one document
per group, and compare the bytes inside groups so that a hash collision joins no different texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_side, stored


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _best(*keys: str) -> list[Column]:
    """Group size and the document that stays: most code points, then the smallest id."""
    return [F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id"))).alias("_best")]


def exact_duplicates(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after deleting ASCII white space; null counts as empty, so null,
    empty and blank texts form one group. doc_id must not be null; rows that repeat a doc_id with an
    equal text count each, and share one decision. An empty table gives an empty result."""
    plain = without_space(F.col("text"))
    keys = stored(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), plain.alias("_plain"))
                  .select("doc_id", "chars", hash_of(F.col("_plain")).alias("_hash"), F.sha2("_plain", 256).alias("text_sha256")),
                  "content-hashes")
    groups = stored(keys.groupBy("_hash").agg(*_best()).select("_hash", "group_size", F.col("_best.doc_id").alias("keep_id")),
                    "hash-groups")
    repeated = groups.where("group_size > 1")
    members = stored(keys.join(repeated, "_hash").select("doc_id", "_hash", "keep_id").distinct(), "members")
    texts = stored(docs.select("doc_id", plain.alias("_plain")).join(small_side(members), "doc_id"), "member-texts")
    stays = texts.where("doc_id = keep_id").select("_hash", F.col("_plain").alias("_kept"))
    collided = stored(texts.where("doc_id <> keep_id").join(stays, "_hash").where("_plain <> _kept").select("_hash").distinct(),
                      "collisions")
    result = keys.join(groups, "_hash")
    if not collided.isEmpty():  # texts that differ share a hash: there the whole text is the key
        apart = texts.join(collided, "_hash").select("doc_id", "_plain").join(keys.select("doc_id", "chars", "text_sha256"), "doc_id")
        exact = apart.groupBy("_plain").agg(*_best()).select("_plain", "group_size", F.col("_best.doc_id").alias("keep_id"))
        result = (result.join(collided, "_hash", "left_anti").select("doc_id", "keep_id", "group_size", "text_sha256")
                  .unionByName(apart.join(exact, "_plain").select("doc_id", "keep_id", "group_size", "text_sha256")))
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
