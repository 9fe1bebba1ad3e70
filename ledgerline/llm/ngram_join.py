"""Similarity join of documents on their sets of word n-grams.

The set of a document is put in one order for the whole corpus, rare n-grams first. Two sets can only
reach the threshold if their prefixes in that order share an n-gram. Documents with equal sets become
one class, classes with equal prefix and size one group, and groups are filtered in pairs by size and by
the position of the shared n-gram. What is left is expanded to members and verified on whole sets.

A group of many near copies would give a quadratic number of pairs. So each shared n-gram first links its
groups to one hub, the one in which it stands foremost. Only pairs that are still in different components
after that are compared as well. This skips comparisons, but no link between components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import added_in_steps, concat, discard, small_batches, small_side, stored
from ledgerline.llm.word_arrays import WordHasher, mix, row_slices, shingles

# Counters of the frequency sketch. N-grams share counters; that only blurs the order, never the result.
COUNTERS = 1 << 18
_BLOCK = 1 << 12
# Bits that tell for each remainder of the hashes whether a set holds an odd number of such n-grams.
PARITY_BITS = 1024


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur, in a table of fixed size: summed in each task, then over the tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, words, starts in hasher.slices(batch.column("text")):
                total += np.bincount(shingles(words, n) & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        blocks = total.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([blocks[k].tobytes() for k in used], pa.binary())],
                                         ["block", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        whole = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [whole.tobytes()]})

    out = np.zeros((COUNTERS // _BLOCK, _BLOCK), np.int64)
    schema = "block int, counts binary"
    with small_batches(texts.sparkSession):
        rows = added_in_steps(texts.select("text").mapInArrow(count, schema), "block", add).collect()
    for row in rows:
        out[row.block] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.ravel(), 2**31 - 1).astype(np.int32)


def _prefixes(texts: DataFrame, n: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """Per document: size of its set, a 128-bit signature of the set, parities, and the prefix in corpus order."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in row_slices(batches, "text"):
            sizes, left, right, prefixes, bits = [], [], [], [], []
            for _, words, starts in hasher.slices(batch.column("text")):
                for a, b in zip(starts[:-1], starts[1:]):
                    own = np.unique(shingles(words[a:b], n))
                    least = -(-percent * len(own) // 100)
                    order = np.lexsort((own, frequency[own & np.uint64(COUNTERS - 1)]))
                    sizes.append(len(own))
                    left.append(own.sum(dtype=np.uint64))
                    right.append(mix(own ^ np.uint64(n)).sum(dtype=np.uint64))
                    odd = np.bincount(own & np.uint64(PARITY_BITS - 1), minlength=PARITY_BITS) & 1
                    bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    prefixes.append(own[order[: len(own) - least + 1]].view(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)])
            words = np.arange(len(bits) + 1) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(left, np.uint64).view(np.int64)),
                 pa.array(np.array(right, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(words, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *bits]))),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))],
                ["doc_id", "size", "sig_a", "sig_b", "bits", "prefix"])

    return texts.mapInArrow(describe, "doc_id long, size long, sig_a long, sig_b long, bits array<long>, prefix array<long>")


def _whole_sets(texts: DataFrame, n: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in row_slices(batches, "text"):
            own = [np.unique(shingles(words[a:b], n)).tobytes() for _, words, starts in hasher.slices(batch.column("text"))
                   for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "grams"])

    return texts.mapInArrow(sets, "doc_id long, grams binary")


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold.

    Sets differ in at least as many n-grams as their parities differ in bits. That rules out most pairs
    before any whole set is built."""
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                both = int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = (classes.select(F.col("member").alias(k), F.col("size").alias(f"size_{k}"), F.col("bits").alias(f"bits_{k}")) for k in "ab")
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    pairs = stored(pairs.join(x, "a").join(y, "b").where(apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
                   .select("a", "b"), "likely-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = stored(_whole_sets(texts.join(small_side(ids), "doc_id"), n), "sets")
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    links = stored(pairs.join(a, "a").join(b, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(reach, "a long, b long"), "links")
    discard(pairs, ids, sets)
    return links


def _may_reach(size_a: Column, at_a: Column, size_b: Column, at_b: Column, percent: int) -> Column:
    """Can sets of these sizes reach the threshold if this is the first n-gram that they share?"""
    rest = F.least(size_a - at_a, size_b - at_b)
    return (100 + percent) * rest >= percent * (size_a + size_b)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``n`` words, lower-cased for A to Z; with fewer words, all
    of them as one run. Two documents link if their sets have at least ``percent`` % of their union in
    common. component_id is the smallest doc_id reachable by links. Null, empty and blank texts have no
    set and link with nothing. doc_id must be a unique integer. An empty table gives an empty result."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(_prefixes(texts, n, percent, _frequencies(texts, n)), "prefixes")
    same_set = ["size", "sig_a", "sig_b"]
    classes = stored(described.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("member"), F.first("bits").alias("bits"),
                                                                                F.first("prefix").alias("prefix"))
                     .withColumn("_prefix", F.xxhash64("prefix")), "classes")
    groups = classes.groupBy("size", "_prefix").agg(F.min("member").alias("group"), F.first("prefix").alias("prefix"))
    groups = stored(groups, "groups")
    members = stored(classes.select("size", "_prefix", "member").join(groups.drop("prefix"), ["size", "_prefix"]).select("group", "member"), "members")

    grams = groups.select("group", "size", F.posexplode("prefix").alias("at", "gram"))
    hubs = grams.groupBy("gram").agg(F.min(F.struct("at", "group", "size")).alias("hub"), F.count("*").alias("_n")).where("_n > 1")
    shared = stored(grams.join(hubs.drop("_n"), "gram"), "shared-grams")
    near_hub = shared.where((F.col("group") != F.col("hub.group"))
                            & _may_reach(F.col("size"), F.col("at"), F.col("hub.size"), F.col("hub.at"), percent))
    # Of its hubs a group tries the one with which it shares most.
    nearest = (near_hub.groupBy("group", F.col("hub.group").alias("b")).agg(F.count("*").alias("_n"))
               .groupBy("group").agg(F.max_by("b", F.struct("_n", "b")).alias("b")))
    to_hub = nearest.join(members, "group").select(F.col("member").alias("a"), "b")
    to_own = members.where("member <> group").select(F.col("member").alias("a"), F.col("group").alias("b"))
    tried = stored(to_hub.unionByName(to_own).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = _verified(tried, classes, texts, n, percent)
    parts = connected_components(links)

    # What still lies in different components, for every n-gram that several groups share.
    placed = stored(members.join(parts, members["member"] == parts["node"], "left")
                    .select("group", "member", F.coalesce("component", "member").alias("part")), "placed")
    spread = placed.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    open_grams = shared.join(spread, "group").select("gram", "group", "size", "at", "low", "high")
    unsettled = open_grams.groupBy("gram").agg(F.min("low").alias("_low"), F.max("high").alias("_high")).where("_low <> _high")
    sides = stored(open_grams.join(unsettled.select("gram"), "gram"), "open-grams")
    x, y = sides.alias("x"), sides.alias("y")
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    group_pairs = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group")) & apart
                          & _may_reach(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at"), percent))
                   .select(F.col("x.group").alias("group_a"), F.col("y.group").alias("group_b")).distinct()
                   .unionByName(spread.where("low <> high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))))
    a, b = (placed.select(F.col("group").alias(f"group_{x}"), F.col("member").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab")
    rest = stored(group_pairs.join(a, "group_a").join(b, "group_b").where("part_a <> part_b")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    more = _verified(rest, classes, texts, n, percent)
    whole = connected_components(concat([links, more]))

    found = classes.join(whole, classes["member"] == whole["node"], "left").select(*same_set, F.coalesce("component", "member").alias("_component"))
    result = stored(described.select("doc_id", *same_set).join(found, same_set, "left")
                    .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("_component", "doc_id").alias("component_id")), "similar")
    discard(described, classes, groups, members, shared, tried, links, parts, placed, sides, rest, more, whole)
    return result
