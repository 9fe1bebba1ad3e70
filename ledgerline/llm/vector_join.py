"""Similarity join of embeddings by spherical caps.

A vector is cut into two halves, each with a codebook of random directions. Every pair of codewords is the
centre of a cap on the sphere. A vector belongs to all caps whose centre it comes close enough to, which the
sums of two short tables of products list without a visit to each cap. Vectors that are close share a cap
with high probability; within caps they are compared exactly."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import discard, stored

# Caps that every vector belongs to at least, and vectors of a label that an average cap holds.
CAPS_PER_VECTOR = 24
CAP_ROWS = 64
# Rows of a block; larger caps are compared block by block.
BLOCK_ROWS = 512
SEED = 7


def _codebook(half: int, words: int, width: int) -> np.ndarray:
    drawn = np.random.default_rng((SEED, half)).standard_normal((words, width))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    return np.partition(values, values.shape[1] - n, axis=1)[:, values.shape[1] - n :] if n < values.shape[1] else values


def caps_of(rows: np.ndarray, words: int) -> list[np.ndarray]:
    """The caps of each unit vector: those beyond the threshold that random vectors pass
    ``CAPS_PER_VECTOR`` times on average, and always as many of the closest.

    The sums of a vector spread unevenly, the more so the larger the codebooks, so the threshold alone
    would leave many vectors with a single cap."""
    width = rows.shape[1]
    cut = max(1, width // 2)
    left = rows[:, :cut] @ _codebook(0, words, cut).T * np.sqrt(cut)
    right = rows[:, cut:] @ _codebook(1, words, width - cut).T * np.sqrt(width - cut) if width > cut else np.zeros((len(rows), 1))
    least = NormalDist().inv_cdf(1 - min(0.5, CAPS_PER_VECTOR / (words * right.shape[1])))
    # The n largest sums are made of the n largest terms of each side.
    sums = (_largest(left, CAPS_PER_VECTOR)[:, :, None] + _largest(right, CAPS_PER_VECTOR)[:, None]).reshape(len(rows), -1)
    own = _largest(sums, CAPS_PER_VECTOR).min(axis=1)
    out = []
    for a, b, near in zip(left, right, np.minimum(least, own)):
        first = np.flatnonzero(a + b.max() >= near)
        i, j = np.nonzero(a[first, None] + b >= near)
        out.append(first[i] * len(b) + j)
    return out


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Two vectors link if their labels are equal and not null, their lengths are equal, and their cosine is at
    least ``least`` in double precision. Vectors that are null, empty or zero, or hold null or non-finite
    numbers, link with nothing. component_id is the smallest vec_id reachable by links; that row is kept.
    Equal vectors are compared once. vec_id must be a unique integer. An empty table gives an empty result."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("label").isNotNull() & _usable("embedding"))
    hashed = usable.withColumns({"width": F.size("embedding"), "_hash": F.sha2(F.array_join(F.col("embedding").cast("array<string>"), ","), 256)})
    members = stored(hashed, "vectors")
    key = ["label", "_hash"]
    classes = stored(members.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("width").alias("width"),
                                               F.first("embedding").alias("embedding")), "classes")
    largest = classes.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 1
    words = max(4, int(np.ceil(np.sqrt(CAPS_PER_VECTOR * largest / CAP_ROWS))))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby("width"):
                caps = caps_of(_unit(own["embedding"]), words)
                out = own.loc[own.index.repeat([len(x) for x in caps])]
                yield out.assign(cap=np.concatenate(caps))

    columns = "label, width, id, embedding".split(", ")
    types = {f.name: f.dataType.simpleString() for f in classes.schema}
    in_caps = stored(classes.select(*columns).mapInPandas(decode, ", ".join(f"{c} {types[c]}" for c in columns) + ", cap long"), "caps")
    cap = ["label", "width", "cap"]
    loads = in_caps.groupBy(*cap).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 0")
    blocks = (in_caps.join(loads, cap).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*cap, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "embedding"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x, y = group["x"].iloc[0], group["y"].iloc[0]
        a, b = group[group["block"] == x], group[group["block"] == y]
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        i, j = np.nonzero(_unit(a["embedding"]) @ _unit(b["embedding"]).T >= least)
        a, b = a["id"].to_numpy()[i], b["id"].to_numpy()[j]
        keep = a < b if x == y else a != b
        return pd.DataFrame({"a": np.minimum(a, b)[keep], "b": np.maximum(a, b)[keep]})

    links = stored(blocks.groupBy(*cap, "x", "y").applyInPandas(compare, "a long, b long").distinct(), "links")
    parts = connected_components(links)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("linked"))
    found = (classes.join(linked, "id", "left").join(parts, classes["id"] == parts["node"], "left")
             .select(*key, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    per_row = members.select("vec_id", *key).join(found, key).select("vec_id", "n_links", "component_id")
    result = stored(rows.select("vec_id").join(per_row, "vec_id", "left")
                    .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
                    .withColumn("kept", F.col("vec_id") == F.col("component_id")), "similar-vectors")
    discard(members, classes, in_caps, links, parts)
    return result
