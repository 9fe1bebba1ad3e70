"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import discard, stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follow node -> parent until every node points at a root. Each pass doubles the steps."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        shorter = stored(parents.join(up, "parent", "left")
                         .select("node", F.coalesce("above", "parent").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")),
                         "parents")
        moved = not shorter.where("moved").isEmpty()
        discard(parents)
        parents = shorter.select("node", "parent")
        if not moved:
            return shorter
        parents = stored(parents, "parents")
        discard(shorter)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component): the smallest node that is reachable from each node.

    Every node hooks onto its smallest neighbour, chains are flattened, and the links between what
    remains form the next, smaller graph. That at least halves the nodes that still have links, and the
    tables stay distributed. Nodes without links are not in the result."""
    edges = stored(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least"))
                        .select("node", F.least("node", "_least").alias("parent")), "parents")
        roots = _roots(hooked)
        if found is None:
            merged = stored(roots.select("node", F.col("parent").alias("component")), "components")
        else:
            to = roots.select(F.col("node").alias("component"), F.col("parent").alias("_to"))
            merged = stored(found.join(to, "component", "left").select("node", F.coalesce("_to", "component").alias("component")),
                            "components")
            discard(found)
        found = merged
        a, b = (roots.select(F.col("node").alias(x), F.col("parent").alias(f"_{x}")) for x in "ab")
        rest = stored(edges.join(a, "a").join(b, "b").where("_a <> _b")
                      .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
        discard(edges, roots)
        edges = rest
        if edges.isEmpty():
            discard(edges)
            return found
