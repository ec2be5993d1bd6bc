"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.sinks.tables import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the smaller) neighbours of every node at its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    )
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes that are not roots.

    ``edges`` has columns ``a`` and ``b``. Alternates between stars over larger
    and smaller neighbours until every node points at its root; a hub's edges
    are never gathered in one place.
    """
    edges = cut_lineage(edges.select("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        edges = cut_lineage(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
