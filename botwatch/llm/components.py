"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import stored


def _hooked(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Connect every node's neighbours (the larger, or the smaller ones) to its least neighbour."""
    both = edges if smaller_only else edges.unionByName(edges.select(
        F.col("b").alias("a"), F.col("a").alias("b")))
    # Written first: the join can then split a node with very many neighbours.
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "stars")
    linked = both.join(least, "a")
    if smaller_only:  # edges point to smaller nodes: the node itself joins them
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    else:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a != b").distinct()


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node with an edge.

    ``edges`` has two columns of the same ordered type.  Alternates large and
    small stars until nothing changes; every pass is written to the shared
    folder.  A node's neighbours are reduced by aggregation, never gathered.
    """
    a, b = edges.columns
    state = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a != b").distinct(), name)
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        state = stored(_hooked(_hooked(state, False), True), name)
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
