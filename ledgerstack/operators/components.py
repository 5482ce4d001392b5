"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.shared import stored


def _hang_on_least(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the larger (or else the smaller) neighbours of every node to the least one around it."""
    both = edges.union(edges.select("b", "a")) if large else edges
    around = both.toDF("node", "other")
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = around.join(least, "node")
    if large:
        tied = joined.filter("other > node").select("other", "least")
    else:
        tied = joined.select("other", "least").union(least.select("node", "least"))
    return tied.toDF("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node that has an edge.

    ``edges`` has two id columns in which smaller means less; NULLs, loops and repeats are ignored.  Each
    round ties nodes to smaller ones in two steps, until all hang on the least of their component; the
    number of rounds grows with the logarithm of the size, and no node gathers more than its neighbours.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, seen = stored(edges, "edges"), None
    while True:
        edges = stored(_hang_on_least(_hang_on_least(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
