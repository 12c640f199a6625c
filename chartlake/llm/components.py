"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest reachable node.

    Each round hangs all greater neighbours of a node onto its smallest neighbour, then the
    smaller ones too, until every node has one edge, to the smallest of its component. The graph
    keeps at most as many edges as it had, and a node's neighbours are never gathered in one row.
    Every round is cut off by a checkpoint, so a lost executor costs one round.
    """

    checkpoint_dir(edges.sparkSession)

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        kept = frame.distinct().checkpoint()
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current, mark = settled(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    )
    while mark[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u > v")
        )
        current, now = settled(small)
        if now == mark:
            break
        mark = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
