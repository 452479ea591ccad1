"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Alternates two kinds of star: every node hangs its larger neighbours on its smallest
    neighbour, then its smaller neighbours and itself.  Rounds grow with the logarithm of
    the longest path.  A node's neighbours are only aggregated and joined, never gathered,
    so a node with very many of them is no obstacle.

    Returns ``node`` and ``component`` for each node with a neighbour.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        seen = state
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "stars")
