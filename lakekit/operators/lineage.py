"""Table lineage as an edge DataFrame and its transitive closure.

Flows record many sources feeding one target.  ``lineage_edges`` turns them
into distinct ``source -> target`` edges.  ``lineage_closure`` walks the edges
breadth-first for a whole DataFrame of start tables (and both directions) at
once: each round joins the frontier to the edges and removes ``(start, table)``
pairs already reached with an anti join.  Each level is checkpointed into the
shared checkpoint folder, so the plan never grows with the number of rounds.  The first round that reaches a
table gives its minimum depth; cycles end because nothing is visited twice.
The number of rounds is the longest shortest path, not the number of tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.session import shared_dir

FLOW_ARROW = " → "
SOURCE_SEPARATOR = " + "
# Rounds between two collapses of the visited set into one checkpoint.
COLLAPSE_EVERY = 8


def normalise_name(c) -> Column:
    """Table names compare trimmed of spaces and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def lineage_edges(flows: DataFrame) -> DataFrame:
    """Distinct ``(source_table, target_table, flow_label)`` edges from recorded flows.

    NULL or empty source lists give no edge; NULL elements are skipped.  The label
    comes from the lowest ``flow_id`` holding the edge: its sources joined by
    ``' + '``, then ``' → '`` and its target.
    """
    srcs = F.transform(F.filter(F.col("sources"), lambda x: x.isNotNull()), normalise_name)
    f = flows.select("flow_id", srcs.alias("srcs"), normalise_name("target").alias("target_table"))
    labelled = f.select(
        "flow_id",
        "target_table",
        F.concat(F.array_join("srcs", SOURCE_SEPARATOR), F.lit(FLOW_ARROW), F.col("target_table")).alias("flow_label"),
        F.explode(F.array_distinct("srcs")).alias("source_table"),
    )
    return labelled.groupBy("source_table", "target_table").agg(
        F.min_by("flow_label", "flow_id").alias("flow_label")
    )


def _stored(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` computed once: writing the checkpoint re-reads cached blocks."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def _closure(edges: DataFrame, starts: DataFrame, directions: list[str]) -> DataFrame:
    """Breadth-first closure for each ``(direction, start_table)``.

    Each level is written as a reliable checkpoint: the next level's plan then
    starts from stored rows, so plans stay small and a lost executor never forces
    earlier levels to be recomputed.  The visited set is a union of checkpointed
    levels, collapsed into one checkpoint every ``COLLAPSE_EVERY`` levels.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    steps = []
    for d in directions:
        here, there = ("target_table", "source_table") if d == "upstream" else ("source_table", "target_table")
        steps.append(edges.select(F.lit(d).alias("direction"), F.col(here).alias("node"), F.col(there).alias("next")))
    step = _stored(reduce(DataFrame.unionByName, steps).distinct())
    keys = ["direction", "start_table", "node"]
    roots = starts.select(normalise_name("start_table").alias("start_table")).distinct()
    level = (
        roots.select(F.explode(F.array(*[F.lit(d) for d in directions])).alias("direction"), "start_table")
        .select("direction", "start_table", F.col("start_table").alias("node"), F.lit(0).alias("depth"))
    )
    level = _stored(level)
    visited = level
    found = []
    depth = 0
    while True:
        depth += 1
        reached = level.join(step, ["direction", "node"]).select("direction", "start_table", F.col("next").alias("node"))
        fresh = reached.distinct().join(visited, keys, "left_anti").withColumn("depth", F.lit(depth))
        level = _stored(fresh)
        if level.isEmpty():
            break
        found.append(level)
        visited = visited.unionByName(level)
        if depth % COLLAPSE_EVERY == 0:
            visited = _stored(visited)
    if not found:
        return spark.createDataFrame([], "direction string, start_table string, related_table string, depth int")
    return reduce(DataFrame.unionByName, found).select(
        "direction", "start_table", F.col("node").alias("related_table"), "depth"
    )


def lineage_closure(edges: DataFrame, starts: DataFrame, direction: str = "upstream") -> DataFrame:
    """Every table related to each start table, with the fewest edges between them.

    ``edges`` has ``source_table, target_table``; ``starts`` has ``start_table``.
    ``upstream`` follows edges against their direction (what a table depends
    on), ``downstream`` along it (what depends on the table).  The start table
    itself is never reported.  Output: ``start_table, related_table, depth``.
    """
    if direction not in ("upstream", "downstream"):
        raise ValueError("direction must be 'upstream' or 'downstream'")
    return _closure(edges, starts, [direction]).drop("direction")


def lineage_both_ways(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Upstream and downstream closure of each start table in one walk, labelled by ``direction``."""
    return _closure(edges, starts, ["upstream", "downstream"]).select(
        "start_table", "direction", "related_table", "depth"
    )


def lineage_degree(edges: DataFrame) -> DataFrame:
    """Per table: how many distinct tables feed it directly and how many it feeds.

    Self-edges count on both sides.  One row per table that appears in any edge.
    """
    fan_in = edges.groupBy(F.col("target_table").alias("table_name")).agg(F.count(F.lit(1)).alias("direct_sources"))
    fan_out = edges.groupBy(F.col("source_table").alias("table_name")).agg(F.count(F.lit(1)).alias("direct_dependents"))
    return fan_in.join(fan_out, "table_name", "full").select(
        "table_name",
        F.coalesce("direct_sources", F.lit(0)).alias("direct_sources"),
        F.coalesce("direct_dependents", F.lit(0)).alias("direct_dependents"),
    )
