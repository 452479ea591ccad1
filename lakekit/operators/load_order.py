"""The order in which tables must be loaded so that each comes after everything it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators import graph
from lakekit.operators.lineage import lineage_edges, normalise_name


def refresh_order(flows: DataFrame) -> DataFrame:
    """A load group and level for every table of the recorded data flows.

    Tables that feed each other in a cycle share a ``load_group``, named after the smallest of them; any other
    table is its own group.  ``level`` is 0 for groups that no other group feeds, else one more than the greatest level
    that feeds them: loading level by level refreshes everything in order, and tables of a level can load at once.
    Targets without sources are tables too.  Repeated flows and edges within a group change nothing.
    """
    named = lineage_edges(flows).select("source_table", "target_table")
    tables = (flows.select(normalise_name("target").alias("table_name")).where("table_name IS NOT NULL")
              .unionAll(named.select("source_table")).distinct().withColumn("node", F.xxhash64("table_name")))
    edges = named.select(F.xxhash64("source_table").alias("source"), F.xxhash64("target_table").alias("target"))

    grouped = graph._stored(tables.join(graph.cycles(edges), "node", "left").select(
        "table_name", "node", F.coalesce("cycle", "node").alias("group")))
    of_source = grouped.select(F.col("node").alias("source"), F.col("group").alias("from"))
    of_target = grouped.select(F.col("node").alias("target"), F.col("group").alias("to"))
    between = edges.join(of_source, "source").join(of_target, "target").where("from != to").select(
        F.col("from").alias("source"), F.col("to").alias("target"))
    level = graph.levels(grouped.select(F.col("group").alias("node")), between).withColumnRenamed("node", "group")
    names = grouped.groupBy("group").agg(F.min("table_name").alias("load_group"))
    return grouped.join(names, "group").join(level, "group").select("table_name", "load_group", "level")
