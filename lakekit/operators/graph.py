"""Graph operators over edge tables: components, cycles and levels.

Every operator repeats a step that passes values along the edges until nothing changes.
A few steps run as one plan, then the state is stored in the shared checkpoint folder, so plans stay small.
Values are combined before and after each shuffle; a node with very many edges is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators.lineage import _stored
from lakekit.session import shared_dir


def _by_node(edges: DataFrame) -> DataFrame:
    """The edges, stored and dealt out by ``node`` as aggregates by node are, so that no step shuffles them again."""
    return _stored(edges.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"))


def _received(state: DataFrame, passed: DataFrame, combine: Callable) -> DataFrame:
    """Each node's values combined with those ``passed`` to it, and whether that ``moved`` any."""
    values = [c for c in state.columns if c not in ("node", "moved")]
    rows = state.select("node", *values, F.lit(True).alias("own")).unionAll(passed.select("node", *values, F.lit(False)))
    moved = reduce(lambda a, b: a | b, [combine(c) != F.max(F.when(F.col("own"), F.col(c))) for c in values])
    return rows.groupBy("node").agg(*[combine(c).alias(c) for c in values], moved.alias("moved"))


def _settled(state: DataFrame, step: Callable[[DataFrame], DataFrame], steps: int = 5) -> DataFrame:
    """Repeat ``step`` until it moves no row; ``steps`` of them are one plan."""
    shared_dir(state.sparkSession)
    while True:
        state = _stored(reduce(lambda now, _: step(now), range(steps), state))
        if state.where("moved").isEmpty():
            return state.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) reaches, in either direction.

    Each node takes the smallest label around it, then the label of its label, which
    halves long chains.  Returns ``node`` and ``component`` for every node of a link.
    """
    shared_dir(links.sparkSession)
    ways = _by_node(links.select(F.col("a").alias("node"), F.col("b").alias("to")).unionAll(links.select("b", "a")).distinct())

    def step(labels: DataFrame) -> DataFrame:
        near = ways.join(labels, "node").select(F.col("to").alias("node"), "label")
        least = _received(labels, near, F.min)
        of_label = least.select(F.col("node").alias("label"), F.col("label").alias("next"))
        return least.join(of_label, "label").select("node", F.col("next").alias("label"), "moved")

    nodes = ways.select("node", F.col("node").alias("label")).distinct()
    return _settled(nodes, step, steps=2).withColumnRenamed("label", "component")


def cycles(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (``source``, ``target``; long ids) that lie on a cycle with others: ``node`` and ``cycle``.

    Each node learns the smallest id among the nodes that lead to it and among those it leads to.  Where both are one
    node, it lies on a cycle with that node.  Other cycles run within nodes that agree on both ids, so all edges
    between nodes that differ are dropped and the rest is searched again.  With ids that are hashes this ends after few turns.
    """
    shared_dir(edges.sparkSession)
    edges = _stored(edges.where("source != target").select("source", "target").distinct())
    found = []
    while not edges.isEmpty():
        ways = _by_node(edges.select(F.col("source").alias("node"), F.col("target").alias("to"), F.lit(True).alias("along")).unionAll(
            edges.select("target", "source", F.lit(False))))

        def step(state: DataFrame, ways: DataFrame = ways) -> DataFrame:
            passed = ways.join(state, "node").select(F.col("to").alias("node"), F.when(F.col("along"), F.col("before")).alias("before"),
                                                     F.when(~F.col("along"), F.col("after")).alias("after"))
            return _received(state, passed, F.min)

        nodes = ways.select("node", F.col("node").alias("before"), F.col("node").alias("after")).distinct()
        state = _settled(nodes, step)
        found.append(state.where("before = after").select("node", F.col("before").alias("cycle")))
        open_nodes = state.where("before != after")
        ends = [open_nodes.select(F.col("node").alias(end), "before", "after") for end in ("source", "target")]
        edges = _stored(edges.join(ends[0], "source").join(ends[1], ["target", "before", "after"]).select("source", "target"))
    if not found:
        return edges.select(F.col("source").alias("node"), F.col("target").alias("cycle"))
    # A node that no one leads back to is found as a cycle of its own.
    alone = reduce(DataFrame.unionAll, found)
    return alone.join(alone.where("node != cycle").select("cycle").distinct(), "cycle", "left_semi").select("node", "cycle")


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The most edges on a path that ends at each of ``nodes`` (``node``), for ``edges`` without cycles: ``node`` and ``level``."""
    shared_dir(nodes.sparkSession)
    edges = _by_node(edges.select(F.col("source").alias("node"), "target").distinct())

    def step(state: DataFrame) -> DataFrame:
        fed = edges.join(state, "node").select(F.col("target").alias("node"), (F.col("level") + 1).alias("level"))
        return _received(state, fed, F.max)

    return _settled(nodes.select("node", F.lit(0).alias("level")).distinct(), step)
