"""Lineage jobs over recorded data flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators import lineage, load_order
from lakekit.sources.tables import read_table

# Start tables of the standing lineage reports.
UPSTREAM_STARTS = ["main.gold.customer_analytics", "analytics.reporting.daily_revenue"]
DOWNSTREAM_STARTS = ["main.silver.customers", "main.silver.orders"]
BOTH_WAYS_STARTS = ["main.silver.customers", "main.gold.customer_analytics"]


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.lineage_edges(read_table(spark, tables_dir, "lineage_flows"))


def _starts(spark: SparkSession, names) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "start_table string")


def lineage_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def lineage_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct fan-in and fan-out of every table in the recorded flows."""
    return lineage.lineage_degree(_edges(spark, tables_dir))


def lineage_upstream_job(spark: SparkSession, tables_dir: str, starts=None) -> DataFrame:
    return lineage.lineage_closure(_edges(spark, tables_dir), _starts(spark, starts or UPSTREAM_STARTS), "upstream")


def lineage_downstream_job(spark: SparkSession, tables_dir: str, starts=None) -> DataFrame:
    return lineage.lineage_closure(_edges(spark, tables_dir), _starts(spark, starts or DOWNSTREAM_STARTS), "downstream")


def lineage_table_job(spark: SparkSession, tables_dir: str, starts=None) -> DataFrame:
    return lineage.lineage_both_ways(_edges(spark, tables_dir), _starts(spark, starts or BOTH_WAYS_STARTS))


def refresh_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load group and level of every table in the recorded flows, for a full refresh."""
    return load_order.refresh_order(read_table(spark, tables_dir, "lineage_flows"))


# --- reference SQL (DuckDB) --------------------------------------------------

_EDGES_CTE = """
flows AS (
    SELECT flow_id, lower(trim(target, ' ')) AS target_table,
           list_transform(list_filter(sources, lambda x: x IS NOT NULL), lambda x: lower(trim(x, ' '))) AS srcs
    FROM lineage_flows
),
e AS (
    SELECT DISTINCT s AS source_table, target_table FROM flows, unnest(srcs) AS u(s)
)"""

LINEAGE_EDGES_SQL = f"""
WITH {_EDGES_CTE},
labelled AS (
    SELECT s AS source_table, target_table, flow_id,
           array_to_string(srcs, ' + ') || ' → ' || target_table AS flow_label
    FROM flows, unnest(srcs) AS u(s)
)
SELECT source_table, target_table, arg_min(flow_label, flow_id) AS flow_label
FROM labelled GROUP BY source_table, target_table
"""


LINEAGE_DEGREE_SQL = f"""
WITH {_EDGES_CTE},
fan_in AS (SELECT target_table AS table_name, count(*) AS direct_sources FROM e GROUP BY 1),
fan_out AS (SELECT source_table AS table_name, count(*) AS direct_dependents FROM e GROUP BY 1)
SELECT coalesce(i.table_name, o.table_name) AS table_name,
       coalesce(direct_sources, 0) AS direct_sources, coalesce(direct_dependents, 0) AS direct_dependents
FROM fan_in i FULL OUTER JOIN fan_out o ON i.table_name = o.table_name
"""


def _walk_sql(starts: list[str], here: str, there: str, name: str) -> str:
    values = ", ".join(f"('{s}')" for s in starts)
    return f"""
{name}_starts(start_table) AS (VALUES {values}),
{name}(start_table, node, depth) USING KEY (start_table, node) AS (
    SELECT start_table, start_table, 0 FROM {name}_starts
    UNION
    SELECT w.start_table, e.{there}, w.depth + 1
    FROM {name} w JOIN e ON e.{here} = w.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.{name} r WHERE r.start_table = w.start_table AND r.node = e.{there})
)"""


LINEAGE_UPSTREAM_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
{_walk_sql(UPSTREAM_STARTS, "target_table", "source_table", "up")}
SELECT start_table, node AS related_table, depth FROM up WHERE depth > 0
"""

LINEAGE_DOWNSTREAM_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
{_walk_sql(DOWNSTREAM_STARTS, "source_table", "target_table", "down")}
SELECT start_table, node AS related_table, depth FROM down WHERE depth > 0
"""

LINEAGE_TABLE_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
{_walk_sql(BOTH_WAYS_STARTS, "target_table", "source_table", "up")},
{_walk_sql(BOTH_WAYS_STARTS, "source_table", "target_table", "down")}
SELECT start_table, 'upstream' AS direction, node AS related_table, depth FROM up WHERE depth > 0
UNION ALL
SELECT start_table, 'downstream', node, depth FROM down WHERE depth > 0
"""

REFRESH_ORDER_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
tables AS (SELECT target_table AS t FROM flows UNION SELECT source_table FROM e),
reach(a, b) AS (SELECT t, t FROM tables UNION SELECT r.a, e.target_table FROM reach r JOIN e ON e.source_table = r.b),
grouped AS (
    SELECT r.a AS t, min(r.b) AS g FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a GROUP BY r.a
),
between AS (
    SELECT DISTINCT f.g AS src, t.g AS dst FROM e JOIN grouped f ON f.t = source_table JOIN grouped t ON t.t = target_table
    WHERE f.g <> t.g
),
paths(g, level) AS (SELECT g, 0 FROM grouped UNION SELECT dst, level + 1 FROM paths JOIN between ON src = g)
SELECT t AS table_name, g AS load_group, max(level) AS level FROM grouped JOIN paths USING (g) GROUP BY t, g
"""
