"""Jobs over the versioned customer change table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.defaults import REPORT_AS_OF
from lakekit.operators import changes
from lakekit.sources.tables import read_table

CHANGES = "customer_versions"
STATE_COLUMNS = ["customer_id", "name", "email", "status", "region", "lifetime_value"]


def change_history_job(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return changes.change_history(read_table(spark, tables_dir, CHANGES), limit)


def table_as_of_version_job(spark: SparkSession, tables_dir: str, version: int = 20) -> DataFrame:
    return changes.state_as_of(read_table(spark, tables_dir, CHANGES), version)


def version_changes_job(spark: SparkSession, tables_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    return changes.version_changes(read_table(spark, tables_dir, CHANGES), a, b)


def restore_version_job(spark: SparkSession, table_root: str, version: int = 20, now=REPORT_AS_OF) -> DataFrame:
    """Restore the change table stored under ``table_root`` to ``version``; returns the new version's rows."""
    return changes.ChangeTable(spark, table_root).restore(version, now).select(*STATE_COLUMNS, *changes.META_COLUMNS)


def retention_purge_job(spark: SparkSession, table_root: str, now="2024-10-01 00:00:00", retention_hours: float = 168) -> DataFrame:
    """Purge the change table stored under ``table_root``; returns the remaining rows."""
    return changes.ChangeTable(spark, table_root).purge(now, retention_hours).select(*STATE_COLUMNS, *changes.META_COLUMNS)


# --- reference SQL (DuckDB) --------------------------------------------------

CHANGE_HISTORY_SQL = """
SELECT _version, max(_commit_ts) AS _commit_ts, count(*) AS num_rows,
       count(*) FILTER (WHERE _operation = 'INSERT') AS num_inserted,
       count(*) FILTER (WHERE _operation = 'UPDATE') AS num_updated,
       count(*) FILTER (WHERE _operation = 'DELETE') AS num_deleted
FROM customer_versions GROUP BY _version ORDER BY _version DESC LIMIT 20
"""


def state_sql(version: int | str) -> str:
    """DuckDB statement of the state at ``version`` (deleted rows included, flagged)."""
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _version DESC) AS rn
        FROM customer_versions WHERE _version <= {version}
    ) WHERE rn = 1"""


TABLE_AS_OF_VERSION_SQL = f"""
SELECT customer_id, name, email, status, region, lifetime_value
FROM ({state_sql(20)}) WHERE NOT _deleted
"""

VERSION_CHANGES_SQL = f"""
WITH a AS (SELECT * FROM ({state_sql(10)}) WHERE NOT _deleted),
     b AS (SELECT * FROM ({state_sql(20)}) WHERE NOT _deleted)
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN a.name ELSE b.name END AS name,
       CASE WHEN b.customer_id IS NULL THEN a.email ELSE b.email END AS email,
       CASE WHEN b.customer_id IS NULL THEN a.status ELSE b.status END AS status,
       CASE WHEN b.customer_id IS NULL THEN a.region ELSE b.region END AS region,
       CASE WHEN b.customer_id IS NULL THEN a.lifetime_value ELSE b.lifetime_value END AS lifetime_value,
       CASE WHEN a.customer_id IS NULL THEN 'insert' WHEN b.customer_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.status IS DISTINCT FROM b.status
   OR a.region IS DISTINCT FROM b.region OR a.lifetime_value IS DISTINCT FROM b.lifetime_value
"""

RESTORE_VERSION_SQL = f"""
WITH a AS (SELECT * FROM ({state_sql(20)}) WHERE NOT _deleted),
     c AS (SELECT * FROM ({state_sql('(SELECT max(_version) FROM customer_versions)')}) WHERE NOT _deleted)
SELECT coalesce(a.customer_id, c.customer_id) AS customer_id,
       a.name, a.email, a.status, a.region, a.lifetime_value,
       (SELECT max(_version) + 1 FROM customer_versions) AS _version,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _commit_ts,
       CASE WHEN a.customer_id IS NULL THEN 'DELETE' ELSE 'RESTORE' END AS _operation,
       a.customer_id IS NULL AS _deleted
FROM a FULL OUTER JOIN c ON a.customer_id = c.customer_id
WHERE a.customer_id IS NULL OR c.customer_id IS NULL
   OR a.name IS DISTINCT FROM c.name OR a.email IS DISTINCT FROM c.email OR a.status IS DISTINCT FROM c.status
   OR a.region IS DISTINCT FROM c.region OR a.lifetime_value IS DISTINCT FROM c.lifetime_value
"""

RETENTION_PURGE_SQL = """
SELECT customer_id, name, email, status, region, lifetime_value, _version, _commit_ts, _operation, _deleted
FROM (
    SELECT *, min(_commit_ts) OVER (PARTITION BY customer_id ORDER BY _version
                                    RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_commit
    FROM customer_versions
)
WHERE next_commit IS NULL OR next_commit >= TIMESTAMPTZ '2024-10-01 00:00:00+00' - INTERVAL 168 HOUR
"""
