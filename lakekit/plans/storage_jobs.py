"""Upkeep reports over storage inventories: files to remove and tables to cluster again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.defaults import REPORT_AS_OF
from lakekit.operators import packing, storage
from lakekit.sources.tables import read_table


def storage_cleanup_job(spark: SparkSession, tables_dir: str, now=REPORT_AS_OF, retention_hours: float = 168) -> DataFrame:
    """Files that no table uses any more and whose retention has passed; the owner of the storage removes them."""
    return storage.removable_files(
        read_table(spark, tables_dir, "storage_files"), read_table(spark, tables_dir, "table_files"), now, retention_hours
    )


def stale_layout_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering columns per table, and whether later appends undid the clustering."""
    return storage.stale_layouts(read_table(spark, tables_dir, "table_files"), read_table(spark, tables_dir, "file_ranges"))


def compaction_groups_job(spark: SparkSession, tables_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Which small files in use to merge into one file each, per table partition; full-size files are left alone."""
    files = packing.compaction_candidates(
        read_table(spark, tables_dir, "storage_files"), read_table(spark, tables_dir, "table_files"), target_bytes)
    return packing.compaction_groups(files, target_bytes)


# --- reference SQL (DuckDB) --------------------------------------------------

STORAGE_CLEANUP_SQL = """
WITH cut AS (SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 168 HOUR AS t),
judged AS (
    SELECT s.file_path, s.table_name,
           CASE WHEN u.file_path IS NULL AND s.modification_time < t THEN 'unused'
                WHEN u.removed_at < t THEN 'superseded' END AS reason,
           s.size_bytes
    FROM cut, storage_files s LEFT JOIN table_files u USING (file_path)
    WHERE left(regexp_extract(s.file_path, '[^/]*$'), 1) NOT IN ('_', '.')
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

# Counts, for every file, the files that its smallest value would read: the plain form of the running counts.
STALE_LAYOUT_SQL = """
WITH cur AS (SELECT * FROM table_files WHERE removed_at IS NULL),
cols AS (SELECT DISTINCT table_name, c AS column_name FROM cur, unnest(clustered_by) AS u(c) WHERE c IS NOT NULL),
f AS (
    SELECT table_name, column_name, coalesce(list_contains(clustered_by, column_name), false) AS clustered,
           CASE WHEN min_value <= max_value THEN min_value END AS lo, CASE WHEN min_value <= max_value THEN max_value END AS hi
    FROM cur JOIN cols USING (table_name) LEFT JOIN file_ranges USING (file_path, column_name)
),
looked AS (
    SELECT a.table_name, a.column_name, a.lo, a.clustered, a.n,
           sum(b.n) AS files, sum(b.n) FILTER (WHERE b.clustered) AS clustered_files,
           sum(b.n) FILTER (WHERE b.lo IS NULL OR a.lo BETWEEN b.lo AND b.hi) AS hits,
           coalesce(sum(b.n) FILTER (WHERE b.clustered AND (b.lo IS NULL OR a.lo BETWEEN b.lo AND b.hi)), 0) AS clustered_hits
    FROM (SELECT table_name, column_name, lo, clustered, count(*) AS n FROM f GROUP BY ALL) a
    JOIN (SELECT table_name, column_name, lo, hi, clustered, count(*) AS n FROM f GROUP BY ALL) b USING (table_name, column_name)
    GROUP BY ALL
),
s AS (
    SELECT table_name, column_name, any_value(clustered_files) AS clustered_files, any_value(files) AS current_files,
           sum(clustered_hits * n) FILTER (WHERE clustered AND lo IS NOT NULL) AS ch,
           sum(n) FILTER (WHERE clustered AND lo IS NOT NULL) AS cn,
           sum(hits * n) FILTER (WHERE lo IS NOT NULL) AS h, sum(n) FILTER (WHERE lo IS NOT NULL) AS hn
    FROM looked GROUP BY ALL
)
SELECT table_name, column_name, CAST(clustered_files AS BIGINT) AS clustered_files, CAST(current_files AS BIGINT) AS current_files,
       ch / (cn * clustered_files) AS clustered_share, h / (hn * current_files) AS current_share,
       coalesce(ch * 5 <= cn * clustered_files AND h * 5 > hn * current_files, false) AS stale
FROM s
"""
