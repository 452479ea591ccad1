"""Storage and layout jobs: file statistics and health from a storage listing, column
statistics, and rewrites of catalog tables (compaction, clustering, Bloom filters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions import utc_date
from lakekit.operators import layout, running_statistics
from lakekit.session import scratch_dir
from lakekit.sources import catalog
from lakekit.sources.tables import read_table, table_path

CLUSTER_COLUMNS = ["customer_id", "transaction_date"]
FILTER_COLUMNS = ["transaction_id"]


def file_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.file_statistics(read_table(spark, tables_dir, "storage_files"))


def table_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.table_health(layout.file_statistics(read_table(spark, tables_dir, "storage_files")))


def partition_health_job(spark: SparkSession, tables_dir: str, target_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Per table partition of the storage listing: files, bytes and whether compaction would rewrite it."""
    return layout.partition_health(read_table(spark, tables_dir, "storage_files"), target_bytes)


def column_statistics_job(spark: SparkSession, tables_dir: str, table: str = "transactions",
                          catalog_table: str | None = None, store: bool = True) -> DataFrame:
    """Exact statistics of every column, also stored with the table in the catalog.

    ``catalog_table`` names an external table declared over the table's files
    (created if missing; by default in a new database) whose catalog entry
    receives the statistics.  ``store=False`` only computes them.
    """
    df = read_table(spark, tables_dir, table)
    if store:
        catalog_table = catalog_table or f"{catalog.scratch_database(spark, 'stats')}.{table}"
        if not spark.catalog.tableExists(catalog_table):
            spark.catalog.createTable(catalog_table, path=table_path(tables_dir, table), source="parquet")
        layout.store_column_statistics(spark, catalog_table)
    return layout.column_statistics(df)


def approx_column_statistics_job(spark: SparkSession, tables_dir: str, table: str = "transactions") -> DataFrame:
    """Column statistics with HyperLogLog distinct estimates (well within 5% relative error)."""
    return layout.column_statistics(read_table(spark, tables_dir, table), exact=False)


def compact_files_job(spark: SparkSession, table: str, target_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    layout.compact_table(spark, table, target_bytes)
    return spark.table(table)


def zorder_cluster_job(spark: SparkSession, table: str, columns=None) -> DataFrame:
    layout.cluster_table(spark, table, list(columns or CLUSTER_COLUMNS))
    return spark.table(table)


def bloom_filter_write_job(spark: SparkSession, table: str, columns=None) -> DataFrame:
    layout.add_bloom_filters(spark, table, list(columns or FILTER_COLUMNS))
    return spark.table(table)


def optimize_for_queries_job(spark: SparkSession, table: str, filter_columns=None, cluster_columns=None) -> DataFrame:
    """Bloom filters on the filter columns and clustering on the others in one rewrite, then statistics."""
    layout.cluster_table(
        spark, table, list(cluster_columns or CLUSTER_COLUMNS), bloom_columns=list(filter_columns or FILTER_COLUMNS)
    )
    layout.store_column_statistics(spark, table)
    return spark.table(table)


def monthly_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with ``txn_month``, the UTC ``yyyy-MM`` of the transaction date, last."""
    return transactions.withColumn("txn_month", F.date_format(utc_date("transaction_date"), "yyyy-MM"))


def optimized_write_job(spark: SparkSession, tables_dir: str, location: str | None = None,
                        table: str | None = None) -> DataFrame:
    """Write transactions by month with balanced files, then compact months left with small files.

    Without ``location``/``table`` the table goes to a new folder and database
    under the session's shared folder.
    """
    location = location or scratch_dir(spark, "monthly") + "/table"
    table = table or f"{catalog.scratch_database(spark, 'monthly')}.transactions_monthly"
    layout.balanced_partitioned_write(monthly_transactions(read_table(spark, tables_dir, "transactions")), location, ["txn_month"])
    schema = read_table(spark, tables_dir, "transactions").schema
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields] + [("txn_month", "string")]
    catalog.create_partitioned_table(spark, table, location, columns, ["txn_month"])
    listing = layout.table_listing(spark, table).withColumn("table_name", F.col("txn_month"))
    flagged = layout.table_health(layout.file_statistics(listing)).where("small_files")
    if not flagged.isEmpty():
        layout.compact_table(spark, table)
    return spark.table(table)


def optimize_layers_job(spark: SparkSession, tables: list[tuple[str, str]], cluster_key: str = "customer_id") -> DataFrame:
    """Cluster each layer table on ``cluster_key`` when it has that column, else compact it.

    ``tables`` is a list of ``(catalog table, layer)``.  One row per table:
    ``table_name`` (without database), ``layer``, ``action`` and ``row_count``
    after the rewrite.
    """
    results = []
    for name, layer in tables:
        columns = [cluster_key] if cluster_key in spark.table(name).columns else None
        action = layout.cluster_table(spark, name, columns)
        results.append((name.split(".")[-1], layer, action))
    report = spark.createDataFrame(results, "table_name string, layer string, action string")
    counts = None
    for name, _ in tables:
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.split(".")[-1]).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return report.join(counts, "table_name")


def incremental_statistics_job(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Statistics of every ``transactions`` column as of the end of each UTC month, from stored sketches.

    A first load stores all months but the last; the last one then arrives alone: only its own rows
    are read, and the statistics continue from the stored state.
    """
    state_path = state_path or scratch_dir(spark, "statistics")
    rows = read_table(spark, tables_dir, "transactions")
    day = utc_date("transaction_date")
    last = rows.agg(F.trunc(F.max(day), "month").alias("start")).first().start
    # The bound on the time stamp itself reaches the scan; a day earlier, it holds in every time zone.
    arrives_last = (day >= F.lit(last)) & (F.col("transaction_date") >= F.lit(last).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    for batch in (rows.where(day < F.lit(last)), rows.where(arrives_last)):
        running_statistics.add_batches(batch.withColumn("month", F.date_format(day, "yyyy-MM")), "month", state_path)
    return running_statistics.running_statistics(spark, state_path).withColumnRenamed("through_batch", "through_month")


# --- reference SQL (DuckDB) --------------------------------------------------

_LISTING_CTE = """
files AS (
    SELECT table_name, size_bytes,
           NOT (regexp_extract(file_path, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
                OR regexp_extract(file_path, '[^/]*$') LIKE '.%') AS is_data
    FROM storage_files
),
stats AS (
    SELECT table_name,
           count(*) FILTER (WHERE is_data) AS file_count,
           CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS total_bytes,
           avg(size_bytes) FILTER (WHERE is_data) AS avg_bytes,
           min(size_bytes) FILTER (WHERE is_data) AS min_bytes,
           max(size_bytes) FILTER (WHERE is_data) AS max_bytes
    FROM files GROUP BY table_name
)"""

FILE_STATISTICS_SQL = f"WITH {_LISTING_CTE} SELECT * FROM stats"

PARTITION_HEALTH_SQL = """
WITH files AS (
    SELECT table_name, "partition", size_bytes,
           NOT (regexp_extract(file_path, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
                OR regexp_extract(file_path, '[^/]*$') LIKE '.%') AS is_data
    FROM storage_files
)
SELECT table_name, "partition",
       count(*) FILTER (WHERE is_data) AS file_count,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS total_bytes,
       avg(size_bytes) FILTER (WHERE is_data) AS avg_bytes,
       count(*) FILTER (WHERE is_data AND size_bytes < 134217728) AS small_files,
       count(*) FILTER (WHERE is_data AND size_bytes < 134217728) > 1 AS needs_compaction
FROM files GROUP BY table_name, "partition"
"""

TABLE_HEALTH_SQL = f"""
WITH {_LISTING_CTE}
SELECT table_name, file_count, avg_bytes,
       file_count > 1000 AS too_many_files,
       coalesce(avg_bytes < 134217728, false) AS small_files,
       coalesce(avg_bytes > 536870912, false) AS large_files,
       NOT (file_count > 1000 OR coalesce(avg_bytes < 134217728, false)
            OR coalesce(avg_bytes > 536870912, false)) AS healthy
FROM stats
"""


def _column_stats_sql(columns: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, dtype, numeric in columns:
        lo = f"CAST(min({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        hi = f"CAST(max({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
            f"count(DISTINCT {name}) AS distinct_count, {lo} AS min_value, {hi} AS max_value FROM transactions"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_STATISTICS_SQL = _column_stats_sql(
    [
        ("transaction_id", "string", False),
        ("customer_id", "bigint", True),
        ("amount", "double", True),
        ("transaction_date", "timestamp", False),
        ("category", "string", False),
    ]
)

TRANSACTION_ROWS_SQL = "SELECT transaction_id, customer_id, amount, transaction_date, category FROM transactions"

MONTHLY_TRANSACTION_ROWS_SQL = """
SELECT transaction_id, customer_id, amount, transaction_date, category,
       strftime(timezone('UTC', transaction_date), '%Y-%m') AS txn_month
FROM transactions
"""
