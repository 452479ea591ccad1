"""Data-quality jobs over the named tables.

Defaults name the tables, columns and rule sets of the standard checks; every
job takes them as parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.defaults import REPORT_AS_OF
from lakekit.functions import utc_date
from lakekit.operators import quality
from lakekit.operators.drift import value_drift
from lakekit.operators.keys import candidate_keys
from lakekit.plans import refinement
from lakekit.sources.tables import read_table

# The standing rule set for the transactions table.
TRANSACTION_RULES = [
    {"name": "no_null_customer", "type": "null_check", "column": "customer_id", "max_null_percentage": 1.0},
    {"name": "unique_txn", "type": "duplicate_check", "columns": ["transaction_id"], "max_duplicates": 0},
    {"name": "amount_range", "type": "range_check", "column": "amount", "min_value": 0, "max_value": 100000},
    {"name": "category_nulls", "type": "null_check", "column": "category"},
    {"name": "freshness", "type": "freshness_check"},
]

# The standing rule set for account profiles.
PROFILE_RULES = [
    {"name": "no_null_email", "type": "null_check", "column": "email", "max_null_percentage": 0.0},
    {"name": "no_duplicates", "type": "duplicate_check", "columns": ["customer_id"], "max_duplicates": 0},
]

# Tables profiled by the table report, with their key columns.
REPORT_TABLES = [
    ("bronze_customers", ["id"]),
    ("transactions", ["transaction_id"]),
    ("account_profiles", ["customer_id"]),
    ("grant_events", ["seq"]),
    ("storage_files", ["file_path"]),
]

# Tables whose possible keys are listed, to choose those of upserts and duplicate checks.
KEYED_TABLES = ("transactions", "customer_versions", "landing_records", "account_profiles", "grant_events")


def null_percentage_job(spark: SparkSession, tables_dir: str, table="transactions", column="category") -> DataFrame:
    return quality.null_percentage(read_table(spark, tables_dir, table), column)


def duplicates_job(spark: SparkSession, tables_dir: str, table="transactions", keys=("transaction_id", "customer_id")) -> DataFrame:
    return quality.duplicates(read_table(spark, tables_dir, table), list(keys))


def range_job(spark: SparkSession, tables_dir: str, table="transactions", column="amount", min_value=0, max_value=10000) -> DataFrame:
    return quality.value_range(read_table(spark, tables_dir, table), column, min_value, max_value)


def score_job(spark: SparkSession, tables_dir: str, table="transactions", rules=None) -> DataFrame:
    return quality.quality_score(read_table(spark, tables_dir, table), rules or TRANSACTION_RULES)


def bronze_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_bronze(read_table(spark, tables_dir, "bronze_customers"))


def silver_check_job(spark: SparkSession, tables_dir: str, keys=("customer_id",)) -> DataFrame:
    return quality.check_silver(refinement.silver_cleanse_job(spark, tables_dir), list(keys))


def gold_check_job(spark: SparkSession, tables_dir: str, now=REPORT_AS_OF) -> DataFrame:
    return quality.check_gold(refinement.gold_customer_analytics_job(spark, tables_dir, now))


def report_job(spark: SparkSession, tables_dir: str, table="transactions", layer="silver", keys=("transaction_id",)) -> DataFrame:
    return quality.quality_report(read_table(spark, tables_dir, table), layer, list(keys))


def table_report_job(spark: SparkSession, tables_dir: str, tables=None) -> DataFrame:
    """Quality reports of several named tables, stacked; the layer is the table name."""
    parts = [
        quality.quality_report(read_table(spark, tables_dir, name), name, keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in (tables or REPORT_TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)


def table_rules_job(spark: SparkSession, tables_dir: str, table="account_profiles", rules=None) -> DataFrame:
    scored = quality.quality_score(read_table(spark, tables_dir, table), rules or PROFILE_RULES)
    return scored.select(F.lit(table).alias("table_name"), "rule_name", "passed", "score")


def layer_check_job(spark: SparkSession, tables_dir: str, layers=("Bronze", "SILVER", "gold"), now=REPORT_AS_OF) -> DataFrame:
    """Check each layer's table with the check of its layer (names ignore case)."""
    sources = {
        "bronze": lambda: read_table(spark, tables_dir, "bronze_customers"),
        "silver": lambda: refinement.silver_latest_job(spark, tables_dir, now),
        "gold": lambda: refinement.gold_customer_analytics_job(spark, tables_dir, now),
    }
    parts = []
    for layer in layers:
        key = layer.lower()
        if key not in sources:
            raise ValueError(f"unknown layer {layer!r}")
        parts.append(quality.check_layer(sources[key](), layer, ["customer_id"]))
    return reduce(DataFrame.unionByName, parts)


def candidate_keys_job(spark: SparkSession, tables_dir: str, tables=KEYED_TABLES) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each table."""
    keys = [(name, key) for name in tables for key in candidate_keys(read_table(spark, tables_dir, name))]
    return spark.createDataFrame(keys, "table_name string, key_columns array<string>")


def load_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose transaction amounts are distributed differently from those of the month before."""
    month = F.date_format(utc_date("transaction_date"), "yyyy-MM")
    found = value_drift(read_table(spark, tables_dir, "transactions").select(month.alias("period"), F.col("amount").alias("value")))
    return found.select(F.col("period").alias("txn_month"), F.col("previous_period").alias("previous_month"),
                        F.col("value_count").alias("amount_count"), "distance", "drifted")


# --- reference SQL (DuckDB) --------------------------------------------------

NULL_PERCENTAGE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE category IS NULL) / count(*) * 100.0 END AS null_percentage
FROM transactions
"""

DUPLICATES_SQL = """
SELECT (SELECT count(*) FROM transactions)
     - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, customer_id FROM transactions)) AS duplicates
"""

RANGE_SQL = """
SELECT min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS avg_value,
       count(*) FILTER (WHERE amount < 0) + count(*) FILTER (WHERE amount > 10000) AS violations,
       count(*) FILTER (WHERE amount < 0) AS min_violations,
       count(*) FILTER (WHERE amount > 10000) AS max_violations
FROM transactions
"""

SCORE_SQL = """
WITH s AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE category IS NULL) AS null_category,
           count(*) - count(DISTINCT transaction_id)
               - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS dup_txn,
           count(*) FILTER (WHERE amount < 0 OR amount > 100000) AS out_of_range
    FROM transactions
),
r AS (
    SELECT 'no_null_customer' AS rule_name, 'null_check' AS rule_type,
           CASE WHEN n = 0 THEN 0.0 ELSE null_customer / n * 100.0 END <= 1.0 AS passed FROM s
    UNION ALL SELECT 'unique_txn', 'duplicate_check', dup_txn <= 0 FROM s
    UNION ALL SELECT 'amount_range', 'range_check', out_of_range = 0 FROM s
    UNION ALL SELECT 'category_nulls', 'null_check',
           CASE WHEN n = 0 THEN 0.0 ELSE null_category / n * 100.0 END <= 10.0 FROM s
    UNION ALL SELECT 'freshness', 'freshness_check', false
)
SELECT rule_name, rule_type, passed,
       (SELECT count(*) FILTER (WHERE passed) FROM r) / (SELECT count(*) FROM r)::DOUBLE AS score
FROM r
"""

BRONZE_CHECK_SQL = """
SELECT count(*) AS record_count, count(*) > 0 AS has_data,
       CASE WHEN count(*) > 0 THEN 1.0 ELSE 0.0 END AS score
FROM bronze_customers
"""

SILVER_CHECK_SQL = f"""
WITH silver AS ({refinement.CLEANSED_CUSTOMERS_SQL}),
s AS (
    SELECT count(*) AS record_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM silver)) AS duplicates,
           count(*) FILTER (WHERE customer_id IS NULL) = 0 AS no_null_keys
    FROM silver
)
SELECT record_count, duplicates, duplicates = 0 AS no_duplicates, no_null_keys,
       ((duplicates = 0)::INT + no_null_keys::INT) / 2.0 AS score
FROM s
"""

GOLD_CHECK_SQL = f"""
WITH gold AS ({refinement.GOLD_CUSTOMER_ANALYTICS_SQL}),
s AS (
    SELECT count(*) AS record_count,
           count(*) FILTER (WHERE total_revenue < 0) AS negative_revenue,
           count(*) FILTER (WHERE total_orders < 0) AS negative_orders
    FROM gold
)
SELECT record_count, negative_revenue, negative_orders, record_count > 0 AS has_aggregations,
       CASE WHEN negative_revenue > 0 OR negative_orders > 0 THEN 0.8 ELSE 1.0 END AS score
FROM s
"""


def _report_sql(table: str, columns: list[str], keys: list[str], layer: str, with_table: bool) -> str:
    """DuckDB statement of one table's quality report (reference for the report jobs)."""
    dup = (
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {table}))" if keys else "0"
    )
    nulls = ",\n           ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n{i}" for i, c in enumerate(columns))
    profile = "\n    UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, "
        f"CASE WHEN total = 0 THEN 0.0 ELSE n{i} / total * 100.0 END AS null_percentage, n{i} > 0 AS has_nulls FROM s"
        for i, c in enumerate(columns)
    )
    prefix = f"'{table}' AS table_name, " if with_table else ""
    return f"""
SELECT * FROM (
WITH s AS (
    SELECT count(*) AS total, {dup} AS dups,
           {nulls}
    FROM {table}
),
p AS (
    {profile}
),
high AS (SELECT string_agg(column_name, ', ' ORDER BY pos) AS names FROM p WHERE null_percentage > 50)
SELECT {prefix}'{layer}' AS layer, s.total AS total_records, {len(columns)} AS total_columns, s.dups AS duplicates,
       p.column_name, p.null_percentage, p.has_nulls,
       list_filter([CASE WHEN s.dups > 0 THEN 'Found ' || s.dups || ' duplicate records. Consider deduplication.' END,
                    CASE WHEN high.names IS NOT NULL THEN 'Columns with >50% nulls: ' || high.names END],
                   lambda x: x IS NOT NULL) AS recommendations
FROM p, s, high
)"""


_TABLE_COLUMNS = {
    "bronze_customers": ["id", "raw_data", "source_system", "ingestion_timestamp", "file_name", "file_metadata"],
    "transactions": ["transaction_id", "customer_id", "amount", "transaction_date", "category"],
    "account_profiles": ["customer_id", "owner_email", "region", "email", "phone", "credit_card"],
    "grant_events": ["seq", "event_ts", "action", "securable_type", "full_name", "principal", "privilege"],
    "storage_files": ["file_path", "table_name", "partition", "size_bytes", "modification_time"],
}

REPORT_SQL = _report_sql("transactions", _TABLE_COLUMNS["transactions"], ["transaction_id"], "silver", False)

TABLE_REPORT_SQL = "\nUNION ALL\n".join(
    _report_sql(t, _TABLE_COLUMNS[t], k, t, True) for t, k in REPORT_TABLES
)

TABLE_RULES_SQL = """
WITH s AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE email IS NULL) AS null_email,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM account_profiles)) AS dups
    FROM account_profiles
),
r AS (
    SELECT 'no_null_email' AS rule_name, CASE WHEN n = 0 THEN 0.0 ELSE null_email / n * 100.0 END <= 0.0 AS passed FROM s
    UNION ALL SELECT 'no_duplicates', dups <= 0 FROM s
)
SELECT 'account_profiles' AS table_name, rule_name, passed,
       (SELECT count(*) FILTER (WHERE passed) FROM r) / 2.0 AS score
FROM r
"""

LAYER_CHECK_SQL = f"""
WITH silver AS ({refinement.LATEST_CUSTOMERS_SQL}),
gold AS ({refinement.GOLD_CUSTOMER_ANALYTICS_SQL})
SELECT 'bronze' AS layer, count(*) AS record_count, CASE WHEN count(*) > 0 THEN 1.0 ELSE 0.0 END AS score
FROM bronze_customers
UNION ALL
SELECT 'silver', count(*),
       ((count(*) = (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM silver)))::INT
        + (count(*) FILTER (WHERE customer_id IS NULL) = 0)::INT) / 2.0
FROM silver
UNION ALL
SELECT 'gold', count(*),
       CASE WHEN count(*) FILTER (WHERE total_revenue < 0 OR total_orders < 0) > 0 THEN 0.8 ELSE 1.0 END
FROM gold
"""


# --- checks on catalog tables by name -------------------------------------------


def catalog_table_report(spark: SparkSession, table: str, keys=()) -> DataFrame:
    """Quality report of catalog table ``table`` (layer = the table name)."""
    return quality.quality_report(spark.table(table), table, list(keys))


def catalog_table_rules(spark: SparkSession, table: str, rules) -> DataFrame:
    """Score catalog table ``table`` against ``rules``."""
    return quality.quality_score(spark.table(table), rules).select(
        F.lit(table).alias("table_name"), "rule_name", "passed", "score"
    )


def catalog_layer_check(spark: SparkSession, layer: str, table: str, keys=("customer_id",)) -> DataFrame:
    """Validate catalog table ``table`` with the check of ``layer`` (case-insensitive)."""
    return quality.check_layer(spark.table(table), layer, list(keys))

LOAD_DRIFT_SQL = """
WITH a AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, amount, count(*) AS n
    FROM transactions WHERE amount IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT month, sum(n) AS n, lag(month) OVER (ORDER BY month) AS previous, lag(sum(n)) OVER (ORDER BY month) AS m
    FROM a GROUP BY month
),
sides AS (
    SELECT month AS pair, amount, n AS own, 0 AS before FROM a
    UNION ALL SELECT months.month, amount, 0, a.n FROM a JOIN months ON months.previous = a.month
),
shares AS (
    SELECT pair, sum(own) OVER upto AS own, sum(before) OVER upto AS before
    FROM sides WINDOW upto AS (PARTITION BY pair ORDER BY amount RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT month AS txn_month, previous AS previous_month, CAST(any_value(n) AS BIGINT) AS amount_count,
       max(abs(own / n - before / m)) AS distance,
       coalesce(max(abs(own / n - before / m)) > 1.36 * sqrt((any_value(n) + any_value(m)) / (any_value(n) * any_value(m))), false) AS drifted
FROM months JOIN shares ON pair = month GROUP BY month, previous
"""
