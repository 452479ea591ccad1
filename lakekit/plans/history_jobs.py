"""Jobs over time: customer history, the fate of landed rows, revenue by region, and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import erasure, history
from lakekit.plans.refinement import _CLEANSED_CTE
from lakekit.session import scratch_dir
from lakekit.sources.tables import read_table, table_path


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer and period of unchanged attributes."""
    return history.customer_history(read_table(spark, tables_dir, "bronze_customers"))


def layer_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: how many rows reached gold, and where the others were dropped."""
    return history.layer_reconciliation(read_table(spark, tables_dir, "bronze_customers"))


def monthly_region_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by the region customers had when they ordered."""
    return history.monthly_region_revenue(
        read_table(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "customer_versions")
    )


def erase_customers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer tables anew without deleted customers; returns the stored record of what left.

    The tables go to ``out_dir`` under their names (a new folder in the shared
    folder by default), with the record as ``erasures``.  The input stays until
    its owner switches to the new tables.  A run over the new tables erases nobody.
    """
    out_dir = out_dir or scratch_dir(spark, "erased")
    names = ["customer_versions", "bronze_customers", "transactions", "account_profiles"]
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    customer = {name: F.col("customer_id") for name in names}
    customer["bronze_customers"] = erasure.payload_customer("raw_data")

    ids = table_path(out_dir, "erased_customers")
    erasure.deleted_customers(tables["customer_versions"]).write.parquet(ids)
    erased = spark.read.parquet(ids)
    counted = dict(zip(["version_rows", "bronze_rows", "transaction_rows", "profile_rows"], names))
    report = erasure.erasure_report({column: (tables[name], customer[name]) for column, name in counted.items()}, erased)
    report.write.parquet(table_path(out_dir, "erasures"))
    for name, df in tables.items():
        erasure.without_customers(df, customer[name], erased).write.parquet(table_path(out_dir, name))
    return read_table(spark, out_dir, "erasures")


# --- reference SQL (DuckDB) --------------------------------------------------

CUSTOMER_HISTORY_SQL = f"""
WITH {_CLEANSED_CTE},
versions AS (
    SELECT * FROM cleansed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY bronze_id DESC) = 1
),
packed AS (
    SELECT customer_id, ingestion_timestamp AS valid_from,
           {{'first_name': first_name, 'last_name': last_name, 'email': email, 'phone': phone, 'address': address,
             'city': city, 'state': state, 'zip_code': zip_code, 'country': country, 'date_of_birth': date_of_birth,
             'is_active': is_active}} AS a
    FROM versions
),
starts AS (
    SELECT * FROM packed
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT customer_id, a.first_name, a.last_name, a.email, a.phone, a.address, a.city, a.state, a.zip_code, a.country,
       a.date_of_birth, a.is_active, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
"""

LAYER_RECONCILIATION_SQL = f"""
WITH {_CLEANSED_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM bronze_customers),
ids AS (
    SELECT id, any_value(CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+') THEN TRY_CAST(cid AS BIGINT) END) AS customer_id,
           any_value(email) AS email
    FROM fields GROUP BY id
),
best AS (
    SELECT bronze_id, is_active FROM cleansed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, bronze_id DESC) = 1
),
fates AS (
    SELECT n.file_name,
           CASE WHEN n.copy > 1 THEN 'copies'
                WHEN NOT coalesce(json_valid(n.raw_data), false) THEN 'not_json'
                WHEN json_type(CASE WHEN json_valid(n.raw_data) THEN n.raw_data END) <> 'OBJECT' THEN 'not_json'
                WHEN i.customer_id IS NULL THEN 'bad_id'
                WHEN NOT coalesce(i.email LIKE '%@%.%', false) THEN 'bad_email'
                WHEN b.bronze_id IS NULL THEN 'superseded'
                WHEN NOT b.is_active THEN 'inactive' ELSE 'in_gold' END AS fate
    FROM numbered n JOIN ids i USING (id) LEFT JOIN best b ON b.bronze_id = n.id
)
SELECT file_name, count(*) AS total_rows,
       count(*) FILTER (WHERE fate = 'copies') AS copies,
       count(*) FILTER (WHERE fate = 'not_json') AS not_json,
       count(*) FILTER (WHERE fate = 'bad_id') AS bad_id,
       count(*) FILTER (WHERE fate = 'bad_email') AS bad_email,
       count(*) FILTER (WHERE fate = 'superseded') AS superseded,
       count(*) FILTER (WHERE fate = 'inactive') AS inactive,
       count(*) FILTER (WHERE fate = 'in_gold') AS in_gold
FROM fates GROUP BY file_name
"""

MONTHLY_REGION_REVENUE_SQL = """
WITH orders AS (SELECT row_number() OVER () AS n, * FROM transactions),
placed AS (
    SELECT o.n, arg_max({'region': v.region, 'gone': v._deleted}, v._version) AS state
    FROM orders o JOIN customer_versions v ON v.customer_id = o.customer_id AND v._commit_ts <= o.transaction_date
    GROUP BY o.n
)
SELECT strftime(timezone('UTC', transaction_date), '%Y-%m') AS txn_month,
       CASE WHEN NOT state.gone THEN state.region END AS region,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM orders LEFT JOIN placed USING (n) GROUP BY ALL
"""

ERASE_CUSTOMERS_SQL = """
WITH gone AS (SELECT customer_id FROM customer_versions GROUP BY customer_id HAVING arg_max(_deleted, _version)),
named AS (
    SELECT regexp_extract(trim(json_extract_string(raw_data, '$.customer_id'), ' '), '^C? *([+-]?[0-9]+) *([.]0)?$', 1) AS cid
    FROM bronze_customers WHERE json_valid(raw_data)
)
SELECT customer_id,
       (SELECT count(*) FROM customer_versions v WHERE v.customer_id = g.customer_id) AS version_rows,
       (SELECT count(*) FROM named n WHERE TRY_CAST(n.cid AS BIGINT) = g.customer_id) AS bronze_rows,
       (SELECT count(*) FROM transactions t WHERE t.customer_id = g.customer_id) AS transaction_rows,
       (SELECT count(*) FROM account_profiles p WHERE p.customer_id = g.customer_id) AS profile_rows
FROM gone g
"""
