"""Customer refinement jobs over the landed tables ``bronze_customers`` and ``transactions``.

Each job returns a lazy DataFrame; the reference SQL beside each job states the
same result in DuckDB over the same tables and serves as its test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.defaults import REPORT_AS_OF
from lakekit.operators import refine
from lakekit.sources.tables import read_table


def silver_cleanse_job(spark: SparkSession, tables_dir: str, now=REPORT_AS_OF) -> DataFrame:
    """Cleansed silver rows for every usable bronze payload (copies kept)."""
    return refine.silver_cleanse(read_table(spark, tables_dir, "bronze_customers"), now)


def silver_latest_job(spark: SparkSession, tables_dir: str, now=REPORT_AS_OF) -> DataFrame:
    """Silver as stored: the latest cleansed row per customer."""
    return refine.silver_latest(read_table(spark, tables_dir, "bronze_customers"), now)


def order_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer order statistics over all transactions."""
    return refine.order_rollup(read_table(spark, tables_dir, "transactions"))


def gold_customer_analytics_job(spark: SparkSession, tables_dir: str, now=REPORT_AS_OF) -> DataFrame:
    """The gold customer analytics table: one row per active customer."""
    silver = refine.active_customers(read_table(spark, tables_dir, "bronze_customers"))
    rollup = refine.order_rollup(read_table(spark, tables_dir, "transactions"))
    return refine.gold_customer_analytics(silver, rollup, now)


# --- reference SQL (DuckDB), one statement per job --------------------------

_CLEANSED_CTE = """
parsed AS (
    SELECT id, source_system, ingestion_timestamp, raw_data,
           CASE WHEN json_valid(raw_data) THEN
               CASE WHEN json_type(raw_data) = 'OBJECT' THEN raw_data END END AS j
    FROM bronze_customers
),
fields AS (
    SELECT id, source_system, ingestion_timestamp,
           trim(json_extract_string(j, '$.customer_id'), ' ') AS cid,
           json_extract_string(j, '$.first_name') AS first_name,
           json_extract_string(j, '$.last_name') AS last_name,
           json_extract_string(j, '$.email') AS email,
           json_extract_string(j, '$.phone') AS phone,
           json_extract_string(j, '$.address') AS address,
           json_extract_string(j, '$.city') AS city,
           json_extract_string(j, '$.state') AS state,
           json_extract_string(j, '$.zip_code') AS zip_code,
           json_extract_string(j, '$.country') AS country,
           json_extract_string(j, '$.date_of_birth') AS date_of_birth,
           json_extract_string(j, '$.status') AS status
    FROM parsed
),
cleansed AS (
    SELECT CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS customer_id,
           upper(trim(first_name, ' ')) AS first_name,
           upper(trim(last_name, ' ')) AS last_name,
           lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           trim(address, ' ') AS address,
           upper(trim(city, ' ')) AS city,
           upper(trim(state, ' ')) AS state,
           regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_code,
           upper(trim(country, ' ')) AS country,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at,
           coalesce(status = 'active', false) AS is_active,
           1.0::DOUBLE AS data_quality_score,
           source_system,
           CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date,
           id AS bronze_id,
           ingestion_timestamp
    FROM fields
    WHERE email LIKE '%@%.%'
)"""

_SILVER_SELECT = """customer_id, first_name, last_name, email, phone, address, city, state, zip_code,
       country, date_of_birth, created_at, updated_at, is_active, data_quality_score,
       source_system, ingestion_date"""

CLEANSED_CUSTOMERS_SQL = f"""
WITH {_CLEANSED_CTE}
SELECT {_SILVER_SELECT}
FROM cleansed
WHERE customer_id IS NOT NULL
"""

_LATEST_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY ingestion_timestamp DESC, bronze_id DESC) AS rn
        FROM cleansed WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
)"""

LATEST_CUSTOMERS_SQL = f"""
WITH {_CLEANSED_CTE},
{_LATEST_CTE}
SELECT {_SILVER_SELECT}
FROM latest
"""

_ROLLUP_CTE = """
orders AS (
    SELECT customer_id, amount, category,
           CAST(timezone('UTC', transaction_date) AS DATE) AS order_date
    FROM transactions WHERE customer_id IS NOT NULL
),
category_counts AS (
    SELECT customer_id, category, count(*) AS n
    FROM orders WHERE category IS NOT NULL GROUP BY customer_id, category
),
favourite AS (
    SELECT customer_id, category AS preferred_category FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, category ASC) AS rn
        FROM category_counts
    ) WHERE rn = 1
),
rollup AS (
    SELECT o.customer_id,
           count(*) AS total_orders,
           CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           any_value(f.preferred_category) AS preferred_category
    FROM orders o LEFT JOIN favourite f USING (customer_id)
    GROUP BY o.customer_id
)"""

ORDER_ROLLUP_SQL = f"""
WITH {_ROLLUP_CTE}
SELECT customer_id, total_orders, total_revenue, first_order_date, last_order_date, preferred_category
FROM rollup
"""

GOLD_CUSTOMER_ANALYTICS_SQL = f"""
WITH {_CLEANSED_CTE},
{_LATEST_CTE},
{_ROLLUP_CTE}
SELECT l.customer_id,
       l.first_name || ' ' || l.last_name AS customer_name,
       l.email,
       CASE WHEN coalesce(r.total_revenue, 0) > 10000 THEN 'Premium'
            WHEN coalesce(r.total_revenue, 0) > 5000 THEN 'Standard'
            ELSE 'Basic' END AS customer_segment,
       coalesce(r.total_orders, 0) AS total_orders,
       coalesce(r.total_revenue, 0.0) AS total_revenue,
       CASE WHEN coalesce(r.total_orders, 0) > 0
            THEN coalesce(r.total_revenue, 0.0) / r.total_orders ELSE 0.0 END AS average_order_value,
       r.last_order_date,
       r.first_order_date,
       CAST(date_diff('day', r.last_order_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_order,
       coalesce(r.total_revenue, 0.0) AS lifetime_value,
       r.preferred_category,
       l.state AS region,
       coalesce(r.total_revenue, 0) > 10000 AS is_premium_customer,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_updated
FROM latest l LEFT JOIN rollup r USING (customer_id)
WHERE l.is_active
"""
