"""Bronze -> silver -> gold refinement of customer data.

* ``silver_cleanse``: parse each raw JSON payload once, normalise and type the
  fields, and keep rows with a usable customer id and e-mail.
* ``silver_latest``: the silver table as stored, one row per customer.
* ``order_rollup``: per-customer order statistics.
* ``gold_customer_analytics``: one analytics row per active customer.

Plans are shaped for scale: every per-key reduction is a hash aggregate with a
map-side partial step (so a customer holding a tenth of all rows costs no single
task more than its share), and the gold join reuses the hash partitioning both
aggregates already produce, so it adds no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import (
    digits_only,
    integer_text_to_long,
    now_literal,
    strict_iso_date,
    trim_spaces,
    utc_date,
)

# Text fields of a landed customer payload.  Every field is read as text, so a
# JSON number comes back as its digits and a nested value as its JSON text.
PAYLOAD_FIELDS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "date_of_birth",
    "status",
]
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

SILVER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "date_of_birth",
    "created_at",
    "updated_at",
    "is_active",
    "data_quality_score",
    "source_system",
    "ingestion_date",
]

GOLD_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "customer_segment",
    "total_orders",
    "total_revenue",
    "average_order_value",
    "last_order_date",
    "first_order_date",
    "days_since_last_order",
    "lifetime_value",
    "preferred_category",
    "region",
    "is_premium_customer",
    "last_updated",
]

# Money is summed as a decimal so totals are exact and independent of row order.
MONEY_SUM_TYPE = "decimal(38,10)"

PREMIUM_REVENUE = 10000
STANDARD_REVENUE = 5000


def _parse_payload(bronze: DataFrame, keep: list[str]) -> DataFrame:
    """Parse ``raw_data`` exactly once per row.

    ``inline(array(from_json(...)))`` puts the parse in a Generate node, which
    filters cannot be pushed beneath; otherwise the optimizer would copy the
    parse into each filter that reads a field.
    """
    parsed = F.from_json(F.col("raw_data"), PAYLOAD_SCHEMA)
    return bronze.select(*keep, F.inline(F.array(parsed)))


def _cleansed(bronze: DataFrame, now=None) -> DataFrame:
    """Silver columns plus the bronze id and load time used to pick the latest row."""
    run_ts = now_literal(now)
    p = _parse_payload(bronze, ["id", "source_system", "ingestion_timestamp"]).withColumnsRenamed(
        {"id": "_bronze_id", "ingestion_timestamp": "_ingestion_ts", "customer_id": "_raw_customer_id"}
    )
    cid = integer_text_to_long("_raw_customer_id")
    return p.where(cid.isNotNull() & F.col("email").like("%@%.%")).select(
        cid.alias("customer_id"),
        F.upper(trim_spaces("first_name")).alias("first_name"),
        F.upper(trim_spaces("last_name")).alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        digits_only("phone").alias("phone"),
        trim_spaces("address").alias("address"),
        F.upper(trim_spaces("city")).alias("city"),
        F.upper(trim_spaces("state")).alias("state"),
        digits_only("zip_code").alias("zip_code"),
        F.upper(trim_spaces("country")).alias("country"),
        strict_iso_date("date_of_birth").alias("date_of_birth"),
        run_ts.alias("created_at"),
        run_ts.alias("updated_at"),
        F.coalesce(F.col("status") == F.lit("active"), F.lit(False)).alias("is_active"),
        # The e-mail test above already holds for every surviving row.
        F.lit(1.0).alias("data_quality_score"),
        F.col("source_system"),
        utc_date("_ingestion_ts").alias("ingestion_date"),
        F.col("_bronze_id"),
        F.col("_ingestion_ts"),
    )


def silver_cleanse(bronze: DataFrame, now=None) -> DataFrame:
    """Parse, normalise, validate and type raw customer payloads into the 17 silver columns.

    A row survives when its payload is a JSON object whose ``customer_id`` reads
    as an integer and whose untrimmed e-mail matches ``LIKE '%@%.%'``.  Nothing
    is deduplicated: exact copies of a bronze row stay.
    """
    return _cleansed(bronze, now).select(*SILVER_COLUMNS)


def silver_latest(bronze: DataFrame, now=None) -> DataFrame:
    """One cleansed row per customer: the one landed last (ties: greater bronze id).

    A ``max_by`` aggregate rather than a window: the partial aggregate runs
    map-side, so a hot customer never piles its rows into one task.
    """
    return _latest(_cleansed(bronze, now), [x for x in SILVER_COLUMNS if x != "customer_id"])


def _latest(cleansed: DataFrame, payload: list[str]) -> DataFrame:
    """Keep, per customer, the ``payload`` columns of the row landed last."""
    best = F.max_by(F.struct(*payload), F.struct("_ingestion_ts", "_bronze_id"))
    return (
        cleansed.groupBy("customer_id")
        .agg(best.alias("_row"))
        .select("customer_id", *[F.col("_row")[x].alias(x) for x in payload])
    )


def active_customers(bronze: DataFrame) -> DataFrame:
    """The latest silver row of each active customer, narrowed to what gold reads.

    Same rows as ``silver_latest(...).where(is_active)`` but the per-customer
    reduction carries five columns instead of sixteen.
    """
    payload = ["first_name", "last_name", "email", "state", "is_active"]
    return _latest(_cleansed(bronze), payload).where(F.col("is_active"))


# Columns that decide which cleansed row of a customer is newest.
ORDER_COLUMNS = ["_ingestion_ts", "_bronze_id"]


def latest_with_order(bronze: DataFrame, now=None) -> DataFrame:
    """``silver_latest`` rows plus the load time and bronze id that made each one the newest."""
    payload = [x for x in SILVER_COLUMNS if x != "customer_id"] + ORDER_COLUMNS
    return _latest(_cleansed(bronze, now), payload)


def order_rollup(orders: DataFrame) -> DataFrame:
    """Per customer: order count, exact revenue, first and last order date, favourite category.

    ``orders`` needs ``customer_id``, ``amount``, ``category`` and either
    ``order_date`` or a ``transaction_date`` timestamp (its UTC date is used).
    Every row counts, repeats included; rows without a customer are left out.
    The favourite category is the most frequent non-NULL value, ties going to the
    smallest in binary order (``mode`` with ``deterministic=True``).
    """
    if "order_date" not in orders.columns:
        orders = orders.withColumn("order_date", utc_date("transaction_date"))
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.col("amount").cast(MONEY_SUM_TYPE)).cast("double").alias("total_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.mode("category", deterministic=True).alias("preferred_category"),
        )
    )


def segment(revenue: Column) -> Column:
    """Customer segment by revenue: Premium above 10000, Standard above 5000, else Basic."""
    return (
        F.when(revenue > PREMIUM_REVENUE, "Premium")
        .when(revenue > STANDARD_REVENUE, "Standard")
        .otherwise("Basic")
    )


def gold_customer_analytics(silver: DataFrame, rollup: DataFrame, now=None) -> DataFrame:
    """One analytics row per active silver customer, with or without orders.

    ``silver`` holds one row per customer (``silver_latest``); ``rollup`` is
    ``order_rollup``.  Both arrive hash-partitioned on ``customer_id`` by their
    aggregates, so the left join is a shuffle-free sort-merge join.
    """
    run_ts = now_literal(now)
    s = silver.where(F.col("is_active")).select(
        "customer_id", "first_name", "last_name", "email", F.col("state").alias("region")
    )
    j = s.join(rollup, "customer_id", "left")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint"))
    return j.select(
        "customer_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "email",
        segment(revenue).alias("customer_segment"),
        orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        F.when(orders > 0, revenue / orders).otherwise(F.lit(0.0)).alias("average_order_value"),
        "last_order_date",
        "first_order_date",
        F.datediff(utc_date(run_ts), F.col("last_order_date")).alias("days_since_last_order"),
        revenue.alias("lifetime_value"),
        "preferred_category",
        "region",
        (revenue > PREMIUM_REVENUE).alias("is_premium_customer"),
        run_ts.alias("last_updated"),
    )


def stream_silver(bronze: DataFrame, processed_at=None) -> DataFrame:
    """Seven-column silver rows from bronze, for the streaming refresh.

    Keeps rows whose payload has a non-NULL e-mail containing '@' as given;
    the customer id is the bronze row id.  Bad ids, dates or statuses do not
    filter.  Works on a streaming DataFrame.
    """
    p = _parse_payload(bronze, ["id", "source_system", "ingestion_timestamp"])
    return p.where(F.col("email").contains("@")).select(
        F.col("id").alias("customer_id"),
        F.upper(trim_spaces("first_name")).alias("first_name"),
        F.upper(trim_spaces("last_name")).alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        "source_system",
        now_literal(processed_at).alias("created_at"),
        utc_date("ingestion_timestamp").alias("ingestion_date"),
    )


# E-mail shape that earns a full quality score in the landed-record clean-up.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+$"


def clean_landed_customers(bronze: DataFrame) -> DataFrame:
    """Clean flat landed records (``customer_id, name, email`` plus provenance) into silver.

    Keeps records whose trimmed, lower-cased e-mail contains '@'; the score is
    1.0 when that e-mail fully matches ``EMAIL_PATTERN`` and 0.5 otherwise.
    """
    email = F.lower(trim_spaces("email"))
    return bronze.where(email.contains("@")).select(
        "customer_id",
        F.upper(trim_spaces("name")).alias("name"),
        email.alias("email"),
        "ingestion_timestamp",
        "source_file",
        F.when(email.rlike(EMAIL_PATTERN), 1.0).otherwise(0.5).alias("data_quality_score"),
    )
