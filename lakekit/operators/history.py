"""How customers changed over time, and what became of every landed row.

* ``customer_history``: one row per period in which a customer's cleansed attributes stayed the same.
* ``layer_reconciliation``: per landed file, how many rows reached gold and where the others went.
* ``monthly_region_revenue``: orders counted under the region their customer had at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions import integer_text_to_long, utc_date
from lakekit.operators.refine import MONEY_SUM_TYPE, _cleansed, _parse_payload

HISTORY_ATTRIBUTES = [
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
    "is_active",
]


def customer_history(bronze: DataFrame) -> DataFrame:
    """Periods of equal attributes per customer, from ``valid_from`` up to the next period's start.

    Rows take their place by load time, however late they arrive.  Of a customer's
    rows with one load time the greatest bronze id counts, so copies of a row have
    no effect.  NULL equals NULL; a value that changes and changes back gives three
    periods.  The last period has a NULL ``valid_to`` and is current.
    """
    attributes = F.struct(*HISTORY_ATTRIBUTES)
    versions = (
        _cleansed(bronze)
        .groupBy("customer_id", F.col("_ingestion_ts").alias("valid_from"))
        .agg(F.max_by(attributes, "_bronze_id").alias("row"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = versions.withColumn("before", F.lag("row").over(in_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "customer_id", "row.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Per landed file: its rows, and how many met each fate on the way to the gold layer.

    Every row meets the first fate that applies: ``copies`` (repeats of a bronze
    id), ``not_json``, ``bad_id``, ``bad_email``, ``superseded`` by a newer row of
    the customer, ``inactive``, ``in_gold``.  Rows with the same id are taken to be
    copies of one another.  Rows kept per customer come from one aggregate, so
    nothing is joined and a hot customer is reduced before the shuffle.
    """
    parsed = _parse_payload(
        bronze.withColumn("is_object", F.json_object_keys("raw_data").isNotNull()),
        ["id", "file_name", "ingestion_timestamp", "is_object"],
    )
    rows = (
        parsed.select(
            "id",
            "file_name",
            "ingestion_timestamp",
            "is_object",
            integer_text_to_long("customer_id").alias("customer_id"),
            F.coalesce(F.col("email").like("%@%.%"), F.lit(False)).alias("good_email"),
            F.coalesce(F.col("status") == "active", F.lit(False)).alias("is_active"),
        )
        .groupBy("id", "file_name", "ingestion_timestamp", "is_object", "customer_id", "good_email", "is_active")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    has_id = F.col("customer_id").isNotNull()
    usable = F.col("is_object") & has_id & F.col("good_email")
    landed = rows.groupBy("file_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.col("n") - 1).alias("copies"),
        F.count_if(~F.col("is_object")).alias("not_json"),
        F.count_if(F.col("is_object") & ~has_id).alias("bad_id"),
        F.count_if(F.col("is_object") & has_id & ~F.col("good_email")).alias("bad_email"),
        F.count_if(usable).alias("usable"),
        F.lit(0).cast("bigint").alias("inactive"),
        F.lit(0).cast("bigint").alias("in_gold"),
    )
    none = F.lit(0).cast("bigint")
    kept = (
        rows.where(usable)
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("file_name", "is_active"), F.struct("ingestion_timestamp", "id")).alias("row"))
        .groupBy("row.file_name")
        .agg(
            *[none.alias(c) for c in ["total_rows", "copies", "not_json", "bad_id", "bad_email", "usable"]],
            F.count_if(~F.col("row.is_active")).alias("inactive"),
            F.count_if(F.col("row.is_active")).alias("in_gold"),
        )
    )
    totals = landed.unionByName(kept).groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in landed.columns if c != "file_name"]
    )
    return totals.select(
        "file_name",
        "total_rows",
        "copies",
        "not_json",
        "bad_id",
        "bad_email",
        (F.col("usable") - F.col("inactive") - F.col("in_gold")).alias("superseded"),
        "inactive",
        "in_gold",
    )


def monthly_region_revenue(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue per UTC month and region, each order under its customer's region at that time.

    ``versions`` is a change table of customers: the latest version committed up to
    the order's time decides.  Orders without a customer, before the customer's
    first version, or of a deleted customer count under the NULL region.  Each
    version is given the time it was replaced, so an order meets one version by an
    equality and two comparisons, and adaptive execution can split a hot customer.
    """
    by_version = Window.partitionBy("customer_id").orderBy("_version")
    spans = versions.select(
        F.col("customer_id").alias("_customer"),
        F.when(~F.col("_deleted"), F.col("region")).alias("region"),
        F.col("_commit_ts").alias("_from"),
        F.lead("_commit_ts").over(by_version).alias("_to"),
    )
    at_the_time = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("_from") <= F.col("transaction_date"))
        & (F.col("_to").isNull() | (F.col("transaction_date") < F.col("_to")))
    )
    return (
        orders.select("customer_id", "transaction_date", "amount")
        .join(spans, at_the_time, "left")
        .groupBy(F.date_format(utc_date("transaction_date"), "yyyy-MM").alias("txn_month"), "region")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(F.col("amount").cast(MONEY_SUM_TYPE)).cast("double").alias("revenue"),
        )
    )
