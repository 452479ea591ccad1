"""Incremental gold: keep mergeable order state per customer and refresh only the
gold rows of customers whose orders or silver row changed.

State tables (catalog tables, partitioned by a hash bucket of the customer so a
batch rewrites only the buckets it touches):

* ``order_state``: per customer, order count, exact revenue (a decimal sum, NULL
  while every amount is NULL), first and last order date, and the last batch
  applied;
* ``category_state``: per customer and category, the number of orders, and the
  last batch applied.

Each batch of new transactions is aggregated (with a map-side partial step) and
added to the stored rows of the keys it touches.  A key whose stored
``last_batch`` is already at or past the batch id is skipped, so a replayed
batch adds nothing twice.  The favourite category is then the category with the
most orders (ties: smallest in binary order) among the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.defaults import REPORT_AS_OF
from lakekit.functions import now_literal, utc_date
from lakekit.operators import refine
from lakekit.operators.merge import current_rows, merge_into_table, write_table

# Hash buckets of the state tables; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 64


def _bucket(col: str = "customer_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def _apply(spark: SparkSession, table: str, partial: DataFrame, keys: list[str], combine: dict, batch_id: int,
           storage_root: str) -> None:
    """Add ``partial`` rows (one per key) into ``table``, skipping keys that already saw ``batch_id``."""
    partial = partial.withColumn("last_batch", F.lit(batch_id).cast("bigint")).withColumn("bucket", _bucket())
    if not spark.catalog.tableExists(table):
        write_table(spark, table, partial, storage_root, ["bucket"])
        return
    stored = spark.table(table)
    touched = stored.join(partial.select(*keys), keys, "left_semi")
    fresh = partial.join(touched.where(F.col("last_batch") >= batch_id).select(*keys), keys, "left_anti")
    both = touched.unionByName(fresh.select(*stored.columns))
    merged = both.groupBy(*keys).agg(
        *[fn(F.col(c)).alias(c) for c, fn in combine.items()],
        F.max("last_batch").alias("last_batch"),
    ).withColumn("bucket", _bucket())
    merge_into_table(spark, table, merged.select(*stored.columns), keys, storage_root)


def apply_orders(spark: SparkSession, database: str, orders: DataFrame, batch_id: int, storage_root: str) -> DataFrame:
    """Add a batch of transactions to the order state; returns the customers it touched."""
    o = orders.where(F.col("customer_id").isNotNull()).withColumn("order_date", utc_date("transaction_date"))
    per_customer = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("amount").cast(refine.MONEY_SUM_TYPE)).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    per_category = (
        o.where(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    )
    _apply(spark, f"{database}.order_state", per_customer, ["customer_id"],
           {"total_orders": F.sum, "revenue": F.sum, "first_order_date": F.min, "last_order_date": F.max},
           batch_id, storage_root)
    if not per_category.isEmpty() or not spark.catalog.tableExists(f"{database}.category_state"):
        _apply(spark, f"{database}.category_state", per_category, ["customer_id", "category"], {"n": F.sum},
               batch_id, storage_root)
    return per_customer.select("customer_id")


def rollup_from_state(spark: SparkSession, database: str, customers: DataFrame | None = None) -> DataFrame:
    """``order_rollup`` rows rebuilt from the stored state (optionally for some customers only)."""
    state = spark.table(f"{database}.order_state")
    cats = spark.table(f"{database}.category_state")
    if customers is not None:
        state = state.join(customers, "customer_id", "left_semi")
        cats = cats.join(customers, "customer_id", "left_semi")
    favourite = cats.groupBy("customer_id").agg(
        F.min_by("category", F.struct((-F.col("n")).alias("neg"), F.col("category"))).alias("preferred_category")
    )
    return state.join(favourite, "customer_id", "left").select(
        "customer_id", "total_orders", F.col("revenue").cast("double").alias("total_revenue"),
        "first_order_date", "last_order_date", "preferred_category",
    )


def refresh_gold_for(spark: SparkSession, database: str, silver: DataFrame, customers: DataFrame, storage_root: str,
                     now=REPORT_AS_OF) -> None:
    """Recompute gold rows of ``customers`` from silver and the order state, and merge them into gold.

    Gold holds one row per currently active customer: a touched customer who is
    no longer active (or has no silver row) leaves it.
    """
    touched = silver.join(customers, "customer_id", "left_semi")
    gold = refine.gold_customer_analytics(touched, rollup_from_state(spark, database, customers), now)
    table = f"{database}.gold_customers"
    if spark.catalog.tableExists(table):
        merge_into_table(spark, table, gold, ["customer_id"], storage_root, delete=customers)
    else:
        write_table(spark, table, gold, storage_root, ["region"])


def read_gold(spark: SparkSession, database: str, now=REPORT_AS_OF) -> DataFrame:
    """The maintained gold rows as of ``now``.

    Recency changes every day for every customer, so it is computed here and not
    taken from the rows, most of which an earlier batch wrote.
    """
    at = now_literal(now)
    return current_rows(spark, f"{database}.gold_customers").select(*refine.GOLD_COLUMNS).withColumns({
        "days_since_last_order": F.datediff(utc_date(at), F.col("last_order_date")),
        "last_updated": at,
    })


def incremental_refresh(spark: SparkSession, database: str, bronze_batch: DataFrame, orders_batch: DataFrame,
                        batch_id: int, storage_root: str, now=REPORT_AS_OF) -> None:
    """Apply one batch of landed bronze rows and transactions to silver, order state and gold."""
    from lakekit.plans.medallion import merge_newer_silver

    silver_table = f"{database}.silver_customers"
    merge_newer_silver(spark, silver_table, bronze_batch, storage_root, now)
    ordered = apply_orders(spark, database, orders_batch, batch_id, storage_root)
    landed = refine.silver_cleanse(bronze_batch, now).select("customer_id")
    customers = ordered.unionByName(landed).distinct()
    refresh_gold_for(spark, database, spark.table(silver_table), customers, storage_root, now)
