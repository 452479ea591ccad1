"""The layered refresh: raw customer payloads to silver, orders to gold.

1. Silver is the latest cleansed row per customer, stored partitioned by
   ``ingestion_date``.
2. Gold is the analytics of active silver customers joined to their order
   rollup, upserted into the gold table partitioned by ``region``.
3. Each layer is validated with the check of its layer.

Running the refresh twice on the same input leaves both tables unchanged:
silver is rebuilt from the whole bronze layer and the gold merge is idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.defaults import REPORT_AS_OF
from lakekit.operators import quality, refine
from lakekit.operators.joins import broadcast_if_small
from lakekit.operators.merge import current_rows, merge_into_table, write_table
from lakekit.session import scratch_dir
from lakekit.sources.catalog import scratch_database
from lakekit.sources.tables import read_table
from lakekit.streaming.ingest import ANY_AGE, Sink, run_until_idle


def refresh_layers(spark: SparkSession, bronze: DataFrame, orders: DataFrame, database: str, storage_root: str,
                   now=REPORT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Refresh silver and gold; returns the gold table and the layer checks."""
    silver_table, gold_table = f"{database}.silver_customers", f"{database}.gold_customers"
    silver = write_table(spark, silver_table, refine.silver_latest(bronze, now), storage_root, ["ingestion_date"])
    gold = refine.gold_customer_analytics(silver, refine.order_rollup(orders), now)
    if spark.catalog.tableExists(gold_table):
        merge_into_table(spark, gold_table, gold, ["customer_id"], storage_root)
    else:
        write_table(spark, gold_table, gold, storage_root, ["region"])
    gold_rows = current_rows(spark, gold_table).select(*refine.GOLD_COLUMNS)
    checks = reduce(
        DataFrame.unionByName,
        [
            quality.check_layer(bronze, "bronze"),
            quality.check_layer(spark.table(silver_table), "silver", ["customer_id"]),
            quality.check_layer(gold_rows, "gold"),
        ],
    )
    return gold_rows, checks


def medallion_refresh_job(spark: SparkSession, tables_dir: str, database: str | None = None,
                          storage_root: str | None = None, now=REPORT_AS_OF) -> DataFrame:
    """Refresh the layers from the ``bronze_customers`` and ``transactions`` tables; returns gold.

    Without ``database``/``storage_root`` the layer tables go to a new database
    and folder under the session's shared folder.
    """
    database = database or scratch_database(spark, "layers")
    storage_root = storage_root or scratch_dir(spark, "layers")
    gold, checks = refresh_layers(
        spark, read_table(spark, tables_dir, "bronze_customers"), read_table(spark, tables_dir, "transactions"),
        database, storage_root, now,
    )
    failed = checks.where("score < 1.0").collect()
    if failed:
        import logging

        logging.getLogger(__name__).warning("layer checks below 1.0: %s", [r.asDict() for r in failed])
    return gold


# --- incremental silver -------------------------------------------------------------


# Hash buckets of the incrementally maintained silver table.
SILVER_BUCKETS = 64


def merge_newer_silver(spark: SparkSession, silver_table: str, bronze_batch: DataFrame, storage_root: str,
                       now=REPORT_AS_OF) -> None:
    """Merge a batch of bronze rows into the latest-per-customer silver table.

    The batch is cleansed and reduced to its newest row per customer; a stored
    row is replaced only by a newer one (greater load time, then bronze id), so
    batches may arrive in any order and a replayed batch changes nothing.  The
    silver table keeps the two ordering columns next to its 17 columns and is
    partitioned by a hash bucket of the customer, so a customer's row never
    changes partition and a batch rewrites at most ``SILVER_BUCKETS`` partitions.
    """
    rows = refine.latest_with_order(bronze_batch, now).withColumn(
        "bucket", F.pmod(F.xxhash64("customer_id"), F.lit(SILVER_BUCKETS)).cast("int")
    )
    if not spark.catalog.tableExists(silver_table):
        write_table(spark, silver_table, rows, storage_root, ["bucket"])
        return
    current = spark.table(silver_table).select("customer_id", *refine.ORDER_COLUMNS).alias("c")
    incoming = rows.alias("n")
    newer = (
        incoming.join(broadcast_if_small(current.join(rows.select("customer_id"), "customer_id", "left_semi")).alias("c"),
                      F.col("n.customer_id") == F.col("c.customer_id"), "left")
        .where(
            F.col("c.customer_id").isNull()
            | (F.struct("n._ingestion_ts", "n._bronze_id") > F.struct("c._ingestion_ts", "c._bronze_id"))
        )
        .select("n.*")
    )
    merge_into_table(spark, silver_table, newer, ["customer_id"], storage_root)


def silver_incremental_run(spark: SparkSession, bronze_path: str, bronze_schema, silver_table: str,
                           storage_root: str, checkpoint: str, now=REPORT_AS_OF):
    """Process bronze files landed since the last run into the latest-per-customer silver table."""
    stream = spark.readStream.options(**ANY_AGE).schema(bronze_schema).option("recursiveFileLookup", "true").parquet(bronze_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_newer_silver(spark, silver_table, batch, storage_root, now)

    return run_until_idle(stream, Sink(checkpoint, foreach_batch=merge))


def silver_view(spark: SparkSession, silver_table: str) -> DataFrame:
    """The 17 silver columns of the incremental silver table."""
    return spark.table(silver_table).select(*refine.SILVER_COLUMNS)
