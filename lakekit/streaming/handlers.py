"""Replay-safe ``foreachBatch`` handlers.

Each handler writes a batch's output into a ``_batch_id`` partition with dynamic
partition overwrite (or commits it as one version of a change table), so a
batch that Spark replays after a failure replaces what it wrote before.
The batch is persisted while it is written twice (good and bad rows, records
and metrics) so the source files are read once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.changes import ChangeTable
from lakekit.operators.joins import broadcast_if_small
from lakekit.streaming.ingest import BATCH_COLUMN, CORRUPT_COLUMN, table_if_any

# Bronze ids are ``batch_id * 2**40 + position in the batch``.
BATCH_ID_SHIFT = 40


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing any earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *partition_by)
        .parquet(path)
    )


def read_batches(spark, path: str, keep_batch: bool = False) -> DataFrame:
    """Rows written by ``write_batch``; the batch column is dropped unless ``keep_batch``."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df if keep_batch else df.drop(BATCH_COLUMN)


class QuarantineWriter:
    """Split each batch into good rows and bad lines.

    Bad lines (not a JSON object, or a value that does not fit its type) go to
    ``bad_path`` with their exact text and source file; good rows go to
    ``good_path`` with ``columns``.  Good plus bad is every line.
    """

    def __init__(self, good_path: str, bad_path: str, columns: list[str], corrupt_column: str = CORRUPT_COLUMN,
                 on_good=None):
        self.good_path, self.bad_path = good_path, bad_path
        self.columns, self.corrupt = columns, corrupt_column
        self.on_good = on_good

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = F.col(self.corrupt).isNotNull()
            good = b.where(~bad).select(*self.columns)
            if self.on_good is not None:
                self.on_good(good, batch_id)
            else:
                write_batch(good, self.good_path, batch_id)
            lines = b.where(bad).select(F.col(self.corrupt).alias("raw_line"), F.col("_source_file").alias("file_path"))
            write_batch(lines, self.bad_path, batch_id)
        finally:
            b.unpersist()


class ChangeTableUpsert:
    """Upsert each batch into a change table as one version.

    The batch is reduced to one row per key: the greatest ``order_column`` wins
    (ties between different rows are broken by the row's content, so the choice
    is stable on replay).  Rows with a NULL key are skipped.  Each batch gets
    the version after the table's latest, which is noted in ``version_log`` first:
    a replayed batch rewrites its own version, and no batch overwrites a version
    that a restore or another stream has written.  A later batch replaces a
    stored row whatever its event time.
    """

    def __init__(self, root: str, keys: list[str], order_column: str, columns: list[str], version_log: str):
        self.root, self.keys, self.order = root, list(keys), order_column
        self.columns, self.version_log = list(columns), version_log

    def _version(self, table: ChangeTable, batch_id: int) -> int:
        spark = table.spark
        noted = table_if_any(spark, self.version_log)
        noted = {} if noted is None else {r.batch_id: r.version for r in noted.where(F.col("batch_id") >= batch_id - 1).collect()}
        if batch_id not in noted:
            latest = table.latest_version()
            noted[batch_id] = max(-1 if latest is None else latest, noted.get(batch_id - 1, -1)) + 1
            row = spark.createDataFrame([(batch_id, noted[batch_id])], "batch_id long, version long")
            row.coalesce(1).write.mode("append").parquet(self.version_log)
        return noted[batch_id]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attrs = [c for c in self.columns if c not in self.keys]
        rows = batch.select(*self.columns)
        for k in self.keys:
            rows = rows.where(F.col(k).isNotNull())
        tie = F.xxhash64(*[F.col(c) for c in attrs])
        best = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*attrs), F.struct(F.col(self.order), tie)).alias("_r")
        ).select(*self.keys, *[F.col("_r")[a].alias(a) for a in attrs])
        schema = T.StructType(
            [f for f in best.schema.fields]
            + [
                T.StructField("_version", T.LongType()),
                T.StructField("_commit_ts", T.TimestampType()),
                T.StructField("_operation", T.StringType()),
                T.StructField("_deleted", T.BooleanType()),
            ]
        )
        table = ChangeTable.ensure(spark, self.root, schema, self.keys)
        version = self._version(table, batch_id)
        seen = (
            table.read()
            .where(F.col("_version") < version)
            .select(*self.keys)
            .join(broadcast_if_small(best.select(*self.keys)), self.keys, "left_semi")
            .distinct()
            .withColumn("_seen", F.lit(True))
        )
        out = best.join(seen, self.keys, "left").select(
            *self.keys,
            *attrs,
            F.lit(version).cast("bigint").alias("_version"),
            F.current_timestamp().alias("_commit_ts"),
            F.when(F.col("_seen"), "UPDATE").otherwise("INSERT").alias("_operation"),
            F.lit(False).alias("_deleted"),
        )
        table.commit(out)


class MetricsWriter:
    """Append each batch's records stamped with ``_ingestion_timestamp`` and record its metrics.

    Metrics per batch: ``batch_id``, ``record_count`` (rows) and ``file_count``
    (distinct source files).  A replayed batch replaces its metrics row.
    """

    def __init__(self, records_path: str, metrics_path: str, columns: list[str]):
        self.records_path, self.metrics_path, self.columns = records_path, metrics_path, list(columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(
                b.select(*self.columns).withColumn("_ingestion_timestamp", F.current_timestamp()),
                self.records_path,
                batch_id,
            )
            metrics = b.agg(
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                F.count(F.lit(1)).alias("record_count"),
                F.count_distinct("_source_file").alias("file_count"),
            )
            write_batch(metrics, self.metrics_path, batch_id)
        finally:
            b.unpersist()


def sequential_ids(batch: DataFrame, batch_id: int, column: str = "id") -> DataFrame:
    """Number the rows of a persisted batch ``batch_id * 2**40 + 0, 1, 2, ...``.

    Per-partition row counts (one small row per partition) give each partition
    its starting offset; rows are numbered inside their partition.  Nothing
    but those counts reaches the driver.
    """
    counts = batch.groupBy(F.spark_partition_id().alias("p")).count().orderBy("p").collect()
    starts, total = {}, 0
    for r in counts:
        starts[r.p] = total
        total += r["count"]
    if not starts:
        return batch.withColumn(column, F.lit(None).cast("bigint"))
    start_map = F.create_map(*[x for p, s in starts.items() for x in (F.lit(p), F.lit(s).cast("bigint"))])
    pid = F.spark_partition_id()
    within = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    base = F.lit(batch_id).cast("bigint") * F.lit(2**BATCH_ID_SHIFT)
    return batch.withColumn(column, base + F.element_at(start_map, pid) + within)


class BronzeWriter:
    """Land raw lines into bronze: id, raw text, source system, load time and file metadata."""

    def __init__(self, path: str, source_system: str):
        self.path, self.source_system = path, source_system

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            numbered = sequential_ids(b, batch_id)
            rows = numbered.select(
                "id",
                F.col("value").alias("raw_data"),
                F.lit(self.source_system).alias("source_system"),
                F.current_timestamp().alias("ingestion_timestamp"),
                F.element_at(F.split(F.col("_source_file"), "/"), -1).alias("file_name"),
                F.struct(
                    F.col("_source_file").alias("file_path"),
                    F.col("_file_size").alias("file_size"),
                    F.col("_file_modification_time").alias("file_modification_time"),
                ).alias("file_metadata"),
            )
            write_batch(rows, self.path, batch_id)
        finally:
            b.unpersist()


BRONZE_COLUMNS = ["id", "raw_data", "source_system", "ingestion_timestamp", "file_name", "file_metadata"]
