"""Stored progress of ingestion streams.

Spark keeps only the newest progress records of a query, and only while its
process runs.  ``ProgressWriter`` stores a row per micro-batch as it completes, so
rates and totals cover a stream's whole life.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.streaming.handlers import write_batch
from lakekit.streaming.ingest import BATCH_COLUMN

_RECORD = "started_at timestamp, input_rows long, processing_ms long, stream_name string"


class ProgressWriter:
    """Run a batch handler, then store when the batch started, its rows and how long it took.

    Several streams may share the folder ``log`` under different names.  A replayed
    batch replaces its row, so a stream's name belongs to one checkpoint.
    """

    def __init__(self, log: str, stream_name: str, handler: Callable[[DataFrame, int], None]):
        self.log, self.stream_name, self.handler = log, stream_name, handler

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started, clock = datetime.now(timezone.utc), time.monotonic()
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.handler(rows, batch_id)
            record = (started, rows.count(), int(1000 * (time.monotonic() - clock)), self.stream_name)
        finally:
            rows.unpersist()
        write_batch(batch.sparkSession.createDataFrame([record], _RECORD), self.log, batch_id, ["stream_name"])


def read_progress(spark: SparkSession, log: str) -> DataFrame:
    """One row per stream and micro-batch, as ``ProgressWriter`` stored them."""
    return spark.read.schema(f"{_RECORD}, {BATCH_COLUMN} long").parquet(log)


def _per_second(rows, milliseconds):
    return rows * 1000.0 / F.greatest(milliseconds, F.lit(1))


def progress_rates(progress: DataFrame) -> DataFrame:
    """Per micro-batch: rows, duration, rows arrived a second since the batch before, and rows processed a second."""
    before = F.lag("started_at").over(Window.partitionBy("stream_name").orderBy(BATCH_COLUMN))
    waited = F.unix_millis("started_at") - F.unix_millis(before)
    return progress.select(
        "stream_name",
        F.col(BATCH_COLUMN).alias("batch_id"),
        "started_at",
        "input_rows",
        "processing_ms",
        _per_second(F.col("input_rows"), waited).alias("input_rows_per_second"),
        _per_second(F.col("input_rows"), F.col("processing_ms")).alias("processed_rows_per_second"),
    ).withColumn("input_rows_per_second", F.when(F.col("batch_id") > 0, F.col("input_rows_per_second")))


def run_history(progress: DataFrame) -> DataFrame:
    """Per stream that read any row: batches with rows, all rows, the largest batch and rows processed a second."""
    return progress.where("input_rows > 0").groupBy("stream_name").agg(
        F.count("*").alias("batch_count"),
        F.sum("input_rows").alias("input_rows"),
        F.max("input_rows").alias("largest_batch_rows"),
        _per_second(F.sum("input_rows"), F.sum("processing_ms")).alias("processed_rows_per_second"),
    )
