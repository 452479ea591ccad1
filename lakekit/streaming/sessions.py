"""Sessions of an event stream, right for events that arrive at any time.

Each batch stores its events; sessions are put together when they are read.  No watermark drops late events: one that
falls between two sessions joins them at the next reading.  Events of one user within one slot as long as the gap always
belong together, so a slot is first reduced to its first and last time and its number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.streaming.handlers import write_batch
from lakekit.streaming.ingest import BATCH_COLUMN, Sink, run_until_idle

SECOND = 1_000_000  # times are compared in microseconds


def collect_events_run(events: DataFrame, stored: str, checkpoint: str) -> StreamingQuery:
    """Add the new rows of the stream ``events`` to the table ``stored``; a replayed batch replaces its part.

    Rows without ``ts`` or ``user_id`` belong to no session and are left out.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return run_until_idle(known, Sink(checkpoint, foreach_batch=lambda batch, batch_id: write_batch(batch, stored, batch_id)))


def collected_events(spark: SparkSession, stored: str, schema) -> DataFrame:
    """The events of all batches; ``schema`` is that of the stream."""
    return spark.read.schema(schema).parquet(stored).drop(BATCH_COLUMN)


def event_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per user and session: events of which each comes at most ``gap_seconds`` after the one before.

    Rows equal in all columns count once, in whatever batch they came.  Slots are counted by an aggregate that combines
    rows before the shuffle; only the slots of a user, at most one for each gap of time, are put in order in one task.
    """
    at = F.unix_micros("ts")
    slot = at - F.pmod(at, F.lit(gap_seconds * SECOND))
    slots = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).distinct().groupBy("user_id", slot.alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("event_count"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap_seconds * SECOND, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("event_count").alias("event_count")).drop("session")
