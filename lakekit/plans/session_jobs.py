"""Sessions of the users in the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import scratch_dir
from lakekit.sources.tables import read_table, table_path
from lakekit.streaming.ingest import ANY_AGE
from lakekit.streaming.sessions import collect_events_run, collected_events, event_sessions

GAP_SECONDS = 4 * 3600
# Event times are stored without a zone and are UTC, whatever the session's time zone.
UTC_TIME = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts))"


def event_sessions_job(spark: SparkSession, tables_dir: str, gap_seconds: int = GAP_SECONDS, work: str | None = None) -> DataFrame:
    """Read ``events`` as a stream and return every user's sessions.

    ``work`` keeps the checkpoint and the events; a later call with the same folder reads only new files.
    """
    work = work or scratch_dir(spark, "event-sessions")
    schema = read_table(spark, tables_dir, "events").schema
    path = table_path(tables_dir, "events")
    path = f"{path[:-1]}[{path[-1]}]"  # a stream reads a table that is one file only through a pattern
    events = spark.readStream.options(**ANY_AGE).schema(schema).parquet(path)
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        events = events.withColumn("ts", F.expr(UTC_TIME))
    collect_events_run(events, f"{work}/events", f"{work}/checkpoint")
    return event_sessions(collected_events(spark, f"{work}/events", events.schema), gap_seconds)


# --- reference SQL (DuckDB) --------------------------------------------------

EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (
    SELECT user_id, ts, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 4 HOUR, true)::INT AS starts FROM e
),
n AS (SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM n GROUP BY user_id, session
"""
