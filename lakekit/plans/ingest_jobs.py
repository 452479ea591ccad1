"""Ingestion runs: each call processes the files that landed since the last run of
the same checkpoint, then stops (``availableNow``), which is how a scheduled
ingestion job runs.  Paths are arguments; nothing here assumes a location.
"""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakekit.operators import refine
from lakekit.operators.changes import ChangeTable, state_as_of
from lakekit.streaming import handlers
from lakekit.streaming.ingest import (
    FILE_PATH,
    ANY_AGE,
    CORRUPT_COLUMN,
    FileSource,
    Sink,
    add_load_columns,
    as_schema,
    derive_date_partitions,
    inferred_schema,
    load_schema,
    read_files,
    run_until_idle,
    start,
    spread_partitions,
    widen_table,
    with_provenance,
)
from lakekit.streaming.progress import ProgressWriter

# Customer record schema of the landing folder (keys are BIGINT).
CUSTOMER_SCHEMA = "customer_id BIGINT, name STRING, email STRING, created_at TIMESTAMP, status STRING"
# Customer records with the dated fields used by the transforming and partitioned loads.
DATED_CUSTOMER_SCHEMA = (
    "customer_id BIGINT, name STRING, email STRING, status STRING, date STRING, "
    "created_at TIMESTAMP, ingestion_timestamp TIMESTAMP"
)
# Customer records used by upserts and de-duplication.
KEYED_CUSTOMER_SCHEMA = (
    "customer_id BIGINT, name STRING, email STRING, status STRING, created_at TIMESTAMP, ingestion_timestamp TIMESTAMP"
)
TRANSACTION_SCHEMA = (
    "transaction_id STRING, customer_id BIGINT, amount DOUBLE, transaction_date TIMESTAMP, category STRING"
)
# Types pinned for customer CSV files whatever the inference finds.
CSV_CUSTOMER_HINTS = {
    "customer_id": "bigint",
    "created_at": "timestamp",
    "date": "date",
    "ingestion_timestamp": "timestamp",
}


def _schema_location(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/_schema"


def _columns(schema) -> list[str]:
    return as_schema(schema).fieldNames()


# --- schema inference -------------------------------------------------------------


def infer_landing_schema_run(spark: SparkSession, folders: dict[str, str], schema_root: str) -> DataFrame:
    """Infer and persist each landing folder's JSON schema; one row per folder and column.

    ``folders`` maps a folder name to its path; schemas are saved under
    ``schema_root/<folder>``, where the ingestion runs find them.
    """
    rows = []
    for name, path in folders.items():
        schema = inferred_schema(spark, path, f"{schema_root.rstrip('/')}/{name}")
        rows += [(name, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "folder string, column_name string, data_type string")


# --- appends -----------------------------------------------------------------------


def _keep_misfits(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, bad: str | None) -> None:
    """Append the lines of new JSON files that are no object or do not fit ``schema`` to ``bad`` as ``raw_line`` and ``file_path``."""
    own = f"{checkpoint.rstrip('/')}/_bad"
    lines = with_provenance(read_files(spark, FileSource(source, "json", schema, corrupt_column=CORRUPT_COLUMN)))
    lines = lines.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("raw_line"), F.col("_source_file").alias("file_path"))
    run_until_idle(lines, Sink(f"{own}/checkpoint", path=bad or f"{own}/lines"))


def json_inferred_run(spark: SparkSession, source: str, target: str, checkpoint: str, bad: str | None = None) -> StreamingQuery:
    """Append new JSON files under the persisted inferred schema (inferred on first use).

    A column keeps its first type, and later values that do not fit it read as NULL.  The lines that
    hold such values, or are not an object, are also appended to the table at ``bad`` (by default
    ``_bad/lines`` in the checkpoint's folder) as ``raw_line`` and ``file_path``, so no value is lost.
    """
    schema = inferred_schema(spark, source, _schema_location(checkpoint))
    _keep_misfits(spark, source, schema, checkpoint, bad)
    df = read_files(spark, FileSource(source, "json", schema))
    return run_until_idle(df, Sink(checkpoint, path=target))


def json_schema_run(spark: SparkSession, source: str, target: str, checkpoint: str, schema=CUSTOMER_SCHEMA,
                    max_files_per_trigger: int | None = None, spread: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append new JSON files under a caller's schema; misfit values read as NULL.

    ``max_files_per_trigger`` caps each micro-batch; ``spread`` repartitions
    every batch before writing; ``trigger`` overrides ``availableNow``.
    """
    opts = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    df = read_files(spark, FileSource(source, "json", schema, opts))
    sink = Sink(checkpoint, path=target, spread=spread, trigger=trigger or {"availableNow": True})
    return run_until_idle(df, sink)


def csv_run(spark: SparkSession, source: str, target: str, checkpoint: str, hints=None) -> StreamingQuery:
    """Append new CSV files (header, comma, ``"`` as quote and escape) under inferred, hinted types."""
    schema = inferred_schema(spark, source, _schema_location(checkpoint), "csv", hints or CSV_CUSTOMER_HINTS)
    df = read_files(spark, FileSource(source, "csv", schema))
    return run_until_idle(df, Sink(checkpoint, path=target))


def parquet_run(spark: SparkSession, source: str, target: str, checkpoint: str, schema=TRANSACTION_SCHEMA) -> StreamingQuery:
    df = read_files(spark, FileSource(source, "parquet", schema))
    return run_until_idle(df, Sink(checkpoint, path=target))


def transform_run(spark: SparkSession, source: str, target: str, checkpoint: str) -> StreamingQuery:
    """Append active records with ``load_timestamp`` and ``year``/``month`` cut from the date text."""
    df = read_files(spark, FileSource(source, "json", DATED_CUSTOMER_SCHEMA))
    out = add_load_columns(df.where(F.col("status") == "active")).select(
        "customer_id", "name", "email", "created_at", "status", "date", "ingestion_timestamp",
        "load_timestamp", "year", "month",
    )
    return run_until_idle(out, Sink(checkpoint, path=target))


def backfill_run(spark: SparkSession, source: str, target: str, schema) -> None:
    """Load every file under ``source`` in one batch append (a rerun appends again)."""
    read_files(spark, FileSource(source, "json", schema), streaming=False).write.mode("append").parquet(target)


def multipath_run(spark: SparkSession, sources: dict[str, str], target: str, checkpoint: str, schema_root: str) -> StreamingQuery:
    """Union several folders by column name into one table, each under its own persisted schema.

    All columns are read as text, so numbers keep the text they have in the file and a column typed
    differently per folder
    unions cleanly; a column a folder lacks is NULL.  One checkpoint covers the union.
    """
    streams = []
    for name, path in sources.items():
        schema = load_schema(spark, f"{schema_root.rstrip('/')}/{name}") or inferred_schema(
            spark, path, f"{schema_root.rstrip('/')}/{name}"
        )
        text = T.StructType([T.StructField(name, T.StringType()) for name in schema.fieldNames()])
        streams.append(read_files(spark, FileSource(path, "json", text, exact_text=True)))
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    union = union.select(*sorted(union.columns))
    return run_until_idle(union, Sink(checkpoint, path=target))


def partitioned_run(spark: SparkSession, source: str, target: str, checkpoint: str,
                    partition_columns=("year", "month", "day")) -> StreamingQuery:
    """Append records into directory partitions derived from the record date."""
    df = read_files(spark, FileSource(source, "json", DATED_CUSTOMER_SCHEMA))
    out = derive_date_partitions(df, list(partition_columns)).select(
        "customer_id", "name", "email", "created_at", "status", "date", *partition_columns
    )
    return run_until_idle(out, Sink(checkpoint, path=target, partition_by=tuple(partition_columns)))


def schema_evolution_run(spark: SparkSession, source: str, target: str, checkpoint: str, hints="customer_id:bigint",
                         bad: str | None = None) -> StreamingQuery:
    """Append JSON files while new fields appear.

    Before each start the files present are inferred (numbers kept as text),
    new fields are added to the stored schema and hints pin types; the stream
    restarts on the same checkpoint under the widened schema.  Read the target
    with ``mergeSchema`` so earlier rows show NULL in added columns.  Lines with values that do not fit a
    pinned type are kept as by ``json_inferred_run``.
    """
    schema = inferred_schema(spark, source, _schema_location(checkpoint), "json", hints, primitives_as_string=True)
    _keep_misfits(spark, source, schema, checkpoint, bad)
    df = read_files(spark, FileSource(source, "json", schema))
    return run_until_idle(df, Sink(checkpoint, path=target))


@contextmanager
def _exact_names(spark: SparkSession):
    """Within this block the session tells field names apart by case, as JSON does."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def catalog_names(fields: list[str]) -> dict[str, str]:
    """A column name for every field; catalogs ignore case, so the second of ``name`` and ``Name`` becomes ``Name_2``."""
    names, taken = {}, {f.lower() for f in fields}
    for i, f in enumerate(fields):
        name = f
        if f.lower() in {g.lower() for g in fields[:i]}:
            name = next(n for n in (f"{f}_{k}" for k in count(2)) if n.lower() not in taken)
        taken.add(name.lower())
        names[f] = name
    return names


def catalog_table_run(spark: SparkSession, source: str, table: str, checkpoint: str, max_bytes: int = 100 * 2**30) -> StreamingQuery:
    """Append new JSON files to catalog table ``table``, which gains a column for every new field.

    All columns are text, with numbers as written in the file; a line that is not an
    object gives a row of NULLs.  Fields that differ in case only get columns of their own, named by
    ``catalog_names``, with the field's name as comment.  ``max_bytes`` caps each micro-batch; a larger file goes alone.
    """
    with _exact_names(spark):
        fields = inferred_schema(spark, source, _schema_location(checkpoint), primitives_as_string=True).fieldNames()
        names = catalog_names(fields)
        columns = T.StructType([T.StructField(names[f], T.StringType(), True, {} if names[f] == f else {"comment": f}) for f in fields])
        if spark.catalog.tableExists(table):
            widen_table(spark, table, columns)
        else:
            spark.catalog.createTable(table, source="parquet", schema=columns)
        text = T.StructType([T.StructField(f, T.StringType()) for f in fields])
        df = read_files(spark, FileSource(source, "json", text, {"maxBytesPerTrigger": max_bytes}, exact_text=True))
        query = run_until_idle(df.select(*[F.col(f"`{f}`").alias(names[f]) for f in fields]), Sink(checkpoint, table=table))
    spark.catalog.refreshTable(table)
    return query


def monitored_run(spark: SparkSession, source: str, target: str, checkpoint: str, progress: str, stream_name: str) -> StreamingQuery:
    """Append the raw lines of new files and store the progress of every micro-batch under ``progress``."""
    df = read_files(spark, FileSource(source, "text", "value STRING"))
    handler = ProgressWriter(progress, stream_name, lambda batch, batch_id: handlers.write_batch(batch, target, batch_id))
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handler))


# --- batch handlers -----------------------------------------------------------------


def quarantine_run(spark: SparkSession, source: str, good: str, bad: str, checkpoint: str,
                   schema=CUSTOMER_SCHEMA) -> StreamingQuery:
    """Load parsable records into ``good`` and divert bad lines, with text and file, to ``bad``."""
    df = with_provenance(read_files(spark, FileSource(source, "json", schema, corrupt_column=CORRUPT_COLUMN)))
    handler = handlers.QuarantineWriter(good, bad, _columns(schema))
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handler))


def upsert_run(spark: SparkSession, source: str, table_root: str, checkpoint: str, key: str = "customer_id",
               order_column: str = "ingestion_timestamp", schema=KEYED_CUSTOMER_SCHEMA,
               columns=("customer_id", "name", "email", "created_at", "status", "ingestion_timestamp")) -> StreamingQuery:
    """Upsert each micro-batch into a change table: one version per batch, latest record per key."""
    df = read_files(spark, FileSource(source, "json", schema))
    handler = handlers.ChangeTableUpsert(table_root, [key], order_column, list(columns), f"{checkpoint.rstrip('/')}/_versions")
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handler))


def current_state(spark: SparkSession, table_root: str, key: str = "customer_id") -> DataFrame:
    t = ChangeTable(spark, table_root, (key,))
    return state_as_of(t.read(), 2**62, (key,))


def watermark_dedup_run(spark: SparkSession, source: str, target: str, checkpoint: str,
                        event_time: str = "ingestion_timestamp", delay: str = "10 minutes",
                        schema=KEYED_CUSTOMER_SCHEMA) -> StreamingQuery:
    """Drop redelivered records within a watermark on ``event_time``, and records later than it.

    Records equal in every field are duplicates; the first arrival is kept.  Late means
    below the watermark; Spark also drops what is exactly at it, so the delay is a millisecond longer.
    State is kept only while the watermark can still admit a duplicate.
    """
    df = read_files(spark, FileSource(source, "json", schema)).where(F.col(event_time).isNotNull())
    fields = _columns(schema)
    deduped = df.withWatermark(event_time, f"{delay} 1 millisecond").dropDuplicatesWithinWatermark(fields)
    out = deduped.select("customer_id", "name", "email", "created_at", "status", "ingestion_timestamp")
    return run_until_idle(out, Sink(checkpoint, path=target))


def metrics_run(spark: SparkSession, source: str, records: str, metrics: str, checkpoint: str,
                schema=CUSTOMER_SCHEMA) -> StreamingQuery:
    """Append records stamped with ``_ingestion_timestamp`` and one metrics row per batch."""
    df = with_provenance(read_files(spark, FileSource(source, "json", schema)))
    handler = handlers.MetricsWriter(records, metrics, _columns(schema))
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handler))


def repartitioned_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         schema=CUSTOMER_SCHEMA, interval: str = "5 seconds") -> StreamingQuery:
    """Start a long-running ingestion that spreads each batch over twice the default parallelism.

    The query keeps running on a processing-time trigger; call
    ``processAllAvailable()`` to wait for landed files and ``stop()`` to end it.
    """
    df = read_files(spark, FileSource(source, "json", schema))
    sink = Sink(checkpoint, path=target, spread=spread_partitions(spark), trigger={"processingTime": interval})
    return start(df, sink)


def transaction_feed_run(spark: SparkSession, source: str, table_root: str, bad: str, checkpoint: str) -> StreamingQuery:
    """Quarantine bad transaction lines and upsert good ones by ``transaction_id``."""
    df = with_provenance(read_files(spark, FileSource(source, "json", TRANSACTION_SCHEMA, corrupt_column=CORRUPT_COLUMN)))
    columns = _columns(TRANSACTION_SCHEMA)
    upsert = handlers.ChangeTableUpsert(table_root, ["transaction_id"], "transaction_date", columns, f"{checkpoint.rstrip('/')}/_versions")
    handler = handlers.QuarantineWriter(None, bad, columns, on_good=upsert)
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handler))


# --- layered streams --------------------------------------------------------------------


def bronze_land_run(spark: SparkSession, source: str, bronze: str, checkpoint: str, source_system: str) -> StreamingQuery:
    """Land raw lines unparsed into bronze with source system, load time and file metadata."""
    df = with_provenance(read_files(spark, FileSource(source, "text", "value STRING")))
    return run_until_idle(df, Sink(checkpoint, foreach_batch=handlers.BronzeWriter(bronze, source_system)))


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return handlers.read_batches(spark, bronze).select(*handlers.BRONZE_COLUMNS)


def silver_stream_run(spark: SparkSession, bronze_table: str, silver: str, checkpoint: str) -> StreamingQuery:
    """Stream a bronze catalog table into the seven-column silver table."""
    return run_until_idle(refine.stream_silver(spark.readStream.options(**ANY_AGE).table(bronze_table)), Sink(checkpoint, path=silver))


FLAT_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def bronze_to_silver_run(spark: SparkSession, source: str, bronze: str, silver: str, checkpoint_root: str) -> None:
    """Two chained streams with separate checkpoints: files to bronze with provenance, then bronze to silver."""
    root = checkpoint_root.rstrip("/")
    raw = read_files(spark, FileSource(source, "json", "customer_id BIGINT, name STRING, email STRING"))
    landed = raw.select(
        "customer_id", "name", "email",
        F.current_timestamp().alias("ingestion_timestamp"),
        F.expr(FILE_PATH).alias("source_file"),
    )
    run_until_idle(landed, Sink(f"{root}/bronze", path=bronze))
    stream = spark.readStream.options(**ANY_AGE).schema(FLAT_BRONZE_SCHEMA).parquet(bronze)
    run_until_idle(refine.clean_landed_customers(stream), Sink(f"{root}/silver", path=silver))
