"""Incremental file ingestion.

``FileSource`` configures the one reader (format, schema, rate limits,
provenance columns); ``Sink`` configures the one writer (file sink or
``foreachBatch`` handler, partitioning, trigger, spreading).  A run is a
Structured Streaming query over a checkpoint: restarting on the same checkpoint
loads only files it has not seen, and a file rewritten in place is not loaded
again.

Schemas are inferred in batch before a stream starts (a running stream cannot
change its schema) and persisted beside the checkpoint, so later runs reuse
them and evolution only ever adds columns.

Handlers passed to ``foreachBatch`` run at least once per batch; every handler
here writes into a partition keyed by the batch id with dynamic overwrite, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import json
import re
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions import strict_iso_date

CORRUPT_COLUMN = "_corrupt_record"
BATCH_COLUMN = "_batch_id"
# By default Spark's file streams pass over new files a week older than the newest one seen, such as
# files moved or restored with their time stamps.  No file is this old, so none is passed over.
ANY_AGE = {"maxFileAge": "100000d"}


def as_schema(schema) -> T.StructType | None:
    if schema is None or isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


@dataclass(frozen=True)
class FileSource:
    """Where and how files are read.

    ``options`` are passed to the reader, e.g. ``maxFilesPerTrigger`` or
    ``maxBytesPerTrigger`` (only one of the two), ``header`` for CSV.  Times
    without a zone are read as ``time_zone``.  ``corrupt_column`` keeps the raw
    text of lines that do not parse or do not fit the schema.  With ``exact_text``
    JSON numbers in text columns keep the digits they have in the file, but blank
    lines are skipped.  Streams load new files whatever their time stamps.
    """

    path: str
    file_format: str = "json"
    schema: object = None
    options: dict = field(default_factory=dict)
    corrupt_column: str | None = None
    exact_text: bool = False
    time_zone: str = "UTC"
    recursive: bool = True


def _reader_options(src: FileSource) -> dict:
    opts = {"timeZone": src.time_zone}
    if src.file_format in ("json", "text", "csv"):
        # Only a newline ends a record, so a stray carriage return stays in its line.
        opts["lineSep"] = "\n"
    if src.recursive:
        opts["recursiveFileLookup"] = "true"
    if src.file_format == "csv":
        opts.update({"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "false",
                     "enforceSchema": "false"})  # a file whose header names other columns fails instead of swapping values
    if src.corrupt_column:
        opts.update({"mode": "PERMISSIVE", "columnNameOfCorruptRecord": src.corrupt_column})
    opts.update({k: str(v) for k, v in src.options.items()})
    return opts


def _parsed_lines(lines: DataFrame, schema: T.StructType, src: FileSource) -> DataFrame:
    """One row per line of JSON text, blank ones too; a line that is not an object has NULL in every field.

    The ``corrupt_column`` holds the text of lines that are not an object or do not fit the schema.
    """
    opts = {k: v for k, v in _reader_options(src).items() if k in ("timeZone", "mode", "columnNameOfCorruptRecord")}
    parsed = lines.select("value", F.from_json("value", schema, opts).alias("record"))
    fields = [F.col("record")[f.name].alias(f.name) for f in schema.fields if f.name != src.corrupt_column]
    if src.corrupt_column:
        blank = F.col("record").isNull() | (F.trim("value") == "")
        fields.append(F.when(blank, F.col("value")).otherwise(F.col("record")[src.corrupt_column]).alias(src.corrupt_column))
    return parsed.select(*fields)


def read_files(spark: SparkSession, src: FileSource, streaming: bool = True) -> DataFrame:
    """Read the source as a stream (default) or as one batch, under its schema."""
    schema = as_schema(src.schema)
    if src.corrupt_column and schema is not None and src.corrupt_column not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(src.corrupt_column, T.StringType())])
    reader = spark.readStream.options(**ANY_AGE) if streaming else spark.read
    if schema is None and streaming:
        raise ValueError("a file stream needs a schema; infer one first with infer_schema")
    options = _reader_options(src)
    if src.file_format == "json" and schema is not None and not src.exact_text:
        # The JSON reader skips blank lines, so lines are read as text and parsed here.
        return _parsed_lines(reader.format("text").options(**options).load(src.path), schema, src)
    reader = reader.format(src.file_format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(src.path)


# A file's path as it is in storage: ``_metadata`` holds it as a URI, in which a space is %20 but a plus sign is itself.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def literal_path(path: str) -> str:
    """``path`` for a reader that takes patterns: characters such as ``[`` or ``*`` stand for themselves."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def with_provenance(df: DataFrame) -> DataFrame:
    """Add the source file's path, size and modification time (``_metadata``)."""
    return df.select(
        "*",
        F.expr(FILE_PATH).alias("_source_file"),
        F.col("_metadata.file_size").alias("_file_size"),
        F.col("_metadata.file_modification_time").alias("_file_modification_time"),
    )


# --- settings --------------------------------------------------------------------


@contextmanager
def settings(spark: SparkSession, conf: dict):
    """Within this block the session has the settings ``conf``; a stream started in it keeps them for its batches."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def listing_conf(spark: SparkSession) -> dict:
    """Settings under which a few tasks per core look up a list of files; by default each file gets a task of its own."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spread_partitions(spark, 4))}


# --- schemas ----------------------------------------------------------------------


def infer_schema(spark: SparkSession, path: str | list[str], file_format: str = "json", hints: dict | None = None,
                 primitives_as_string: bool = False, time_zone: str = "UTC") -> T.StructType:
    """Infer the schema of the files under ``path`` in one batch pass.

    JSON numbers infer as ``bigint`` or ``double``, ``true``/``false`` as
    boolean and anything mixed with text as string; lines that do not parse
    contribute nothing.  CSV reads the header and infers column types.
    ``hints`` (column -> type) override inferred types and add missing columns.
    """
    opts = {"recursiveFileLookup": "true", "timeZone": time_zone}
    if file_format == "json":
        opts.update({"mode": "DROPMALFORMED", "primitivesAsString": str(primitives_as_string).lower()})
    elif file_format == "csv":
        opts.update({"header": "true", "inferSchema": "true", "escape": '"', "quote": '"', "multiLine": "false"})
    schema = spark.read.format(file_format).options(**opts).load(path).schema
    fields = [f for f in schema.fields if f.name != CORRUPT_COLUMN]
    return apply_hints(T.StructType(fields), hints)


def parse_hints(hints: str | dict | None) -> dict:
    """``"id:long,name:string"`` or a dict -> ``{column: DataType}``."""
    if not hints:
        return {}
    if isinstance(hints, str):
        pairs = [h.split(":", 1) for h in hints.split(",") if h.strip()]
        hints = {k.strip(): v.strip() for k, v in pairs}
    return {k: (v if isinstance(v, T.DataType) else T.DataType.fromDDL(v)) for k, v in hints.items()}


def apply_hints(schema: T.StructType, hints) -> T.StructType:
    h = parse_hints(hints)
    fields = [T.StructField(f.name, h.get(f.name, f.dataType), True) for f in schema.fields]
    names = {f.name for f in fields}
    fields += [T.StructField(k, v, True) for k, v in h.items() if k not in names]
    return T.StructType(fields)


def widen_schema(stored: T.StructType | None, inferred: T.StructType, hints=None) -> T.StructType:
    """Stored columns keep their place and type; new columns are appended; hints win."""
    if stored is None:
        return apply_hints(inferred, hints)
    known = set(stored.fieldNames())
    merged = T.StructType(stored.fields + [f for f in inferred.fields if f.name not in known])
    return apply_hints(merged, hints)


def save_schema(spark: SparkSession, schema: T.StructType, location: str) -> None:
    """Append ``schema`` as the newest version under ``location`` (a small Parquet table)."""
    version = 0
    current = table_if_any(spark, location)
    if current is not None:
        version = current.agg(F.max("version")).first()[0] + 1
    row = [(version, schema.json())]
    spark.createDataFrame(row, "version int, schema string").coalesce(1).write.mode(
        "append"
    ).option("mergeSchema", "true").parquet(location)


def table_if_any(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(location)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _newest(spark: SparkSession, location: str):
    versions = table_if_any(spark, location)
    if versions is None:
        return None
    return versions.orderBy(F.desc("version")).first()


def load_schema(spark: SparkSession, location: str) -> T.StructType | None:
    """The newest schema saved under ``location``, or None."""
    row = _newest(spark, location)
    return T.StructType.fromJson(json.loads(row.schema)) if row else None


def inferred_schema(spark: SparkSession, path: str, location: str, file_format: str = "json", hints=None,
                    primitives_as_string: bool = False) -> T.StructType:
    """The persisted schema for a source, widened by the fields of files not inferred before.

    The paths of inferred files are kept beside the schema, so a later call reads only
    files it has not seen, whatever their time stamps, and its cost follows what landed.
    New fields are added to the stored schema, never removed, and saved as a new version.
    """
    with settings(spark, listing_conf(spark)):
        return _inferred_schema(spark, path, location, file_format, hints, primitives_as_string)


def _inferred_schema(spark: SparkSession, path: str, location: str, file_format: str, hints,
                     primitives_as_string: bool) -> T.StructType:
    stored = load_schema(spark, location)
    log = f"{location.rstrip('/')}/_inferred_files"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    inferred = table_if_any(spark, log)
    if inferred is not None:
        files = files.join(inferred, "path", "left_anti")
    new = [r.path for r in files.collect()]
    if stored is not None and not new:
        return stored
    # When all files are new their folder is read, which is faster than looking up each path.
    source = path if inferred is None or not new else [literal_path(f) for f in new]
    schema = widen_schema(stored, infer_schema(spark, source, file_format, hints, primitives_as_string), hints)
    if stored is None or schema.json() != stored.json():
        save_schema(spark, schema, location)
    if new:
        spark.createDataFrame([(f,) for f in new], "path string").coalesce(1).write.mode("append").parquet(log)
    return schema


def widen_table(spark: SparkSession, table: str, schema: T.StructType) -> list[str]:
    """Add to catalog table ``table`` every column of ``schema`` it lacks; never drops any.

    Returns the added column names.  Rows written before read NULL there.
    """
    present = {c.lower() for c in spark.table(table).columns}
    new = [f for f in schema.fields if f.name.lower() not in present]
    if new:
        notes = [" COMMENT '" + f.metadata["comment"].replace("'", "\\'") + "'" if "comment" in f.metadata else "" for f in new]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{note}" for f, note in zip(new, notes))
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return [f.name for f in new]


# --- sinks -----------------------------------------------------------------------


@dataclass(frozen=True)
class Sink:
    """Where and how a stream is written.

    One of ``path`` (a Parquet file sink, exactly-once through its metadata log),
    ``table`` (the same for a catalog table, by name) and ``foreach_batch`` (a handler
    of ``(batch_df, batch_id)``).  ``spread``
    repartitions each batch before writing; ``trigger`` is a ``DataStreamWriter``
    trigger keyword, by default ``availableNow`` (process what is there, then stop).
    """

    checkpoint: str
    path: str | None = None
    table: str | None = None
    file_format: str = "parquet"
    partition_by: tuple = ()
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    spread: int | None = None
    foreach_batch: Callable | None = None
    query_name: str | None = None
    output_mode: str = "append"


# By default Spark starts several shell commands for each log file that it writes to a local or mounted folder,
# which takes longer than a small micro-batch.  This manager renames files there as safely, without them.
LOCAL_LOGS = {"spark.sql.streaming.checkpointFileManagerClass":
              "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}


def _is_local(path: str) -> bool:
    return path.startswith(("file:", "/"))


def _stream_conf(spark: SparkSession, sink: Sink) -> dict:
    return listing_conf(spark) | (LOCAL_LOGS if _is_local(sink.checkpoint) else {})


def start(df: DataFrame, sink: Sink) -> StreamingQuery:
    """Start writing ``df`` as ``sink`` says."""
    with settings(df.sparkSession, _stream_conf(df.sparkSession, sink)):
        return _start(df, sink)


def _start(df: DataFrame, sink: Sink) -> StreamingQuery:
    if sink.spread:
        df = df.repartition(sink.spread)
    w = df.writeStream.outputMode(sink.output_mode).option("checkpointLocation", sink.checkpoint)
    if sink.query_name:
        w = w.queryName(sink.query_name)
    w = w.trigger(**sink.trigger)
    if sink.foreach_batch is not None:
        return w.foreachBatch(sink.foreach_batch).start()
    if sink.partition_by:
        w = w.partitionBy(*sink.partition_by)
    w = w.format(sink.file_format)
    return w.toTable(sink.table) if sink.table else w.start(sink.path)


def run_until_idle(df: DataFrame, sink: Sink) -> StreamingQuery:
    """Start the query, wait until everything available is processed, then stop it."""
    # File sources look up their settings in the caller's session while they run.
    with settings(df.sparkSession, _stream_conf(df.sparkSession, sink)):
        q = start(df, sink)
        if sink.trigger.get("availableNow") or sink.trigger.get("once"):
            q.awaitTermination()
        else:
            q.processAllAvailable()
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def wait_for_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0) -> None:
    """Block until ``query`` has completed ``batches`` micro-batches since it started.

    Without a per-trigger cap, the first batch after a start takes every file
    present, so waiting for one batch is enough to drain a landing folder.
    """
    import time

    deadline = time.monotonic() + timeout_s
    while len(query.recentProgress) < batches:
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            break
        if time.monotonic() > deadline:
            raise TimeoutError(f"stream {query.name or query.id} did not finish {batches} batches in time")
        time.sleep(0.05)


def spread_partitions(spark: SparkSession, factor: int = 2) -> int:
    """``factor`` times the default parallelism: the partition count for large batches."""
    return factor * spark.sparkContext.defaultParallelism


# --- record transformations ----------------------------------------------------------


def add_load_columns(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Stamp ``load_timestamp`` and cut ``year`` (chars 1-4) and ``month`` (chars 6-7) from the date text."""
    d = F.col(date_column)
    return df.withColumns(
        {
            "load_timestamp": F.current_timestamp(),
            "year": F.substring(d, 1, 4),
            "month": F.substring(d, 6, 2),
        }
    )


DERIVABLE_PARTITIONS = ("year", "month", "day")


def derive_date_partitions(df: DataFrame, partition_columns, date_column: str = "date") -> DataFrame:
    """Add missing ``year``/``month``/``day`` partition columns from a ``yyyy-MM-dd`` date text.

    An invalid or NULL date gives NULL in all three.  Any other missing
    partition column cannot be derived and raises ``ValueError``.
    """
    d = strict_iso_date(date_column)
    parts = {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    out = df
    for c in partition_columns:
        if c in df.columns:
            continue
        if c not in parts:
            raise ValueError(f"partition column {c!r} is not in the data and cannot be derived from {date_column!r}")
        out = out.withColumn(c, parts[c].cast("int"))
    return out
