"""Keep a raw table in step with a landing folder whose files may be rewritten in place.

A file stream loads every path once, so it never sees a rewritten file.  A sync
compares the folder's files with a log of what was loaded, reads the new and
changed ones, and appends their lines as one load.  Readers take each file's
lines from its newest load only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.joins import broadcast_if_small
from lakekit.streaming.handlers import read_batches, write_batch
from lakekit.streaming.ingest import BATCH_COLUMN, FILE_PATH, literal_path, table_if_any

_FILE = [f"{FILE_PATH} AS file_path", "_metadata.file_modification_time AS modified", "_metadata.file_size AS size"]


def _newest_loads(log: DataFrame) -> DataFrame:
    """Per file its newest load: time stamp and size then, number and label of the load."""
    newest = F.max_by(F.struct("modified", "size", BATCH_COLUMN, "label"), BATCH_COLUMN).alias("load")
    return log.groupBy("file_path").agg(newest).select("file_path", "load.*")


def sync_files(spark: SparkSession, source: str, root: str, label: str) -> int:
    """Load the files under ``source`` that are new or changed since the last sync; returns how many.

    ``root`` holds the table: the lines, and the log of loaded files, which is written
    last.  A sync that fails before that is repeated by the next one under the same
    load number, and a sync with nothing new writes nothing.  ``label`` is kept with the load.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    changed = files.selectExpr("path", *_FILE)
    load = 0
    log = table_if_any(spark, f"{root}/files")
    if log is not None:
        load = log.agg(F.max(BATCH_COLUMN)).first()[0] + 1
        changed = changed.join(_newest_loads(log), ["file_path", "modified", "size"], "left_anti")
    changed = changed.select("path", "file_path", "modified", "size").collect()  # a listing, not data
    if not changed:
        return 0
    lines = spark.read.option("lineSep", "\n").text([literal_path(f.path) for f in changed])
    write_batch(lines.selectExpr("value", *_FILE), f"{root}/lines", load)
    loaded = spark.createDataFrame([(*f[1:], label) for f in changed],
                                   "file_path string, modified timestamp, size long, label string")
    write_batch(loaded, f"{root}/files", load)
    return len(changed)


def synced_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file as last loaded: ``file_path``, ``value`` and the load's ``label``.

    A file that is gone from the landing folder keeps its lines, and so does one that was
    emptied: Spark lists no files without content.
    """
    newest = _newest_loads(read_batches(spark, f"{root}/files", keep_batch=True))
    lines = read_batches(spark, f"{root}/lines", keep_batch=True)
    return lines.join(broadcast_if_small(newest), ["file_path", "modified", "size", BATCH_COLUMN]).select("file_path", "value", "label")
