"""Key-based merge (upsert) without a transactional table format.

``upsert_rows`` is the merge as a plan: target rows whose key the source does
not hold, plus every source row.  NULL keys never match, so target rows with
a NULL key stay and source rows with a NULL key are inserted.  Nothing is
deleted.  ``merge_into_table`` writes the merged rows to a fresh folder and
then points the catalog table at it, so the old files stay intact until the
new ones are complete (one writer at a time is assumed).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.joins import broadcast_if_small
from lakekit.operators.layout import drop_partitions, repoint
from lakekit.session import scratch_dir
from lakekit.sources.catalog import create_partitioned_table, partition_columns


# Spark stores an empty string as the partition value NULL.  Tables written here mark such rows in a column
# with this ending, and ``current_rows`` gives the empty string back.
BLANK_MARK = "_is_blank"


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once, so the merge is ambiguous."""


def assert_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when a non-NULL key occurs twice in ``source``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dup = source.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The target after the merge: unmatched target rows and all source rows (by column name)."""
    kept = target.join(source.select(*keys).where(F.col(keys[0]).isNotNull()), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _storable(rows: DataFrame, parts, marked=None) -> DataFrame:
    """``rows`` as they can be partitioned: an empty string in a partition column is NULL, and marked in ``marked`` columns (all by default)."""
    for c in parts:
        if isinstance(rows.schema[c].dataType, T.StringType):
            if marked is None or c in marked:
                rows = rows.withColumn(c + BLANK_MARK, F.coalesce(F.col(c) == "", F.lit(False)))
            rows = rows.withColumn(c, F.nullif(F.col(c), F.lit("")))
    return rows


def _marked(table: DataFrame) -> list[str]:
    return [c.removesuffix(BLANK_MARK) for c in table.columns if c.endswith(BLANK_MARK)]


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table written by ``write_table`` with every value as it was given, empty partition values too."""
    rows = spark.table(table)
    for c in _marked(rows):
        rows = rows.withColumn(c, F.when(F.col(c + BLANK_MARK), "").otherwise(F.col(c))).drop(c + BLANK_MARK)
    return rows


def write_table(spark: SparkSession, table: str, rows: DataFrame, storage_root: str, partition_by=()) -> DataFrame:
    """Make ``rows`` the contents of external table ``table``, stored in a new folder under ``storage_root``.

    The rows are written first and declared under their own column types, partitions
    included, under a temporary name; only then is the old declaration dropped and the new one
    renamed into place, so readers miss the table only between two catalog
    calls and a failed write leaves the previous contents in place.  Dropping
    the declaration of an external table never deletes its files.
    """
    name = table.split(".")[-1]
    tag = uuid.uuid4().hex
    folder = f"{storage_root.rstrip('/')}/{name}/{tag}"
    rows = _storable(rows, partition_by)
    w = rows.hint("rebalance", *partition_by) if partition_by else rows
    w.write.format("parquet").partitionBy(*partition_by).save(folder)
    staged = f"{table}__{tag[:12]}"
    if partition_by:
        create_partitioned_table(spark, staged, folder, rows.schema, partition_by)
    else:
        spark.catalog.createTable(staged, path=folder, source="parquet", schema=rows.schema)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    spark.catalog.refreshTable(table)
    return current_rows(spark, table)


def merge_into_table(spark: SparkSession, table: str, source: DataFrame, keys: list[str], storage_root: str,
                     delete: DataFrame | None = None) -> DataFrame:
    """Upsert ``source`` into ``table`` by ``keys``: matched rows replaced, new rows inserted, none deleted.

    Fails before writing when ``source`` repeats a key.  Merging the same source
    again yields the same rows.  An unpartitioned table is rewritten whole; a
    partitioned one only in the partitions the merge touches: those receiving
    source rows and those that matched rows leave (a key whose partition value
    changes).  Only those partitions are repointed to new files, after all of them are written.
    The source is evaluated once, into the shared folder, and every step reads it from there.  In a table that
    ``write_table`` did not write, an empty string in a partition column becomes NULL, as Spark stores it.
    """
    held = scratch_dir(spark, "merge-source")
    source.write.mode("overwrite").parquet(held)
    source = spark.read.schema(source.schema).parquet(held)
    assert_unique_keys(source, keys)
    parts = partition_columns(spark, table)
    target = spark.table(table)
    source = _storable(source, parts, _marked(target))
    columns = target.columns
    gone = None
    if delete is not None:
        gone = delete.select(*keys).join(source.select(*keys), keys, "left_anti").distinct()
    if not parts:
        kept = target if gone is None else target.join(gone, keys, "left_anti")
        return write_table(spark, table, upsert_rows(kept, source, keys).select(*columns), storage_root)
    return _merge_touched_partitions(spark, table, target, source.select(*columns), keys, parts, storage_root, gone)


def _null_safe(left: str, right: str, cols: list[str]):
    return [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in cols]


def _merge_touched_partitions(spark, table, target, source, keys, parts, storage_root, gone=None) -> DataFrame:
    src_keys = source.select(*keys).where(F.col(keys[0]).isNotNull())
    if gone is not None:
        src_keys = src_keys.unionByName(gone)
    leaving = target.join(src_keys, keys, "left_semi").select(*parts)
    # One row per touched partition: bounded by the table's partition count.
    found = source.select(*parts).unionByName(leaving).distinct()
    touched = spark.createDataFrame(found.collect(), found.schema)
    wanted = broadcast_if_small(touched).alias("_w")
    in_touched = target.alias("_t").join(wanted, _null_safe("_t", "_w", parts), "left_semi").select("_t.*")
    if gone is not None:
        in_touched = in_touched.join(gone, keys, "left_anti")
    rows = upsert_rows(in_touched, source, keys).select(*target.columns)
    name = table.split(".")[-1]
    folder = f"{storage_root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    rows.hint("rebalance", *parts).write.format("parquet").partitionBy(*parts).save(folder)
    written = {tuple(r[p] for p in parts) for r in spark.read.schema(target.schema).parquet(folder).select(*parts).distinct().collect()}
    emptied = [v for v in (tuple(r[p] for p in parts) for r in touched.collect()) if v not in written]
    repoint(spark, table, folder, parts)
    if emptied:
        drop_partitions(spark, table, parts, emptied)
    spark.catalog.refreshTable(table)
    return current_rows(spark, table)
