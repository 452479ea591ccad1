"""Table layout: file statistics, health flags, column statistics and rewrites.

Rewrites (compaction, clustering, Bloom filters) never touch the files they
replace: the new files are written to a fresh folder and the catalog table, or
just the rewritten partitions, are pointed at it.  Readers of the catalog table
see either the old or the new layout; superseded folders can be removed later
by whoever owns the storage.

File listings come from the ``_metadata`` column of a scan that reads no data
columns (only Parquet footers), so they are distributed like any other job.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.operators.joins import broadcast_if_small
from lakekit.sources.catalog import partition_columns

# Healthy-layout limits.
MAX_FILES = 1000
MIN_AVG_FILE_BYTES = 128 * 1024 * 1024
MAX_AVG_FILE_BYTES = 512 * 1024 * 1024
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


# --- listings and statistics --------------------------------------------------


def _is_data_file(path: Column) -> Column:
    name = F.element_at(F.split(path, "/"), -1)
    return ~(name.startswith("_") | name.startswith("."))


def file_statistics(listing: DataFrame) -> DataFrame:
    """Per table: data file count and total, mean, smallest and largest bytes.

    ``listing`` has ``table_name, file_path, size_bytes``.  Files whose name
    starts with '_' or '.' are not data files; zero-byte data files count.  A
    table without data files has count 0, total 0 and NULL mean, min and max.
    """
    data = _is_data_file(F.col("file_path"))
    size = F.when(data, F.col("size_bytes"))
    return listing.groupBy("table_name").agg(
        F.count_if(data).alias("file_count"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.avg(size).alias("avg_bytes"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
    )


def table_health(stats: DataFrame) -> DataFrame:
    """Flag too many files (> 1000), small files (mean < 128 MiB) or large files (mean > 512 MiB).

    ``stats`` is ``file_statistics`` output.  A table without data files has no flags.
    """
    avg = F.col("avg_bytes")
    too_many = F.col("file_count") > MAX_FILES
    small = F.coalesce(avg < MIN_AVG_FILE_BYTES, F.lit(False))
    large = F.coalesce(avg > MAX_AVG_FILE_BYTES, F.lit(False))
    return stats.select(
        "table_name",
        "file_count",
        "avg_bytes",
        too_many.alias("too_many_files"),
        small.alias("small_files"),
        large.alias("large_files"),
        (~(too_many | small | large)).alias("healthy"),
    )


def partition_health(listing: DataFrame, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Per table partition: data files, total and mean bytes, and whether compaction would rewrite it.

    ``listing`` has ``table_name, partition, file_path, size_bytes``
    (``partition`` NULL for an unpartitioned table).  A partition needs
    compaction when more than one of its data files is below ``target_bytes``.
    """
    data = _is_data_file(F.col("file_path"))
    size = F.when(data, F.col("size_bytes"))
    small = F.count_if(data & (F.col("size_bytes") < target_bytes))
    return listing.groupBy("table_name", "partition").agg(
        F.count_if(data).alias("file_count"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.avg(size).alias("avg_bytes"),
        small.alias("small_files"),
        (small > 1).alias("needs_compaction"),
    )


def table_listing(spark: SparkSession, table: str) -> DataFrame:
    """Data files of a catalog table: ``file_path, size_bytes``, the partition columns and ``num_rows``."""
    parts = partition_columns(spark, table)
    return (
        spark.table(table)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            *parts,
        )
        .groupBy("file_path", "size_bytes", *parts)
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def column_statistics(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column in schema order: type, NULL count, distinct count, numeric min and max.

    Distinct counts are over non-NULL values (strings compared exactly).  With
    ``exact=False`` they are HyperLogLog estimates (``approx_distinct``, double)
    with relative standard deviation ``rsd``; otherwise exact counts.  All
    columns are profiled in one aggregate.
    """
    fields = [f for f in df.schema.fields]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        numeric = f.dataType.simpleString() in _NUMERIC or f.dataType.simpleString().startswith("decimal")
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            (F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)).alias(f"_d{i}"),
            (F.min(c).cast("double") if numeric else F.lit(None).cast("double")).alias(f"_lo{i}"),
            (F.max(c).cast("double") if numeric else F.lit(None).cast("double")).alias(f"_hi{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_d{i}").alias("distinct_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = df.agg(*aggs).select(F.inline(rows))
    if not exact:
        out = out.select(
            "column_name",
            "null_count",
            F.col("distinct_count").cast("double").alias("approx_distinct"),
            "min_value",
            "max_value",
        )
    return out


def store_column_statistics(spark: SparkSession, table: str) -> None:
    """Record column statistics in the catalog (used by the cost-based optimizer)."""
    atomic = [f.name for f in spark.table(table).schema.fields if f.dataType.simpleString() in
              _NUMERIC + ("string", "boolean", "date", "timestamp", "timestamp_ntz", "binary")
              or f.dataType.simpleString().startswith("decimal")]
    cols = ", ".join(f"`{c}`" for c in atomic)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {cols}")


# --- rewrites -------------------------------------------------------------------


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type


def new_layout_folder(spark: SparkSession, table: str, label: str) -> str:
    """A fresh folder beside the table's current location for a rewritten layout."""
    loc = _table_location(spark, table).rstrip("/")
    return f"{loc}__{label}_{uuid.uuid4().hex[:12]}"


def _writer(df: DataFrame, bloom_columns=(), expected_distinct: int | None = None):
    w = df.write.format("parquet")
    for c in bloom_columns:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
        if expected_distinct:
            w = w.option(f"parquet.bloom.filter.expected.ndv#{c}", str(int(expected_distinct)))
    return w


# Name under which the catalog records a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_literal(v) -> str:
    if v is None:
        return f"'{NULL_PARTITION}'"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _written_partitions(spark: SparkSession, table: str, folder: str, parts: list[str]) -> list:
    """``(values, directory)`` of every partition written under ``folder``.

    Read back under the table's schema so values keep their declared types; the
    directory comes from the files themselves, so Spark's escaping of special
    characters and of NULL is taken as written.
    """
    schema = spark.table(table).schema
    located = spark.read.schema(schema).parquet(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1).alias("_dir"), *parts
    )
    # File paths in ``_metadata`` are URIs: decode them back to the stored directory names.
    return [(tuple(r[p] for p in parts), unquote(r["_dir"])) for r in located.distinct().collect()]


# Partition specs per catalog statement when relocating many partitions.
PARTITIONS_PER_STATEMENT = 1000


def partition_spec(parts: list[str], values) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {partition_literal(v)}" for k, v in zip(parts, values)) + ")"


def drop_partitions(spark: SparkSession, table: str, parts: list[str], values_list) -> None:
    """Remove partition entries from the catalog (an external table keeps the files)."""
    values_list = list(values_list)
    for i in range(0, len(values_list), PARTITIONS_PER_STATEMENT):
        specs = ", ".join(partition_spec(parts, v) for v in values_list[i:i + PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def repoint(spark: SparkSession, table: str, folder: str, parts: list[str]):
    """Point the table (or each partition written under ``folder``) at the new files.

    Partitions are re-registered in batches of ``PARTITIONS_PER_STATEMENT``
    (drop the entries, then add them with their new locations), so relocating
    thousands of partitions takes a handful of catalog calls.
    """
    if not parts:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        written = _written_partitions(spark, table, folder, parts)
        drop_partitions(spark, table, parts, [v for v, _ in written])
        for i in range(0, len(written), PARTITIONS_PER_STATEMENT):
            chunk = written[i:i + PARTITIONS_PER_STATEMENT]
            adds = " ".join(f"{partition_spec(parts, v)} LOCATION '{d}'" for v, d in chunk)
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {adds}")
    spark.catalog.refreshTable(table)


def compaction_plan(listing: DataFrame, parts: list[str], target_bytes: int) -> DataFrame:
    """Per partition: total bytes, small files and output file count; only partitions that need it.

    A partition needs compaction when more than one of its files is below the
    target size and ``ceil(total bytes / target)`` files, which it is rewritten
    into, are clearly fewer than it has: also if the rewritten data took a tenth
    more space.  So compacting twice does nothing the second time.
    """
    p = listing.groupBy(*parts).agg(
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes") < target_bytes).alias("small_files"),
        F.count(F.lit(1)).alias("files"),
    )
    n_files = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(float(target_bytes)))).cast("int")
    fewer = F.ceil(F.col("total_bytes") * 1.1 / F.lit(float(target_bytes))) < F.col("files")
    return p.where((F.col("small_files") > 1) & fewer).select(*parts, "total_bytes", n_files.alias("n_files"))


def _numbered_files(rows: DataFrame, plan: DataFrame, parts: list[str], data_cols: list[str]) -> tuple[DataFrame, int]:
    """Rows tagged with the number of their output file, unique over all partitions and set by the row's content."""
    # The plan has one row per rewritten partition: bounded by the partition count.
    plan = plan.withColumn("_first", F.coalesce(F.sum("n_files").over(
        Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)) if parts else F.lit(0), F.lit(0)))
    n_total = plan.agg(F.sum("n_files").alias("n")).first().n or 1
    if parts:
        r, q = rows.alias("_r"), broadcast_if_small(plan.select(*parts, "n_files", "_first")).alias("_q")
        cond = [F.col(f"_r.`{p}`").eqNullSafe(F.col(f"_q.`{p}`")) for p in parts]
        tagged = r.join(q, cond).select("_r.*", "_q.n_files", "_q._first")
    else:
        tagged = rows.withColumns({"n_files": F.lit(n_total), "_first": F.lit(0)})
    bucket = F.pmod(_row_hash(rows, data_cols), F.col("n_files"))
    return tagged.withColumn("_file", (F.col("_first") + bucket).cast("int")).drop("n_files", "_first"), int(n_total)


def compact_table(spark: SparkSession, table: str, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite small files of a catalog table into files near ``target_bytes``; rows unchanged.

    Only partitions with more than one file under the target are rewritten.
    Returns the compaction plan (one row per rewritten partition).
    """
    parts = partition_columns(spark, table)
    listing = table_listing(spark, table)
    plan = compaction_plan(listing, parts, target_bytes)
    # One row per partition to rewrite, held as of now: a cached plan would answer for the table's old files later.
    plan = spark.createDataFrame(plan.collect(), plan.schema)
    if plan.isEmpty():
        return plan
    src = spark.table(table)
    data_cols = [c for c in src.columns if c not in parts]
    if parts:
        wanted = broadcast_if_small(plan.select(*parts)).alias("_w")
        # Null-safe: a partition whose value is NULL is compacted like any other.
        cond = [F.col(f"_s.`{p}`").eqNullSafe(F.col(f"_w.`{p}`")) for p in parts]
        rows = src.alias("_s").join(wanted, cond, "left_semi").select("_s.*")
    else:
        rows = src
    tagged, n_total = _numbered_files(rows, plan, parts, data_cols)
    out = tagged.repartitionById(n_total, F.col("_file")).drop("_file")
    folder = new_layout_folder(spark, table, "compacted")
    _writer(out.select(*data_cols, *parts)).partitionBy(*parts).save(folder)
    repoint(spark, table, folder, parts)
    return plan


def _row_hash(df: DataFrame, columns: list[str]) -> Column:
    """A hash of the row's content that splits rows with equal keys (map columns can't be hashed)."""
    types = dict(df.dtypes)
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns if "map<" not in types[c]])


def _range_edges(keys: DataFrame, column: str, ranges: int) -> list:
    """Values that cut ``column`` into at most ``ranges`` ranges with about equally many rows, ascending.

    Spark's range partitioning ranks whole values of any type.  The other columns of
    ``keys`` split the rows of a frequent value, and one value per range reaches the driver.
    """
    cut = keys.where(F.col(column).isNotNull()).repartitionByRange(ranges, column, F.xxhash64(*keys.columns))
    tops = cut.groupBy(F.spark_partition_id().alias("range")).agg(F.max(column).alias("top"))
    return tops.agg(F.sort_array(F.collect_set("top"))).first()[0][:-1]


def _edges_below(key: Column, edges: list, dtype: str) -> Column:
    """How many of the ascending ``edges`` are below ``key``, by binary search; 0 for NULL."""
    if not edges:
        return F.lit(0)
    table = F.array(*[F.lit(e) for e in edges]).cast(f"array<{dtype}>")
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(edges).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at))


def zorder_bits(columns: int, n_files: int) -> int:
    """Bits per column: enough ranges to fill ``n_files`` files, with four ranges per file and column."""
    return min(63 // columns, math.ceil(math.log2(max(n_files, 2)) / columns) + 2)


def with_zorder_key(df: DataFrame, columns: list[str], n_files: int, name: str = "_z") -> DataFrame:
    """``df`` with a Z-order key: the interleaved bits of each column's range number.

    Ranges hold about equally many rows, so a column with one very frequent value
    still spreads its other values, and that value's rows are split by the other columns.
    """
    types = dict(df.dtypes)
    timed = [c for c in columns if types[c].startswith(("timestamp", "date"))]
    keys = df.select(*[F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in timed else F.col(c) for c in columns])
    bits = zorder_bits(len(columns), n_files)
    ranges, z = {}, F.lit(0).cast("bigint")
    for j, (c, dtype) in enumerate(keys.dtypes):
        key = F.unix_micros(F.col(c).cast("timestamp")) if c in timed else F.col(c)
        ranges[f"_range{j}"] = _edges_below(key, _range_edges(keys, c, 2**bits), dtype).cast("bigint")
        for i in range(bits):
            bit = F.shiftright(F.col(f"_range{j}"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * len(columns) + j))
    return df.withColumns(ranges).withColumn(name, z).drop(*ranges)


def cluster_table(
    spark: SparkSession,
    table: str,
    columns: list[str] | None,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    bloom_columns=(),
    min_files: int = 1,
) -> str:
    """Rewrite a catalog table clustered on ``columns`` (Z-order); compaction when none are given.

    Rows are range-partitioned on the column, or on the Z-order key of several, and
    sorted within each file, so per-file min/max statistics of every clustering column
    are narrow.  Rows with equal keys may fill several files.  Optional
    Bloom filters are added in the same rewrite.  Returns the action taken.
    """
    if not columns:
        if bloom_columns:
            _rewrite_whole(spark, table, None, target_bytes, bloom_columns, min_files)
            return "compact"
        compact_table(spark, table, target_bytes)
        return "compact"
    _rewrite_whole(spark, table, columns, target_bytes, bloom_columns, min_files)
    return "cluster"


def _rewrite_whole(spark, table, columns, target_bytes, bloom_columns, min_files):
    parts = partition_columns(spark, table)
    src = spark.table(table)
    total = table_listing(spark, table).agg(
        F.sum("size_bytes").alias("b")
    ).first()
    n_files = max(min_files, math.ceil((total.b or 0) / target_bytes), 1)
    data_cols = [c for c in src.columns if c not in parts]
    if columns:
        keyed = with_zorder_key(src, columns, n_files) if len(columns) > 1 else src.withColumn("_z", F.col(columns[0]))
        out = keyed.repartitionByRange(n_files, *parts, "_z", _row_hash(src, data_cols))
        out = out.sortWithinPartitions(*parts, "_z").drop("_z")
    else:
        # No shuffle: whole input splits are merged, which keeps the order rows already have.
        out = src.coalesce(n_files)
    expected = None
    if bloom_columns:
        # Filters are sized for the distinct values one file is expected to hold.
        distinct = src.agg(F.approx_count_distinct(bloom_columns[0]).alias("n")).first().n
        expected = max(1000, math.ceil(distinct / n_files))
    folder = new_layout_folder(spark, table, "clustered" if columns else "rewritten")
    _writer(out.select(*data_cols, *parts), bloom_columns, expected).partitionBy(*parts).save(folder)
    if parts:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    repoint(spark, table, folder, parts)


def add_bloom_filters(spark: SparkSession, table: str, columns: list[str], target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
                      min_files: int = 1) -> None:
    """Rewrite a catalog table with Parquet Bloom filters on ``columns`` in every file; rows unchanged."""
    _rewrite_whole(spark, table, None, target_bytes, list(columns), min_files)


def balanced_partitioned_write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by`` with files sized during the write.

    A ``rebalance`` hint makes adaptive execution split large partitions and
    merge small ones to the advisory size before the writers run.
    """
    df.hint("rebalance", *partition_by).write.format("parquet").partitionBy(*partition_by).save(path)
