import glob
import math
import uuid

import pytest
from pyspark.sql import functions as F

from lakekit.operators import layout
from lakekit.plans import layout_jobs as lj
from lakekit.sources import catalog
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (lj.file_statistics_job, lj.FILE_STATISTICS_SQL),
        (lj.table_health_job, lj.TABLE_HEALTH_SQL),
        (lj.column_statistics_job, lj.COLUMN_STATISTICS_SQL),
    ],
    ids=["file_statistics", "table_health", "column_statistics"],
)
def test_statistics_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_statistics_are_stored_in_catalog(spark, tables, workdir):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    lj.column_statistics_job(spark, tables, catalog_table=f"{db}.transactions").collect()
    desc = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.transactions customer_id").collect()
    assert any(r.info_name == "distinct_count" and r.info_value not in (None, "NULL") for r in desc)


def test_approximate_distinct_within_five_percent(spark, tables):
    exact = {r.column_name: r.distinct_count for r in lj.column_statistics_job(spark, tables).collect()}
    for r in lj.approx_column_statistics_job(spark, tables).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_health_flags_and_empty_tables(spark):
    listing = spark.createDataFrame(
        [("a", "/t/a/_SUCCESS", 0), ("a", "/t/a/.x.crc", 10), ("b", "/t/b/p1", 0), ("b", "/t/b/p2", 600 * 2**20)],
        "table_name string, file_path string, size_bytes long",
    )
    stats = {r.table_name: r for r in layout.file_statistics(listing).collect()}
    assert stats["a"].file_count == 0 and stats["a"].total_bytes == 0 and stats["a"].avg_bytes is None
    health = {r.table_name: r for r in layout.table_health(layout.file_statistics(listing)).collect()}
    assert health["a"].healthy and not health["a"].small_files
    assert health["b"].small_files is False and health["b"].healthy  # mean 300 MiB


def _small_file_table(spark, tables, workdir, files=64):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    path = f"{workdir}/transactions"
    spark.read.parquet(f"{tables}/transactions.parquet").repartition(files).write.parquet(path)
    name = f"{db}.transactions"
    spark.catalog.createTable(name, path=path, source="parquet")
    return name, path


def test_compaction_keeps_rows_and_old_files(spark, tables, workdir):
    name, path = _small_file_table(spark, tables, workdir)
    before = spark_rows(spark.table(name))
    out = lj.compact_files_job(spark, name)
    assert spark_rows(out) == before
    assert len(out.inputFiles()) == 1
    assert len(glob.glob(f"{path}/*.parquet")) == 64  # the replaced files are left in place
    # Compacting again finds nothing to do.
    assert layout.compact_table(spark, name).count() == 0


def test_compaction_of_partitioned_table_touches_only_partitions_that_need_it(spark, workdir):
    rows = [(i, "big" if i % 2 else "small") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, p string")
    path = f"{workdir}/parted"
    df.where("p = 'small'").repartition(8).write.partitionBy("p").parquet(path)
    df.where("p = 'big'").coalesce(1).write.mode("append").partitionBy("p").parquet(path)
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    name = f"{db}.parted"
    catalog.create_partitioned_table(spark, name, path, [("id", "bigint"), ("p", "string")], ["p"])
    plan = layout.compact_table(spark, name, target_bytes=10**6)
    assert [r.p for r in plan.collect()] == ["small"]
    files = spark.table(name).inputFiles()
    assert len([f for f in files if "p=small" in f]) == 1 and len([f for f in files if "p=big" in f]) == 1
    assert spark.table(name).count() == 200


def _files_hit(df, column, value):
    stats = df.select(F.col("_metadata.file_path").alias("f"), column).groupBy("f").agg(
        F.min(column).alias("lo"), F.max(column).alias("hi")
    )
    return stats.where((F.col("lo") <= value) & (F.col("hi") >= value)).count()


def test_zorder_narrows_file_ranges_on_both_columns(spark, tables, workdir):
    name, path = _small_file_table(spark, tables, workdir)
    before = spark_rows(spark.table(name))
    layout.cluster_table(spark, name, ["customer_id", "transaction_date"], min_files=16)
    out = spark.table(name)
    assert spark_rows(out) == before
    assert len(out.inputFiles()) == 16
    probe_customer = 10001000
    probe_date = out.agg(F.expr("percentile_approx(transaction_date, 0.5)")).first()[0]
    assert _files_hit(out, "customer_id", probe_customer) <= 8
    assert _files_hit(out, "transaction_date", probe_date) <= 8


def _bloom_offsets(spark, path):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    footer = reader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(hpath, conf))
    try:
        block = footer.getFooter().getBlocks().get(0)
        return {c.getPath().toDotString(): c.getBloomFilterOffset() for c in block.getColumns()}
    finally:
        footer.close()


def test_bloom_filters_in_every_file(spark, tables, workdir):
    name, _ = _small_file_table(spark, tables, workdir)
    before = spark_rows(spark.table(name))
    layout.add_bloom_filters(spark, name, ["transaction_id"], min_files=4)
    out = spark.table(name)
    assert spark_rows(out) == before
    files = out.inputFiles()
    assert len(files) == 4
    for f in files:
        offsets = _bloom_offsets(spark, f)
        assert offsets["transaction_id"] > 0 and offsets["customer_id"] < 0


def test_optimized_write_partitions_by_month(spark, tables, workdir):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    out = lj.optimized_write_job(spark, tables, f"{workdir}/monthly", f"{db}.monthly")
    assert_same_rows(out, tables, lj.MONTHLY_TRANSACTION_ROWS_SQL)
    assert out.where("txn_month = '2023-06'")._jdf.queryExecution().executedPlan().toString().count("PartitionFilters") >= 1
    months = out.select("txn_month").distinct().count()
    assert len(out.inputFiles()) == months
    assert math.isclose(out.count(), spark.read.parquet(f"{tables}/transactions.parquet").count())


def test_partition_health_matches_sql(spark, tables):
    assert_same_rows(lj.partition_health_job(spark, tables), tables, lj.PARTITION_HEALTH_SQL)


def test_partition_health_flags_only_partitions_with_small_files(spark):
    listing = spark.createDataFrame(
        [("t", "d=1", "/t/d=1/a", 10), ("t", "d=1", "/t/d=1/b", 10), ("t", "d=2", "/t/d=2/a", 10),
         ("t", "d=2", "/t/d=2/_SUCCESS", 0), ("u", None, "/u/a", 2**30)],
        "table_name string, partition string, file_path string, size_bytes long",
    )
    got = {(r.table_name, r.partition): (r.file_count, r.needs_compaction) for r in layout.partition_health(listing).collect()}
    assert got == {("t", "d=1"): (2, True), ("t", "d=2"): (1, False), ("u", None): (1, False)}


def test_compaction_handles_null_and_escaped_partition_values(spark, workdir):
    df = spark.createDataFrame([(i, [None, "x/y", "a=b", "it's"][i % 4]) for i in range(80)], "id long, p string")
    path = f"{workdir}/odd_parts"
    df.repartition(8).write.partitionBy("p").parquet(path)
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    name = f"{db}.odd_parts"
    catalog.create_partitioned_table(spark, name, path, [("id", "bigint"), ("p", "string")], ["p"])
    before = spark_rows(spark.table(name))
    plan = layout.compact_table(spark, name, target_bytes=10**6)
    assert plan.count() == 4
    assert spark_rows(spark.table(name)) == before
    assert len(spark.table(name).inputFiles()) == 4
    assert spark.table(name).where("p IS NULL").count() == 20


def test_compaction_reaches_the_planned_files_and_then_rests(spark, workdir):
    import uuid

    from lakekit.sources import catalog

    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    rows = spark.range(40_000).selectExpr("id", "sha2(cast(id as string), 256) AS text", "id % 2 AS day")
    rows.repartition(30).write.format("parquet").partitionBy("day").saveAsTable(f"{db}.t")
    listing = layout.table_listing(spark, f"{db}.t")
    target = listing.agg({"size_bytes": "sum"}).first()[0] // 15
    planned = sum(r.n_files for r in layout.compact_table(spark, f"{db}.t", target).collect())
    sizes = [r.size_bytes for r in layout.table_listing(spark, f"{db}.t").collect()]
    assert len(sizes) == planned >= 15 and max(sizes) < 1.3 * min(sizes)
    assert spark.table(f"{db}.t").count() == 40_000
    assert layout.compact_table(spark, f"{db}.t", target).count() == 0


def test_clustering_separates_long_prefixes_and_frequent_values(spark, workdir):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    rows = spark.range(20_000).selectExpr(
        "id", "concat('TXN-2024-', lpad(cast(id * 7919 % 20000 as string), 8, '0')) AS code",
        "if(id % 3 = 0, 5, id % 1000) AS customer", "map('k', id) AS tags")
    rows.repartition(8).write.saveAsTable(f"{db}.t")
    layout.cluster_table(spark, f"{db}.t", ["code"], min_files=300)
    out = spark.table(f"{db}.t")
    assert len(out.inputFiles()) > 280 and out.count() == 20_000
    assert _files_hit(out, "code", "TXN-2024-00010000") <= 2
    layout.cluster_table(spark, f"{db}.t", ["customer", "code"], min_files=16)
    out = spark.table(f"{db}.t")
    assert out.count() == 20_000 and len(out.inputFiles()) >= 14
    assert _files_hit(out, "customer", 700) <= 8 and _files_hit(out, "code", "TXN-2024-00010000") <= 8
