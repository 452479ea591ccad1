import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakekit.operators import refine
from lakekit.operators.merge import DuplicateKeyError, current_rows, merge_into_table, upsert_rows, write_table
from lakekit.plans import medallion, refinement
from lakekit.sources import catalog
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture
def db(spark, workdir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, f"{workdir}/db")
    return name


def _gold_rows(spark):
    cols = "customer_id long, customer_name string, region string"
    return spark.createDataFrame([(1, "a", "X"), (2, "b", "Y"), (None, "n", "Y")], cols)


def test_upsert_rows_semantics(spark):
    target = _gold_rows(spark)
    source = spark.createDataFrame([(2, "b2", "Z"), (3, "c", "X"), (None, "m", "X")], target.schema)
    out = sorted((r.customer_id is None, r.customer_id, r.customer_name) for r in upsert_rows(target, source, ["customer_id"]).collect())
    assert out == [(False, 1, "a"), (False, 2, "b2"), (False, 3, "c"), (True, None, "m"), (True, None, "n")]


def test_merge_into_table_fails_on_repeated_keys_and_is_idempotent(spark, db, workdir):
    table = f"{db}.gold"
    write_table(spark, table, _gold_rows(spark), f"{workdir}/store", ["region"])
    dup = spark.createDataFrame([(2, "x", "X"), (2, "y", "X")], _gold_rows(spark).schema)
    with pytest.raises(DuplicateKeyError):
        merge_into_table(spark, table, dup, ["customer_id"], f"{workdir}/store")
    assert spark.table(table).count() == 3
    source = spark.createDataFrame([(2, "b2", "Z")], _gold_rows(spark).schema)
    once = spark_rows(merge_into_table(spark, table, source, ["customer_id"], f"{workdir}/store"))
    twice = spark_rows(merge_into_table(spark, table, source, ["customer_id"], f"{workdir}/store"))
    assert once == twice and len(once) == 3


def test_layered_refresh_matches_gold_and_rerun_changes_nothing(spark, tables, db, workdir):
    gold = medallion.medallion_refresh_job(spark, tables, db, f"{workdir}/layers")
    assert_same_rows(gold, tables, refinement.GOLD_CUSTOMER_ANALYTICS_SQL)
    silver_before = spark_rows(spark.table(f"{db}.silver_customers"))
    gold_before = spark_rows(gold)
    again = medallion.medallion_refresh_job(spark, tables, db, f"{workdir}/layers")
    assert spark_rows(again) == gold_before
    assert spark_rows(spark.table(f"{db}.silver_customers")) == silver_before
    parts = [c.name for c in spark.catalog.listColumns(f"{db}.gold_customers") if c.isPartition]
    assert parts == ["region"]
    assert [c.name for c in spark.catalog.listColumns(f"{db}.silver_customers") if c.isPartition] == ["ingestion_date"]
    assert spark.table(f"{db}.silver_customers").groupBy("customer_id").count().where("count > 1").count() == 0


def test_stream_silver_rules(spark):
    # Made-up bronze rows for the test.
    rows = [(1, '{"email": " A@B ", "first_name": " x "}'), (2, '{"email": "no at"}'), (3, "cut {"), (4, '{"customer_id": "C1", "email": "c@d.e"}')]
    bronze = spark.createDataFrame(rows, "id long, raw_data string").select(
        "id", "raw_data", F.lit("crm").alias("source_system"), F.current_timestamp().alias("ingestion_timestamp")
    )
    out = {r.customer_id: r for r in refine.stream_silver(bronze).collect()}
    assert sorted(out) == [1, 4] and out[1].email == "a@b" and out[1].first_name == "X"


def test_partitioned_merge_rewrites_only_touched_partitions(spark, db, workdir):
    table = f"{db}.gold_parts"
    rows = [(1, "a", "X"), (2, "b", "Y"), (3, "c", "Z"), (4, "d", None), (5, "e", "W")]
    schema = "customer_id long, customer_name string, region string"
    write_table(spark, table, spark.createDataFrame(rows, schema), f"{workdir}/store", ["region"])
    before = {r.region: r.f for r in spark.table(table).select("region", F.input_file_name().alias("f")).collect()}
    # Customer 2 moves from Y to X (Y becomes empty), 4 (NULL region) is updated, 6 is new in V.
    source = spark.createDataFrame([(2, "b2", "X"), (4, "d2", None), (6, "f", "V")], schema)
    out = merge_into_table(spark, table, source, ["customer_id"], f"{workdir}/store")
    got = sorted((r.customer_id, r.customer_name, r.region) for r in out.collect())
    assert got == [(1, "a", "X"), (2, "b2", "X"), (3, "c", "Z"), (4, "d2", None), (5, "e", "W"), (6, "f", "V")]
    after = {r.region: r.f for r in spark.table(table).select("region", F.input_file_name().alias("f")).collect()}
    assert after["Z"] == before["Z"] and after["W"] == before["W"]  # untouched partitions keep their files
    assert after["X"] != before["X"] and "Y" not in after
    parts = [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert "region=Y" not in parts
    again = merge_into_table(spark, table, source, ["customer_id"], f"{workdir}/store")
    assert sorted((r.customer_id, r.customer_name, r.region) for r in again.collect()) == got


def test_merge_keeps_rows_of_every_region_value(spark, db, workdir):
    schema = "customer_id long, customer_name string, region string"
    regions = ["", None, "01", "a/b", "x=y z%", "CA"]
    stored = [(i, "old", r) for i, r in enumerate(regions)] + [(10 + i, "old", r) for i, r in enumerate(regions)]
    update = [(i, "new", r) for i, r in enumerate(regions)] + [(10, "moved", "01"), (20, "new", "")]
    expected = {**{r[0]: r for r in stored}, **{r[0]: r for r in update}}
    write_table(spark, f"{db}.regions", spark.createDataFrame(stored, schema), f"{workdir}/store", ["region"])
    for _ in range(2):
        out = merge_into_table(spark, f"{db}.regions", spark.createDataFrame(update, schema), ["customer_id"], f"{workdir}/store")
        assert {r.customer_id: tuple(r) for r in out.collect()} == expected and out.count() == len(expected)

    def fails(x):
        raise ValueError("made up for the test")

    broken = spark.createDataFrame([(1, "lost", "CA")], schema).withColumn("customer_name", F.udf(fails)("customer_name"))
    with pytest.raises(Exception, match="made up"):
        merge_into_table(spark, f"{db}.regions", broken, ["customer_id"], f"{workdir}/store")
    assert {r.customer_id: tuple(r) for r in current_rows(spark, f"{db}.regions").collect()} == expected


def test_merge_into_a_table_declared_elsewhere_loses_no_row(spark, db, workdir):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id long, region string")
    rows.write.partitionBy("region").parquet(f"{workdir}/files")
    catalog.create_partitioned_table(spark, f"{db}.foreign_rows", f"{workdir}/files", [("id", "bigint"), ("region", "string")], ["region"])
    out = merge_into_table(spark, f"{db}.foreign_rows", spark.createDataFrame([(4, "")], "id long, region string"), ["id"], f"{workdir}/store")
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4]


def test_layered_refresh_with_a_blank_state(spark, db, workdir):
    # Made-up bronze payloads for the test.
    payloads = [f'{{"customer_id": "{i}", "email": "a@x.io", "status": "active", "state": "{s}"}}' for i, s in enumerate(["", "CA", " ", "01"])]
    bronze = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, raw_data string").select(
        "id", "raw_data", F.lit("crm").alias("source_system"), F.lit("2024-01-01").cast("timestamp").alias("ingestion_timestamp"))
    orders = spark.createDataFrame([(1, 5.0)], "customer_id long, amount double").select(
        F.lit("t").alias("transaction_id"), "customer_id", "amount", F.lit("2024-01-01").cast("timestamp").alias("transaction_date"), F.lit("a").alias("category"))
    runs = [spark_rows(medallion.refresh_layers(spark, bronze, orders, db, f"{workdir}/blank")[0]) for _ in range(2)]
    direct = refine.gold_customer_analytics(refine.silver_latest(bronze), refine.order_rollup(orders), medallion.REPORT_AS_OF)
    assert runs[0] == runs[1] == spark_rows(direct.select(*refine.GOLD_COLUMNS)) and len(runs[0]) == 4


def test_incremental_silver_is_order_insensitive_and_replay_safe(spark, db, workdir):
    # Made-up bronze payloads for the test.
    def bronze(rows):
        return spark.createDataFrame(rows, "id long, raw_data string, ts string").select(
            "id", "raw_data", F.lit("crm").alias("source_system"),
            F.col("ts").cast("timestamp").alias("ingestion_timestamp"),
        )

    first = bronze([(1, '{"customer_id": "7", "email": "old@x.io", "status": "active"}', "2024-01-01 00:00:00"),
                    (2, '{"customer_id": "8", "email": "b@x.io"}', "2024-01-03 00:00:00")])
    second = bronze([(3, '{"customer_id": "7", "email": "new@x.io", "status": "active"}', "2024-01-02 00:00:00"),
                     (4, '{"customer_id": "9", "email": "bad"}', "2024-01-02 00:00:00")])
    results = []
    for order in ([first, second], [second, first, second]):
        table = f"{db}.silver_{len(results)}"
        for batch in order:
            medallion.merge_newer_silver(spark, table, batch, f"{workdir}/store{len(results)}")
        results.append(sorted((r.customer_id, r.email) for r in medallion.silver_view(spark, table).collect()))
    assert results[0] == results[1] == [(7, "new@x.io"), (8, "b@x.io")]


def test_order_state_is_additive_and_replay_safe(spark, db, workdir):
    from lakekit.plans import incremental_gold as ig

    def txns(rows):
        return spark.createDataFrame(rows, "customer_id long, amount double, transaction_date string, category string").withColumn(
            "transaction_date", F.col("transaction_date").cast("timestamp"))

    b0 = txns([(1, 10.0, "2024-01-01 00:00:00", "a"), (1, None, "2024-01-05 00:00:00", "b"), (None, 5.0, "2024-01-01 00:00:00", "a")])
    b1 = txns([(1, 2.5, "2023-12-31 00:00:00", "b"), (2, None, "2024-02-01 00:00:00", None)])
    ig.apply_orders(spark, db, b0, 0, f"{workdir}/s")
    ig.apply_orders(spark, db, b1, 1, f"{workdir}/s")
    ig.apply_orders(spark, db, b1, 1, f"{workdir}/s")  # a replayed batch adds nothing
    got = {r.customer_id: r for r in ig.rollup_from_state(spark, db).collect()}
    assert got[1].total_orders == 3 and got[1].total_revenue == 12.5 and got[1].preferred_category == "b"
    assert str(got[1].first_order_date) == "2023-12-31" and str(got[1].last_order_date) == "2024-01-05"
    assert got[2].total_orders == 1 and got[2].total_revenue is None and got[2].preferred_category is None


def test_incremental_gold_recency_follows_the_clock(spark, tables, db, workdir):
    from lakekit.plans import incremental_gold as ig
    from lakekit.sources.tables import read_table

    bronze, txns = read_table(spark, tables, "bronze_customers"), read_table(spark, tables, "transactions")
    early = F.col("transaction_date") < "2023-06-01"
    ig.incremental_refresh(spark, db, bronze, txns.where(early), 0, f"{workdir}/s", now="2024-06-01")
    ig.incremental_refresh(spark, db, bronze.limit(0), txns.where(~early), 1, f"{workdir}/s", now="2025-01-01")
    for now in ("2025-01-01", "2025-03-05"):
        batch = refine.gold_customer_analytics(refine.silver_latest(bronze), refine.order_rollup(txns), now)
        assert spark_rows(ig.read_gold(spark, db, now)) == spark_rows(batch.select(*refine.GOLD_COLUMNS))
