"""Ingestion runs over small files written by the tests.

The customer records below are made up for the tests, including broken lines.
"""

import glob
import json
import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakekit.plans import ingest_jobs as ij
from lakekit.streaming import handlers
from lakekit.streaming.ingest import (
    ANY_AGE,
    FileSource,
    Sink,
    derive_date_partitions,
    infer_schema,
    read_files,
    run_until_idle,
    widen_schema,
)


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def _rec(cid, name="Ann", email="a@x.com", ts="2024-01-01 00:00:00", **extra):
    d = {"customer_id": cid, "name": name, "email": email, "created_at": "2024-01-01T00:00:00Z",
         "status": "active", "date": "2024-01-02", "ingestion_timestamp": ts}
    d.update(extra)
    return json.dumps(d)


def test_restart_loads_only_unseen_files_and_ignores_rewrites(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    first = _write(f"{src}/wave=1", "a.json", [_rec(1), _rec(2)])
    ij.json_schema_run(spark, src, table, ckpt)
    _write(f"{src}/wave=2", "b.json", [_rec(3), '{"customer_id": 4, "na'])
    _write(os.path.dirname(first), "a.json", [_rec(99)])  # rewritten in place
    ij.json_schema_run(spark, src, table, ckpt)
    ij.json_schema_run(spark, src, table, ckpt)
    ids = sorted((r.customer_id is None, r.customer_id) for r in spark.read.parquet(table).collect())
    assert ids == [(False, 1), (False, 2), (False, 3), (True, None)]


def test_values_that_do_not_fit_the_first_type_keep_their_lines(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    _write(src, "a.json", [_rec(1), _rec(2)])
    ij.json_inferred_run(spark, src, table, ckpt)
    later = [_rec("12x"), _rec(10.5), _rec(3), '{"customer_id": 4, "na']
    _write(src, "b.json", later)
    for _ in range(2):
        ij.json_inferred_run(spark, src, table, ckpt)
    rows = spark.read.parquet(table)
    assert rows.count() == 6 and {r.customer_id for r in rows.collect()} == {1, 2, 3, None}
    bad = spark.read.parquet(f"{ckpt}/_bad/lines").collect()
    assert sorted(r.raw_line for r in bad) == sorted([later[0], later[1], later[3]])
    assert all(r.file_path.endswith("b.json") for r in bad)


def test_logs_in_local_folders_are_written_without_shell_commands(spark, workdir):
    key, seen = "spark.sql.streaming.checkpointFileManagerClass", []
    _write(f"{workdir}/in", "a.json", [_rec(1)])
    before = spark.conf.get(key, None)
    df = read_files(spark, FileSource(f"{workdir}/in", "text", "value STRING"))
    run_until_idle(df, Sink(f"{workdir}/c", foreach_batch=lambda batch, _: seen.append(batch.sparkSession.conf.get(key))))
    assert len(seen) == 1 and seen[0].endswith(".FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(key, None) == before


def test_listing_many_new_files_takes_a_few_tasks_per_core(spark, workdir):
    key, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    _write(f"{workdir}/in", "a.json", [_rec(1)])
    before = spark.conf.get(key)
    df = read_files(spark, FileSource(f"{workdir}/in", "text", "value STRING"))
    # The file source lists a batch's files under the settings of the session that made it.
    run_until_idle(df, Sink(f"{workdir}/c", foreach_batch=lambda *_: seen.append(int(spark.conf.get(key)))))
    assert seen == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(key) == before


def test_rate_limit_caps_files_per_batch(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    for i in range(5):
        _write(src, f"f{i}.json", [_rec(i)])
    q = ij.json_schema_run(spark, src, table, ckpt, max_files_per_trigger=2)
    rows = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert rows == [2, 2, 1]
    assert spark.read.parquet(table).count() == 5


def test_quarantine_splits_lines_and_replay_writes_once(spark, workdir):
    src = f"{workdir}/in"
    _write(src, "a.json", [_rec(1), _rec("12x"), '{"customer_id": 3, "na', '[1, 2]', _rec(5, created_at="not a time")])
    ij.quarantine_run(spark, src, f"{workdir}/good", f"{workdir}/bad", f"{workdir}/c")
    good = handlers.read_batches(spark, f"{workdir}/good")
    bad = handlers.read_batches(spark, f"{workdir}/bad")
    assert [r.customer_id for r in good.collect()] == [1]
    assert bad.count() == 4 and bad.where(F.col("file_path").endswith("a.json")).count() == 4
    assert bad.where(F.col("raw_line") == '{"customer_id": 3, "na').count() == 1
    # Replaying batch 0 replaces what it wrote.
    batch = read_files(spark, FileSource(src, "json", ij.CUSTOMER_SCHEMA, corrupt_column="_corrupt_record"), streaming=False)
    batch = batch.withColumn("_source_file", F.col("_metadata.file_path"))
    handlers.QuarantineWriter(f"{workdir}/good", f"{workdir}/bad", ij._columns(ij.CUSTOMER_SCHEMA))(batch, 0)
    assert handlers.read_batches(spark, f"{workdir}/good").count() == 1
    assert handlers.read_batches(spark, f"{workdir}/bad").count() == 4


def test_upsert_latest_per_key_and_later_batch_wins(spark, workdir):
    src, root, ckpt = f"{workdir}/in", f"{workdir}/ct", f"{workdir}/c"
    _write(f"{src}/1", "a.json", [_rec(1, "old", ts="2024-01-01 00:00:00"), _rec(1, "new", ts="2024-01-02 00:00:00"),
                                   _rec(None, "nokey"), _rec(2, "b")])
    ij.upsert_run(spark, src, root, ckpt)
    _write(f"{src}/2", "b.json", [_rec(1, "resent", ts="2023-01-01 00:00:00")])
    ij.upsert_run(spark, src, root, ckpt)
    state = {r.customer_id: r.name for r in ij.current_state(spark, root).collect()}
    assert state == {1: "resent", 2: "b"}
    from lakekit.operators.changes import ChangeTable, change_history, state_as_of

    t = ChangeTable(spark, root)
    assert {r.customer_id: r.name for r in state_as_of(t.read(), 0).collect()} == {1: "new", 2: "b"}
    ops = {r._version: (r.num_inserted, r.num_updated) for r in change_history(t.read()).collect()}
    assert ops == {0: (2, 0), 1: (0, 1)}


def test_watermark_drops_late_and_repeated_records(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    _write(f"{src}/1", "a.json", [_rec(1, ts="2024-01-01 12:00:00"), _rec(1, ts="2024-01-01 12:00:00")])
    ij.watermark_dedup_run(spark, src, table, ckpt)
    _write(f"{src}/2", "b.json", [_rec(1, ts="2024-01-01 12:00:00"), _rec(2, ts="2024-01-01 11:55:00"),
                                   _rec(3, ts="2024-01-01 11:40:00"), _rec(4, ts=None)])
    ij.watermark_dedup_run(spark, src, table, ckpt)
    assert sorted(r.customer_id for r in spark.read.parquet(table).collect()) == [1, 2]


def test_metrics_per_batch(spark, workdir):
    src = f"{workdir}/in"
    _write(f"{src}/1", "a.json", [_rec(1), _rec(2)])
    _write(f"{src}/1", "b.json", ['{"cut'])
    ij.metrics_run(spark, src, f"{workdir}/records", f"{workdir}/metrics", f"{workdir}/c")
    m = handlers.read_batches(spark, f"{workdir}/metrics").collect()
    assert [(r.batch_id, r.record_count, r.file_count) for r in m] == [(0, 3, 2)]
    records = handlers.read_batches(spark, f"{workdir}/records")
    assert "_ingestion_timestamp" in records.columns and records.count() == 3


def test_schema_evolution_adds_columns_and_hints_pin_types(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    _write(f"{src}/1", "a.json", [_rec(1), _rec("7x")])
    ij.schema_evolution_run(spark, src, table, ckpt)
    _write(f"{src}/2", "b.json", [_rec(2, channel="app")])
    ij.schema_evolution_run(spark, src, table, ckpt)
    out = spark.read.option("mergeSchema", "true").parquet(table)
    assert dict(out.dtypes)["customer_id"] == "bigint" and dict(out.dtypes)["channel"] == "string"
    rows = {r.customer_id: r.channel for r in out.collect()}
    assert rows == {1: None, None: None, 2: "app"}


def test_inference_and_widening(spark, workdir):
    _write(f"{workdir}/in", "a.json", ['{"a": 1, "b": 1.5, "c": true, "d": null, "e": 1}', '{"e": "x"}', '{"a": 2, "cut'])
    s = infer_schema(spark, f"{workdir}/in")
    assert {f.name: f.dataType.simpleString() for f in s.fields} == {
        "a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string"}
    wide = widen_schema(s, infer_schema(spark, f"{workdir}/in", hints={"z": "int"}), {"a": "string"})
    assert wide.fieldNames()[-1] == "z" and dict((f.name, f.dataType.simpleString()) for f in wide.fields)["a"] == "string"


def test_date_partitions_and_rejected_columns(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-2-1",), (None,), ("2023-02-29",)], "date string")
    out = derive_date_partitions(df, ["year", "month", "day"]).collect()
    assert [(r.year, r.month, r.day) for r in out] == [(2024, 2, 29), (None, None, None), (None, None, None), (None, None, None)]
    with pytest.raises(ValueError):
        derive_date_partitions(df, ["region"])


def test_bronze_ids_unique_across_batches_and_metadata(spark, workdir):
    src, bronze, ckpt = f"{workdir}/in", f"{workdir}/bronze", f"{workdir}/c"
    _write(f"{src}/1", "a.json", [_rec(1), _rec(1), "garbage"])
    ij.bronze_land_run(spark, src, bronze, ckpt, "crm")
    _write(f"{src}/2", "b.json", [_rec(2)])
    ij.bronze_land_run(spark, src, bronze, ckpt, "crm")
    rows = ij.read_bronze(spark, bronze).collect()
    assert len(rows) == 4 and len({r.id for r in rows}) == 4
    a = [r for r in rows if r.file_name == "a.json"]
    assert a[0].file_metadata.file_size == os.path.getsize(f"{src}/1/a.json")
    assert {r.raw_data for r in a} == {_rec(1), "garbage"} and all(r.source_system == "crm" for r in rows)


def test_two_chained_streams(spark, workdir):
    src = f"{workdir}/in"
    _write(f"{src}/1", "a.json", [json.dumps({"customer_id": 1, "name": " ann ", "email": " A@X.COM "}),
                                   json.dumps({"customer_id": 2, "name": "bo", "email": "no-at-sign"}),
                                   json.dumps({"customer_id": 3, "name": "cy", "email": "c d@x.com"})])
    ij.bronze_to_silver_run(spark, src, f"{workdir}/b", f"{workdir}/s", f"{workdir}/c")
    ij.bronze_to_silver_run(spark, src, f"{workdir}/b", f"{workdir}/s", f"{workdir}/c")
    rows = {r.customer_id: r for r in spark.read.parquet(f"{workdir}/s").collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].name == "ANN" and rows[1].email == "a@x.com" and rows[1].data_quality_score == 1.0
    assert rows[3].data_quality_score == 0.5 and rows[1].source_file.endswith("a.json")


def test_widen_table_adds_columns_only(spark, workdir):
    import uuid

    from pyspark.sql import types as T

    from lakekit.sources import catalog
    from lakekit.streaming.ingest import widen_table

    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    spark.createDataFrame([(1, "a")], "id long, name string").write.format("parquet").saveAsTable(f"{db}.t")
    wider = T.StructType.fromDDL("id long, channel string")
    assert widen_table(spark, f"{db}.t", wider) == ["channel"]
    assert spark.table(f"{db}.t").columns == ["id", "name", "channel"]
    assert spark.table(f"{db}.t").first().channel is None
    assert widen_table(spark, f"{db}.t", wider) == []


def test_new_fields_of_files_with_old_time_stamps_are_kept(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    _write(src, "a.json", [_rec(1)])
    ij.schema_evolution_run(spark, src, table, ckpt)
    old = _write(src, "old.json", [_rec(2, channel="app")])
    month_ago = os.stat(old).st_mtime - 30 * 86_400
    os.utime(old, (month_ago, month_ago))  # moved here a month after it was written
    ij.schema_evolution_run(spark, src, table, ckpt)
    ij.schema_evolution_run(spark, src, table, ckpt)
    rows = spark.read.option("mergeSchema", "true").parquet(table).collect()
    assert {r.customer_id: r.channel for r in rows} == {1: None, 2: "app"}


def test_table_files_with_old_time_stamps_are_streamed(spark, workdir):
    import uuid

    from lakekit.sources import catalog

    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    spark.sql(f"CREATE TABLE {db}.t (id BIGINT) USING parquet LOCATION '{workdir}/t'")
    for number in range(2):
        spark.range(number, number + 1).coalesce(1).write.mode("append").parquet(f"{workdir}/t")
        if number:
            newest = max(glob.glob(f"{workdir}/t/*.parquet"), key=os.path.getmtime)
            os.utime(newest, (1e9, 1e9))  # restored with the time stamp of 2001
        run_until_idle(spark.readStream.options(**ANY_AGE).table(f"{db}.t"), Sink(f"{workdir}/c", path=f"{workdir}/out"))
    assert sorted(r.id for r in spark.read.parquet(f"{workdir}/out").collect()) == [0, 1]


def test_blank_lines_are_bad_lines_and_are_counted(spark, workdir):
    src = f"{workdir}/in"
    _write(src, "a.json", [_rec(1), "", "  ", "null", '{"cut'])
    ij.quarantine_run(spark, src, f"{workdir}/good", f"{workdir}/bad", f"{workdir}/c")
    bad = handlers.read_batches(spark, f"{workdir}/bad").collect()
    assert handlers.read_batches(spark, f"{workdir}/good").count() == 1
    assert sorted(r.raw_line for r in bad) == ["", "  ", "null", '{"cut']
    ij.metrics_run(spark, src, f"{workdir}/records", f"{workdir}/metrics", f"{workdir}/c2")
    assert handlers.read_batches(spark, f"{workdir}/metrics").first().record_count == 5


def test_restores_and_new_checkpoints_survive_later_batches(spark, workdir):
    from lakekit.operators.changes import ChangeTable

    src, root = f"{workdir}/in", f"{workdir}/ct"
    for number, name in enumerate(["v0", "v1"]):
        _write(f"{src}/{number}", "a.json", [_rec(1, name)])
        ij.upsert_run(spark, src, root, f"{workdir}/c")
    ChangeTable(spark, root).restore(0)
    _write(f"{src}/2", "a.json", [_rec(2, "next")])
    ij.upsert_run(spark, src, root, f"{workdir}/c")
    assert {r.customer_id: r.name for r in ij.current_state(spark, root).collect()} == {1: "v0", 2: "next"}
    _write(f"{workdir}/other", "a.json", [_rec(3, "other")])
    ij.upsert_run(spark, f"{workdir}/other", root, f"{workdir}/c-new")
    assert {r.customer_id: r.name for r in ij.current_state(spark, root).collect()} == {1: "v0", 2: "next", 3: "other"}


def test_numbers_keep_their_text_across_folders(spark, workdir):
    _write(f"{workdir}/a", "a.json", ['{"amount": 10.50, "id": 12345678901.25}'])
    _write(f"{workdir}/b", "b.json", ['{"id": "x"}'])
    sources = {"a": f"{workdir}/a", "b": f"{workdir}/b"}
    ij.multipath_run(spark, sources, f"{workdir}/t", f"{workdir}/c", f"{workdir}/s")
    assert {(r.amount, r.id) for r in spark.read.parquet(f"{workdir}/t").collect()} == {("10.50", "12345678901.25"), (None, "x")}


def test_a_record_at_the_watermark_is_not_late(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/t", f"{workdir}/c"
    _write(f"{src}/1", "a.json", [_rec(1, ts="2024-01-01 12:00:00")])
    ij.watermark_dedup_run(spark, src, table, ckpt)
    _write(f"{src}/2", "b.json", [_rec(2, ts="2024-01-01 11:50:00"), _rec(3, ts="2024-01-01 11:49:59")])
    ij.watermark_dedup_run(spark, src, table, ckpt)
    assert sorted(r.customer_id for r in spark.read.parquet(table).collect()) == [1, 2]


def test_a_csv_file_with_reordered_columns_does_not_swap_values(spark, workdir):
    header = "customer_id,name,email,created_at,status,date,ingestion_timestamp"
    tail = "2024-01-01 00:00:00,active,2024-01-02,2024-01-01 00:00:00"
    _write(workdir + "/in", "a.csv", [header, f"1,Ann,a@x.com,{tail}"])
    ij.csv_run(spark, f"{workdir}/in", f"{workdir}/t", f"{workdir}/c")
    _write(workdir + "/in", "b.csv", [header.replace("name,email", "email,name"), f"2,b@x.com,Bo,{tail}"])
    with pytest.raises(StreamingQueryException):
        ij.csv_run(spark, f"{workdir}/in", f"{workdir}/t", f"{workdir}/c")
    assert spark.read.parquet(f"{workdir}/t").count() == 1


NAMES = ["part[1].json", "my file+1%.json", "a{b,c}*?.json"]


def test_any_file_name_is_inferred_and_loaded_under_its_real_path(spark, workdir):
    src = f"{workdir}/in"
    for i, name in enumerate(NAMES):
        _write(src, name, [_rec(i), "cut {"])
        ij.json_inferred_run(spark, src, f"{workdir}/t", f"{workdir}/c")
    assert sorted(r.customer_id for r in spark.read.parquet(f"{workdir}/t").collect() if r.customer_id is not None) == [0, 1, 2]
    ij.bronze_land_run(spark, src, f"{workdir}/bronze", f"{workdir}/cb", "crm")
    landed = ij.read_bronze(spark, f"{workdir}/bronze").collect()
    assert {r.file_name for r in landed} == set(NAMES) and len(landed) == 6
    assert {re.sub("^file:/+", "/", r.file_metadata.file_path) for r in landed} == {f"{src}/{n}" for n in NAMES}
    ij.quarantine_run(spark, src, f"{workdir}/good", f"{workdir}/bad", f"{workdir}/cq")
    bad = handlers.read_batches(spark, f"{workdir}/bad").collect()
    assert {(r.raw_line, os.path.basename(r.file_path)) for r in bad} == {("cut {", n) for n in NAMES}


def test_evolving_schemas_keep_lines_that_do_not_fit(spark, workdir):
    _write(f"{workdir}/in", "a.json", ['{"customer_id": "12x", "name": "Ann"}', '{"customer_id": 12, "name": "Bo"}'])
    ij.schema_evolution_run(spark, f"{workdir}/in", f"{workdir}/t", f"{workdir}/c", bad=f"{workdir}/bad")
    assert [r.raw_line for r in spark.read.parquet(f"{workdir}/bad").collect()] == ['{"customer_id": "12x", "name": "Ann"}']
    assert spark.read.parquet(f"{workdir}/t").count() == 2
