"""Streams into catalog tables, stored progress, and raw tables in step with rewritten files."""

import os
import uuid

from lakekit.plans import ingest_jobs as ij
from lakekit.sources import catalog
from lakekit.streaming.progress import progress_rates, read_progress, run_history
from lakekit.streaming.sync import sync_files, synced_lines


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_rewritten_files_replace_their_lines(spark, workdir):
    source, table = f"{workdir}/in", f"{workdir}/raw"

    def lines():
        return sorted((r.file_path.rsplit("/", 1)[1], r.value, r.label) for r in synced_lines(spark, table).collect())

    _write(source, "a b.csv", ["1", "1", ""])
    _write(source, "c.csv", ["2"])
    assert sync_files(spark, source, table, "first") == 2
    assert sync_files(spark, source, table, "again") == 0
    _write(source, "a b.csv", ["9"])
    _write(source, "d.csv", ["3"])
    assert sync_files(spark, source, table, "second") == 2
    assert lines() == [("a b.csv", "9", "second"), ("c.csv", "2", "first"), ("d.csv", "3", "second")]
    os.remove(f"{source}/c.csv")
    _write(source, "d.csv", [])
    assert sync_files(spark, source, table, "third") == 0
    assert len(lines()) == 3


def test_fields_that_differ_in_case_get_their_own_columns(spark, workdir):
    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    source, table = f"{workdir}/in", f"{db}.landed"
    _write(source, "a.json", ['{"name": "a", "Name": "b", "name_2": "c"}'])
    ij.catalog_table_run(spark, source, table, f"{workdir}/checkpoint")
    _write(source, "b.json", ['{"NAME": "d", "name": "e"}'])
    ij.catalog_table_run(spark, source, table, f"{workdir}/checkpoint")
    fields = {c.description or c.name: c.name for c in spark.catalog.listColumns(table)}
    assert set(fields) == {"name", "Name", "name_2", "NAME"}
    rows = {tuple(r[fields[f]] for f in ("name", "Name", "name_2", "NAME")) for r in spark.table(table).collect()}
    assert rows == {("a", "b", "c", None), ("e", None, None, "d")}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_files_with_pattern_characters_are_synced(spark, workdir):
    for name in ("part[1].csv", "a*b.csv"):
        _write(f"{workdir}/in", name, [name])
    assert sync_files(spark, f"{workdir}/in", f"{workdir}/raw", "first") == 2
    assert sync_files(spark, f"{workdir}/in", f"{workdir}/raw", "again") == 0
    assert {(r.file_path.rsplit("/", 1)[1], r.value) for r in synced_lines(spark, f"{workdir}/raw").collect()} == {
        (n, n) for n in ("part[1].csv", "a*b.csv")}


def test_progress_outlives_its_stream(spark, workdir):
    source, log = f"{workdir}/in", f"{workdir}/progress"
    for name, n in (("a", 3), ("b", 5)):
        _write(source, name, ["x"] * n)
        ij.monitored_run(spark, source, f"{workdir}/out", f"{workdir}/checkpoint", log, "letters")
    progress = read_progress(spark, log)
    assert [r.input_rows for r in progress_rates(progress).orderBy("batch_id").collect()] == [3, 5]
    r = run_history(progress).first()
    assert (r.stream_name, r.batch_count, r.input_rows, r.largest_batch_rows) == ("letters", 2, 8, 5)
    assert r.processed_rows_per_second > 0
