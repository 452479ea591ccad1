"""History, reconciliation, erasure, sharing and storage reports against plain SQL, and their edge cases."""

import pytest
from pyspark.sql import functions as F

from lakekit.operators import entitlements, history, storage
from lakekit.plans import governance_jobs, history_jobs, refinement, storage_jobs
from lakekit.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (history_jobs.customer_history_job, history_jobs.CUSTOMER_HISTORY_SQL),
    (history_jobs.layer_reconciliation_job, history_jobs.LAYER_RECONCILIATION_SQL),
    (history_jobs.monthly_region_revenue_job, history_jobs.MONTHLY_REGION_REVENUE_SQL),
    (history_jobs.erase_customers_job, history_jobs.ERASE_CUSTOMERS_SQL),
    (storage_jobs.storage_cleanup_job, storage_jobs.STORAGE_CLEANUP_SQL),
    (storage_jobs.stale_layout_report_job, storage_jobs.STALE_LAYOUT_SQL),
    (governance_jobs.share_audit_job, governance_jobs.SHARE_AUDIT_SQL),
    (governance_jobs.shared_personal_data_job, governance_jobs.SHARED_PERSONAL_DATA_SQL),
]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_fates_add_up_to_rows_and_gold(spark, tables):
    totals = history_jobs.layer_reconciliation_job(spark, tables).drop("file_name").groupBy().sum().first()
    rows, fates = totals[0], list(totals)[1:]
    assert rows == read_table(spark, tables, "bronze_customers").count() == sum(fates)
    assert fates[-1] == refinement.gold_customer_analytics_job(spark, tables).count()


def test_values_that_change_back_give_three_periods(spark):
    # Payloads made up for the test; the last row arrives late and the second repeats its customer's state.
    rows = [(1, "a", 1), (2, "a", 2), (3, None, 4), (4, "a", 5), (5, "b", 3), (6, None, 3)]
    bronze = spark.createDataFrame(rows, "id long, city string, day int").select(
        "id",
        F.to_json(F.struct(F.lit("7").alias("customer_id"), F.lit("x@y.z").alias("email"), "city")).alias("raw_data"),
        F.lit("crm").alias("source_system"),
        F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("ingestion_timestamp"),
    )
    out = history.customer_history(bronze).orderBy("valid_from").collect()
    assert [(r.city, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in out] == [
        ("A", 1, 3, False), (None, 3, 5, False), ("A", 5, None, True)]


def test_erasing_twice_erases_nobody_and_keeps_other_rows(spark, small_tables, workdir):
    first = history_jobs.erase_customers_job(spark, small_tables, workdir)
    removed = first.groupBy().sum("version_rows", "bronze_rows", "transaction_rows", "profile_rows").first()
    names = ["customer_versions", "bronze_customers", "transactions", "account_profiles"]
    for name, gone in zip(names, removed):
        before, after = read_table(spark, small_tables, name), read_table(spark, workdir, name)
        assert before.columns == after.columns
        assert before.count() - after.count() == gone
        assert after.exceptAll(before).isEmpty()
    assert first.count() > 0
    assert history_jobs.erase_customers_job(spark, workdir).isEmpty()


def test_tables_readable_through_another_share_are_not_lost(spark):
    rows = [(1, "ADD", "s", "TABLE", "t"), (2, "ADD", "s", "RECIPIENT", "r"), (3, "add", "o", "TABLE", "t"),
            (4, "ADD", "o", "RECIPIENT", "r"), (5, "REMOVE", "s", "TABLE", "t"), (6, "ADD", "o", "TABLE", "u")]
    events = spark.createDataFrame(rows, "seq long, action string, share_name string, kind string, member string")
    audit = [tuple(r) for r in entitlements.share_audit(events, 4, 6).collect()]
    assert audit == [("r", "u", "gained")]
    assert [tuple(r) for r in entitlements.share_audit(events, 1, 2).collect()] == [("r", "t", "gained")]


def test_files_without_a_range_are_always_read(spark):
    files = spark.createDataFrame(
        [(f, "t", None, ["k"] if f < "c" else None) for f in "abcd"],
        "file_path string, table_name string, removed_at timestamp, clustered_by array<string>")
    ranges = spark.createDataFrame([("a", "k", 1, 5), ("b", "k", 5, 9), ("c", "k", None, None)],
                                   "file_path string, column_name string, min_value long, max_value long")
    r = storage.stale_layouts(files, ranges).first()
    # Looking up 1 reads a, c and d; looking up 5 reads all four.
    assert (r.clustered_files, r.current_files, r.clustered_share, r.current_share, r.stale) == (2, 4, 0.75, 7 / 8, False)
