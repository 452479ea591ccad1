import math

import pytest

from lakekit.operators import quality
from lakekit.plans import quality_jobs as q
from tests.compare import assert_same_rows

CASES = [
    (q.null_percentage_job, q.NULL_PERCENTAGE_SQL),
    (q.duplicates_job, q.DUPLICATES_SQL),
    (q.range_job, q.RANGE_SQL),
    (q.score_job, q.SCORE_SQL),
    (q.bronze_check_job, q.BRONZE_CHECK_SQL),
    (q.silver_check_job, q.SILVER_CHECK_SQL),
    (q.gold_check_job, q.GOLD_CHECK_SQL),
    (q.report_job, q.REPORT_SQL),
    (q.table_report_job, q.TABLE_REPORT_SQL),
    (q.table_rules_job, q.TABLE_RULES_SQL),
    (q.layer_check_job, q.LAYER_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_jobs_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_empty_and_nan_inputs(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert quality.null_percentage(df, "v").first().null_percentage == 0.0
    assert quality.duplicates(df, ["k"]).first().duplicates == 0
    assert quality.check_silver(df, ["k"]).first().score == 1.0
    assert quality.check_gold(df).first().asDict() == {
        "record_count": 0, "negative_revenue": 0, "negative_orders": 0, "has_aggregations": False, "score": 1.0,
    }
    vals = spark.createDataFrame([("a", float("nan")), ("a", -1.0), (None, None), (None, 5.0)], "k string, v double")
    r = quality.value_range(vals, "v", 0, 10).first()
    assert r.min_violations == 1 and r.max_violations == 1 and r.violations == 2
    assert math.isnan(r.max_value)
    only_max = quality.value_range(vals, "v", max_value=10).first()
    assert only_max.min_violations is None and only_max.violations == 1
    # NULL keys equal each other: (a), (a), (NULL), (NULL) hold two surplus rows.
    assert quality.duplicates(vals, ["k"]).first().duplicates == 2
    assert quality.null_percentage(vals, "v").first().null_percentage == 25.0


def test_score_rules_and_unknown_type(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0)], "id int, x double")
    rules = [
        {"name": "n", "type": "null_check", "column": "x", "max_null_percentage": 50.0},
        {"name": "d", "type": "duplicate_check", "columns": ["id"]},
        {"name": "u", "type": "nope"},
    ]
    rows = {r.rule_name: r for r in quality.quality_score(df, rules).collect()}
    assert rows["n"].passed and not rows["d"].passed and not rows["u"].passed
    assert rows["n"].score == pytest.approx(1 / 3)
    assert quality.quality_score(df, []).count() == 0


def test_layer_names_ignore_case_and_unknown_fails(spark):
    df = spark.createDataFrame([(1,)], "customer_id long")
    assert quality.check_layer(df, "BrOnZe").first().layer == "bronze"
    with pytest.raises(ValueError):
        quality.check_layer(df, "platinum")


def test_report_is_one_scan(spark, tables):
    plan = q.report_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_checks_on_catalog_tables(spark, tables, workdir):
    import uuid

    from lakekit.sources import catalog

    db = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, f"{workdir}/db")
    spark.catalog.createTable(f"{db}.profiles", path=f"{tables}/account_profiles.parquet", source="parquet")
    report = q.catalog_table_report(spark, f"{db}.profiles", ["customer_id"])
    assert report.count() == 6 and report.select("duplicates").first()[0] == 0
    rules = q.catalog_table_rules(spark, f"{db}.profiles", q.PROFILE_RULES).collect()
    assert {r.rule_name for r in rules} == {"no_null_email", "no_duplicates"}
    assert q.catalog_layer_check(spark, "Bronze", f"{db}.profiles").first().layer == "bronze"


def test_quarantine_summary_kinds(spark):
    # Made-up quarantined lines: cut off, not an object, and a type misfit.
    bad = spark.createDataFrame(
        [('{"id": 1, "na', "/a.json", 0), ("[1, 2]", "/a.json", 0), ('{"id": "7x"}', "/b.json", 0), ('{"id": "8x"}', "/c.json", 1)],
        "raw_line string, file_path string, batch_id long",
    )
    got = {(r.batch_id, r.failure_kind): (r.bad_lines, r.files) for r in quality.quarantine_summary(bad).collect()}
    assert got == {(0, "not_json_object"): (2, 1), (0, "type_misfit"): (1, 1), (1, "type_misfit"): (1, 1)}
