from pyspark.sql import functions as F

from lakekit.operators import refine
from lakekit.plans import refinement
from tests.compare import assert_same_rows


def test_silver_cleanse_matches_sql(spark, tables):
    df = refinement.silver_cleanse_job(spark, tables)
    assert df.columns == refine.SILVER_COLUMNS
    assert_same_rows(df, tables, refinement.CLEANSED_CUSTOMERS_SQL)


def test_silver_latest_matches_sql(spark, tables):
    df = refinement.silver_latest_job(spark, tables)
    assert_same_rows(df, tables, refinement.LATEST_CUSTOMERS_SQL)
    assert df.groupBy("customer_id").count().where("count > 1").count() == 0


def test_order_rollup_matches_sql(spark, tables):
    assert_same_rows(refinement.order_rollup_job(spark, tables), tables, refinement.ORDER_ROLLUP_SQL)


def test_gold_matches_sql(spark, tables):
    df = refinement.gold_customer_analytics_job(spark, tables)
    assert df.columns == refine.GOLD_COLUMNS
    assert_same_rows(df, tables, refinement.GOLD_CUSTOMER_ANALYTICS_SQL)


def test_cleanse_edge_cases(spark):
    # Payloads made up for the test, covering the id, e-mail, date and status rules.
    rows = [
        (1, '{"customer_id": " 12 ", "email": "A@B.C", "first_name": " ann\\t", "status": "active", "date_of_birth": "1990-01-05"}'),
        (2, '{"customer_id": "C12", "email": "a@b.c"}'),
        (3, '{"customer_id": "12.0", "email": "a@b.c"}'),
        (4, '{"customer_id": 13, "email": "a@localhost", "status": "Active"}'),
        (5, '{"customer_id": 14, "email": " x y@z.com ", "date_of_birth": "1990-1-5", "phone": "n/a"}'),
        (6, '{"customer_id": 15, "email": "q@r.s", "date_of_birth": "1990-13-45"'),
        (7, None),
        (8, '{"customer_id": null, "email": "a@b.c"}'),
        (9, '[{"customer_id": 16, "email": "a@b.c"}]'),
    ]
    bronze = spark.createDataFrame(rows, "id long, raw_data string").select(
        "id",
        "raw_data",
        F.lit("crm").alias("source_system"),
        F.lit("2024-01-01 23:30:00").cast("timestamp").alias("ingestion_timestamp"),
    )
    out = {r.customer_id: r for r in refine.silver_cleanse(bronze).collect()}
    assert sorted(out) == [12, 14]
    assert out[12].first_name == "ANN\t" and out[12].email == "a@b.c" and out[12].is_active
    assert str(out[12].date_of_birth) == "1990-01-05"
    assert out[14].email == "x y@z.com" and out[14].date_of_birth is None and out[14].phone == ""
    assert not out[14].is_active


def test_payload_parsed_once(spark, tables):
    plan = refinement.silver_cleanse_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
