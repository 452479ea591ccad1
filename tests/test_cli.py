from lakekit.__main__ import main


def test_cli_writes_a_job_result(spark, small_tables, workdir):
    out = f"{workdir}/cli_out"
    main(["plans.quality_jobs:null_percentage_job", "--tables", small_tables, "--out", out, "--param", 'column="amount"'])
    row = spark.read.parquet(out).first()
    assert 0.0 <= row.null_percentage <= 100.0
