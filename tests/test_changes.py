import pytest
from pyspark.sql import functions as F

from lakekit.operators import changes
from lakekit.plans import change_jobs as cj
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (cj.change_history_job, cj.CHANGE_HISTORY_SQL),
    (cj.table_as_of_version_job, cj.TABLE_AS_OF_VERSION_SQL),
    (cj.version_changes_job, cj.VERSION_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_jobs_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def _copy(spark, tables, workdir):
    ct = changes.ChangeTable.create(spark, f"{workdir}/ct", spark.read.parquet(f"{tables}/customer_versions.parquet"))
    return ct


def test_restore_matches_sql_and_rebuilds_state(spark, tables, workdir):
    ct = _copy(spark, tables, workdir)
    before = ct.latest_version()
    rows = cj.restore_version_job(spark, ct.root)
    assert_same_rows(rows, tables, cj.RESTORE_VERSION_SQL)
    assert ct.latest_version() == before + 1
    history = changes.change_history(ct.read(), 1).first()
    assert history._version == before + 1
    now_state = spark_rows(changes.state_as_of(ct.read(), before + 1))
    old_state = spark_rows(changes.state_as_of(ct.read(), 20))
    assert now_state == old_state
    # Replaying the same commit changes nothing.
    ct.commit(rows)
    assert ct.read().count() == ct.read().distinct().count()


def test_purge_matches_sql_keeps_state_and_blocks_old_restores(spark, tables, workdir):
    ct = _copy(spark, tables, workdir)
    current = spark_rows(changes.state_as_of(ct.read(), 10**9))
    kept = cj.retention_purge_job(spark, ct.root)
    assert_same_rows(kept, tables, cj.RETENTION_PURGE_SQL)
    assert spark_rows(changes.state_as_of(ct.read(), 10**9)) == current
    oldest = ct.oldest_complete_version
    assert oldest is not None and oldest > 0
    with pytest.raises(ValueError):
        ct.restore(oldest - 1)


def test_small_change_table_edge_cases(spark):
    rows = [
        (1, "a", 0, "INSERT", False),
        (1, None, 1, "DELETE", True),
        (2, "b", 0, "INSERT", False),
        (2, None, 2, "UPDATE", False),
        (3, "c", 2, "INSERT", False),
    ]
    ct = spark.createDataFrame(rows, "customer_id long, name string, _version long, _operation string, _deleted boolean")
    ct = ct.withColumn("_commit_ts", F.timestamp_seconds(F.col("_version") * 3600))
    assert sorted(r.customer_id for r in changes.state_as_of(ct, 1).collect()) == [2]
    diff = {r.customer_id: (r.change_type, r.name) for r in changes.version_changes(ct, 0, 2).collect()}
    assert diff == {1: ("delete", "a"), 2: ("update", None), 3: ("insert", "c")}
    assert changes.version_changes(ct, 2, 2).count() == 0
