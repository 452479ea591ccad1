"""The batch jobs on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from lakekit.plans import change_jobs, governance_jobs, layout_jobs, lineage_jobs, quality_jobs, refinement
from tests.compare import assert_same_rows

CASES = [
    (refinement.silver_cleanse_job, refinement.CLEANSED_CUSTOMERS_SQL),
    (refinement.silver_latest_job, refinement.LATEST_CUSTOMERS_SQL),
    (refinement.order_rollup_job, refinement.ORDER_ROLLUP_SQL),
    (refinement.gold_customer_analytics_job, refinement.GOLD_CUSTOMER_ANALYTICS_SQL),
    (quality_jobs.score_job, quality_jobs.SCORE_SQL),
    (quality_jobs.table_report_job, quality_jobs.TABLE_REPORT_SQL),
    (quality_jobs.layer_check_job, quality_jobs.LAYER_CHECK_SQL),
    (governance_jobs.secure_profile_view_job, governance_jobs.SECURE_PROFILE_VIEW_SQL),
    (governance_jobs.effective_privileges_job, governance_jobs.EFFECTIVE_PRIVILEGES_SQL),
    (governance_jobs.share_entitlements_job, governance_jobs.SHARE_ENTITLEMENTS_SQL),
    (lineage_jobs.lineage_edges_job, lineage_jobs.LINEAGE_EDGES_SQL),
    (lineage_jobs.lineage_table_job, lineage_jobs.LINEAGE_TABLE_SQL),
    (change_jobs.version_changes_job, change_jobs.VERSION_CHANGES_SQL),
    (layout_jobs.table_health_job, layout_jobs.TABLE_HEALTH_SQL),
    (layout_jobs.partition_health_job, layout_jobs.PARTITION_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_tables(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)
