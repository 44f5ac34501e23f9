"""Report jobs against independent DuckDB SQL, on the small and the odd tables."""

import os

import pytest

from castlake.plans import reports, reports_sql
from row_compare import assert_same_rows

CASES = [
    (reports.campaign_delivery, reports_sql.CAMPAIGN_DELIVERY_SQL),
    (reports.listener_cohort_retention, reports_sql.LISTENER_COHORT_RETENTION_SQL),
    (reports.show_monthly_report, reports_sql.SHOW_MONTHLY_REPORT_SQL),
    (reports.daily_figure_history, reports_sql.DAILY_FIGURE_HISTORY_SQL),
    (reports.ad_break_dropoff, reports_sql.AD_BREAK_DROPOFF_SQL),
    (reports.qualified_plays, reports_sql.QUALIFIED_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)
