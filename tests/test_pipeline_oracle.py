"""Pipeline and dashboard jobs against independent DuckDB SQL."""

import pytest

from castlake.plans import dashboard, dashboard_sql, pipeline, pipeline_sql
from row_compare import assert_same_rows

CASES = [
    (pipeline.build_silver_playback, pipeline_sql.SILVER_PLAYBACK_SQL),
    (pipeline.build_silver_ad_events, pipeline_sql.SILVER_AD_EVENTS_SQL),
    (pipeline.build_silver_ad_opportunities, pipeline_sql.SILVER_AD_OPPORTUNITIES_SQL),
    (pipeline.build_user_episodes, pipeline_sql.USER_EPISODES_SQL),
    (pipeline.build_user_first_seen, pipeline_sql.USER_FIRST_SEEN_SQL),
    (pipeline.build_dim_episodes, pipeline_sql.DIM_EPISODES_SQL),
    (pipeline.expectation_report, pipeline_sql.EXPECTATION_REPORT_SQL),
    (pipeline.gold_episode_overlap, pipeline_sql.EPISODE_OVERLAP_SQL),
    (pipeline.gold_listener_retention_funnel, pipeline_sql.RETENTION_FUNNEL_SQL),
    (pipeline.gold_new_vs_returning, pipeline_sql.NEW_VS_RETURNING_SQL),
    (pipeline.gold_relative_performance, pipeline_sql.RELATIVE_PERFORMANCE_SQL),
    (pipeline.gold_daily_performance, pipeline_sql.DAILY_PERFORMANCE_SQL),
    (pipeline.gold_audience_source, pipeline_sql.AUDIENCE_SOURCE_SQL),
    (pipeline.gold_geo_breakdown, pipeline_sql.GEO_BREAKDOWN_SQL),
    (pipeline.gold_device_breakdown, pipeline_sql.DEVICE_BREAKDOWN_SQL),
    (pipeline.gold_ad_delivery_funnel, pipeline_sql.AD_DELIVERY_FUNNEL_SQL),
    (pipeline.gold_top_videos, pipeline_sql.TOP_VIDEOS_SQL),
    (pipeline.bench_daily_multi_metric, pipeline_sql.DAILY_MULTI_METRIC_SQL),
    (pipeline.bench_episode_overlap, pipeline_sql.EPISODE_PAIRS_SQL),
    (pipeline.bench_dedup_count, pipeline_sql.DEDUP_COUNT_SQL),
    (pipeline.episode_completion, pipeline_sql.EPISODE_COMPLETION_SQL),
    (dashboard.overlap_top20, dashboard_sql.OVERLAP_TOP20_SQL),
    (dashboard.new_vs_returning_last90, dashboard_sql.NEW_VS_RETURNING_LAST90_SQL),
    (dashboard.daily_performance_last90, dashboard_sql.DAILY_PERFORMANCE_LAST90_SQL),
    (dashboard.ad_funnel_last90, dashboard_sql.AD_FUNNEL_LAST90_SQL),
    (dashboard.audience_source_pivot_last90, dashboard_sql.AUDIENCE_SOURCE_PIVOT_SQL),
    (dashboard.device_platform_pivot, dashboard_sql.DEVICE_PLATFORM_PIVOT_SQL),
    (dashboard.relative_performance_matrix, dashboard_sql.RELATIVE_PERFORMANCE_MATRIX_SQL),
    (dashboard.geo_top15, dashboard_sql.GEO_TOP15_SQL),
    (dashboard.top_videos_top25, dashboard_sql.TOP_VIDEOS_TOP25_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)
