"""Timeline, marker, audio and A/B jobs against independent DuckDB SQL."""

import os

import pytest

from castlake.plans import abtest, timeline, timeline_sql
from row_compare import assert_same_rows

CASES = [
    (timeline.pack_clips, timeline_sql.PACK_CLIPS_SQL),
    (timeline.episode_duration, timeline_sql.EPISODE_DURATION_SQL),
    (timeline.next_clip, timeline_sql.NEXT_CLIP_SQL),
    (timeline.content_asset_summary, timeline_sql.CONTENT_ASSET_SUMMARY_SQL),
    (timeline.episode_ad_markers, timeline_sql.EPISODE_AD_MARKERS_SQL),
    (timeline.auto_place_markers, timeline_sql.AUTO_PLACE_MARKERS_SQL),
    (timeline.ad_zones, timeline_sql.AD_ZONES_SQL),
    (timeline.audio_energy, timeline_sql.AUDIO_ENERGY_SQL),
    (timeline.publish_ab_tests, timeline_sql.PUBLISH_AB_TESTS_SQL),
    (timeline.merge_adjacent_siblings, timeline_sql.MERGE_ADJACENT_SIBLINGS_SQL),
    (timeline.merge_records, timeline_sql.MERGE_RECORDS_SQL),
    (timeline.quiet_spots, timeline_sql.QUIET_SPOTS_SQL),
    (abtest.ab_variant_report, timeline_sql.AB_VARIANT_REPORT_SQL),
    (abtest.ab_winner, timeline_sql.AB_WINNER_SQL),
    (abtest.ab_summary, timeline_sql.AB_SUMMARY_SQL),
    (abtest.ab_significance, timeline_sql.AB_SIGNIFICANCE_SQL),
    (abtest.ab_daily_impressions, timeline_sql.AB_DAILY_IMPRESSIONS_SQL),
    (abtest.rank_marker_ads, timeline_sql.RANK_MARKER_ADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)
