"""Declared schemas of every input table.

Sources are always read with these schemas: a streaming file source needs one,
and declaring them keeps types stable when a landing file drifts.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYBACK_EVENTS = _schema(
    ("timestamp", _TS), ("show_id", _S), ("video_id", _S), ("user_id_hash", _S),
    ("provider", _S), ("views", _I), ("watch_time_ms", _L), ("likes", _I),
    ("comments", _I), ("shares", _I), ("country", _S), ("device_type", _S),
    ("source", _S), ("_ingested_at", _TS), ("_source_file", _S),
)

AD_EVENTS = _schema(
    ("timestamp", _TS), ("campaign_id", _S), ("ad_id", _S), ("show_id", _S),
    ("video_id", _S), ("event_type", _S), ("country", _S),
    ("_ingested_at", _TS), ("_source_file", _S),
)

AD_OPPORTUNITIES = _schema(
    ("timestamp", _TS), ("show_id", _S), ("video_id", _S), ("country", _S),
    ("opportunities", _I), ("filled", _I), ("unfilled", _I),
    ("_ingested_at", _TS), ("_source_file", _S),
)

ASSETS = _schema(
    ("id", _S), ("name", _S), ("file_path", _S), ("type", _S), ("content_type", _S),
    ("duration", _D), ("folder", _S), ("created_at", _TS),
)

EPISODES = _schema(
    ("id", _S), ("title", _S), ("video_path", _S), ("duration", _D),
    ("thumbnail_path", _S), ("published_at", _TS), ("created_at", _TS), ("updated_at", _TS),
)

EPISODE_CLIPS = _schema(
    ("id", _S), ("episode_id", _S), ("asset_id", _S), ("clip_type", _S),
    ("order_index", _I), ("created_at", _TS), ("start_offset", _D), ("end_offset", _D),
    ("ab_test_group_id", _S), ("ab_test_variant_ids", _S), ("ab_test_group_name", _S),
)

AD_MARKERS = _schema(
    ("id", _S), ("episode_id", _S), ("timestamp", _D), ("type", _S),
    ("winner_id", _S), ("created_at", _TS), ("updated_at", _TS),
)

MARKER_ADS = _schema(("id", _S), ("marker_id", _S), ("ad_id", _S), ("position", _I))

AD_SETS = _schema(("id", _S), ("name", _S), ("created_at", _TS), ("updated_at", _TS))

AD_SET_ADS = _schema(("id", _S), ("ad_set_id", _S), ("asset_id", _S), ("position", _I))

AB_TEST_GROUP_SETS = _schema(
    ("id", _S), ("ab_test_group_id", _S), ("ad_set_id", _S), ("position", _I),
)

AUDIO_SAMPLES = _schema(("asset_id", _S), ("sample_idx", _L), ("amplitude", _D))

TABLES = {
    "playback_events": PLAYBACK_EVENTS,
    "ad_events": AD_EVENTS,
    "ad_opportunities": AD_OPPORTUNITIES,
    "assets": ASSETS,
    "episodes": EPISODES,
    "episode_clips": EPISODE_CLIPS,
    "ad_markers": AD_MARKERS,
    "marker_ads": MARKER_ADS,
    "ad_sets": AD_SETS,
    "ad_set_ads": AD_SET_ADS,
    "ab_test_group_sets": AB_TEST_GROUP_SETS,
    "audio_samples": AUDIO_SAMPLES,
}

EVENT_FEEDS = ("playback_events", "ad_events", "ad_opportunities")
