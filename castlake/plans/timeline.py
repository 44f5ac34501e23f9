"""Timeline, marker, audio and publishing jobs over the tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators import audio, catalog, markers, publishing, timeline, timeline_edits
from castlake.sources.publish import publish_tables
from castlake.sources.tables import Tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def smallest_ad_id(assets: DataFrame) -> str | None:
    """Id of the ad asset with the smallest id (a single value)."""
    return catalog.ads_of(assets).agg(F.min("id")).first()[0]


def pack_clips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.pack_clips(t.episode_clips, t.assets)


def episode_duration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.episode_duration(t.episodes, timeline.packed_clips(t.episode_clips, t.assets))


def next_clip(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.next_clip(timeline.packed_clips(t.episode_clips, t.assets))


def content_asset_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timeline.content_asset_summary(timeline.packed_clips(t.episode_clips, t.assets))


def episode_ad_markers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    packed = timeline.packed_clips(t.episode_clips, t.assets)
    variants = catalog.restore_ab_variants(t.episode_clips, t.assets)
    return timeline.episode_ad_markers(packed, t.episode_clips, variants)


def _zones_and_queue(t: Tables):
    packed = timeline.packed_clips(t.episode_clips, t.assets)
    content = timeline.content_timeline(t.episode_clips, t.assets)
    queue = audio.ad_queue(packed, smallest_ad_id(t.assets))
    return content, queue, audio.ad_zones(content, queue)


def ad_zones(spark: SparkSession, root: str) -> DataFrame:
    _content, _queue, zones = _zones_and_queue(Tables(spark, root))
    return zones


def audio_energy(spark: SparkSession, root: str) -> DataFrame:
    """Loudness windows of every content clip on the full (packed) timeline."""
    t = Tables(spark, root)
    return audio.audio_energy(timeline.packed_clips(t.episode_clips, t.assets), t.audio_samples)


def _quiet_spots(t: Tables) -> tuple[DataFrame, DataFrame]:
    content, queue, zones = _zones_and_queue(t)
    energy = audio.audio_energy(content, t.audio_samples)
    return content, audio.quiet_spots(content, energy, zones, queue)


def quiet_spots(spark: SparkSession, root: str) -> DataFrame:
    _content, spots = _quiet_spots(Tables(spark, root))
    return spots


def auto_insert_ads(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every episode's ad breaks at its quiet spots and write the clips table."""
    t = Tables(spark, root)
    content, spots = _quiet_spots(t)
    table = audio.auto_insert_ads(t.episode_clips, content, spots, _now())
    paths = publish_tables(spark, "auto_insert_ads", {"episode_clips": table})
    return spark.read.parquet(paths["episode_clips"]).select(*timeline_edits.EDIT_COLUMNS)


def merge_adjacent_siblings(spark: SparkSession, root: str) -> DataFrame:
    table = timeline_edits.merge_adjacent_siblings(Tables(spark, root).episode_clips)
    paths = publish_tables(spark, "merge_adjacent_siblings", {"episode_clips": table})
    return spark.read.parquet(paths["episode_clips"]).select("id", "episode_id", "position", "start_offset", "end_offset")


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    return timeline_edits.merge_records(Tables(spark, root).episode_clips)


def auto_place_markers(spark: SparkSession, root: str) -> DataFrame:
    """Propose AUTO markers and append them to the markers table."""
    t = Tables(spark, root)
    proposed = markers.auto_place_markers(t.episodes, t.ad_markers)
    now = _now()
    new_rows = proposed.select(
        timeline_edits.content_id(F.col("episode_id"), F.col("timestamp"), F.lit("AUTO")).alias("id"),
        "episode_id", "timestamp", "type", F.lit(None).cast("string").alias("winner_id"),
        F.lit(now).alias("created_at"), F.lit(now).alias("updated_at"),
    )
    publish_tables(spark, "auto_place_markers", {"ad_markers": t.ad_markers.unionByName(new_rows)})
    return proposed


def _published_ab_tests(spark: SparkSession, root: str) -> DataFrame:
    """Publish every A/B clip as a test, append them and stamp the episodes' published_at."""
    t = Tables(spark, root)
    packed = timeline.packed_clips(t.episode_clips, t.assets)
    variants = catalog.restore_ab_variants(t.episode_clips, t.assets)
    tests = publishing.publish_ab_tests(t.episodes, t.episode_clips, packed, variants)
    now = _now()
    published = tests.withColumn("published_at", F.lit(now))
    touched = tests.select(F.col("episode_id").alias("_e")).distinct()
    eps = t.episodes.join(touched, t.episodes["id"] == touched["_e"], "left").withColumn(
        "published_at", F.when(F.col("_e").isNotNull(), F.lit(now)).otherwise(F.col("published_at"))
    ).drop("_e")
    paths = publish_tables(spark, "publish_ab_tests", {"published_ab_tests": published, "episodes": eps})
    return spark.read.parquet(paths["published_ab_tests"])


def publish_ab_tests(spark: SparkSession, root: str) -> DataFrame:
    """The tests published from every A/B clip."""
    return _published_ab_tests(spark, root).drop("published_at")


def api_projection_published_tests(spark: SparkSession, root: str) -> DataFrame:
    return publishing.api_projection_published_tests(_published_ab_tests(spark, root))


def list_published_ab_tests(spark: SparkSession, root: str) -> DataFrame:
    return publishing.list_published_ab_tests(publish_ab_tests(spark, root))
