"""Publishing A/B tests from timelines, and reading the published list back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.text import clock_label, parse_string_array
from castlake.operators.catalog import DEFAULT_GROUP_NAME


def publish_ab_tests(episodes: DataFrame, clips: DataFrame, packed: DataFrame, variants: DataFrame) -> DataFrame:
    """One published test per A/B clip with variants, in an existing episode.

    ``variants`` is the output of ``restore_ab_variants``.
    """
    names = variants.groupBy("clip_id").agg(
        F.array_sort(F.collect_list(F.struct("variant_position", "asset_name"))).alias("_v")
    )
    tests = names.join(clips.select(F.col("id").alias("clip_id"), "episode_id", "ab_test_group_id", "ab_test_group_name"),
                       "clip_id")
    tests = tests.join(episodes.select(F.col("id").alias("episode_id"), F.col("title").alias("episode_title")), "episode_id")
    tests = tests.join(packed.select(F.col("id").alias("clip_id"), "start"), "clip_id", "left")
    ts = F.coalesce(F.col("start"), F.lit(0.0))
    return tests.select(
        "clip_id", "episode_id", "episode_title",
        F.coalesce(F.col("ab_test_group_id"), F.col("clip_id")).alias("ab_test_group_id"),
        ts.alias("clip_timestamp"),
        F.concat(F.coalesce(F.col("ab_test_group_name"), F.lit(DEFAULT_GROUP_NAME)), F.lit(" @ "), clock_label(ts))
        .alias("ab_test_group_name"),
        F.to_json(F.transform("_v", lambda x: x["asset_name"])).alias("variant_names"),
    )


def api_projection_published_tests(published: DataFrame) -> DataFrame:
    """Published tests in the application's field names, variant names as a list (unreadable: empty)."""
    names = F.coalesce(parse_string_array(F.col("variant_names")), F.array().cast("array<string>"))
    return published.select(
        F.col("clip_id").alias("id"), F.col("episode_id").alias("episodeId"),
        F.col("ab_test_group_id").alias("abTestGroupId"), F.col("ab_test_group_name").alias("abTestGroupName"),
        F.col("episode_title").alias("episodeTitle"),
        F.coalesce("clip_timestamp", F.lit(0.0)).alias("clipTimestamp"),
        F.col("published_at").cast("timestamp_ntz").alias("publishedAt"), names.alias("variantNames"),
    )


def list_published_ab_tests(published: DataFrame) -> DataFrame:
    """Published tests with variant names parsed; unreadable lists become empty, never null."""
    return published.select(
        "clip_id", "episode_id", "ab_test_group_name", "clip_timestamp",
        F.coalesce(parse_string_array(F.col("variant_names")), F.array().cast("array<string>")).alias("variant_names"),
    )
