"""Catalog integrity checks: domains, uniqueness, references, marker rules, required text.

Each check returns the violating rows (empty when the catalog is clean), so
it can run as a scheduled audit over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.text import is_blank

# Allowed values of the catalog's enumerated columns.
ASSET_TYPES = ["video", "audio"]
CONTENT_TYPES = ["content", "ad"]
CLIP_TYPES = ["content", "ad"]
MARKER_TYPES = ["AUTO", "STATIC", "AB_TEST"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_domains(assets: DataFrame, clips: DataFrame, markers: DataFrame) -> DataFrame:
    """Rows whose enumerated column is outside its allowed set (null included)."""
    def bad(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
        return df.filter(~F.coalesce(F.col(column).isin(allowed), F.lit(False))).select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
            F.lit(column).alias("column_name"), F.col(column).alias("value"),
        )

    return _union([
        bad(assets, "assets", "type", ASSET_TYPES),
        bad(assets, "assets", "content_type", CONTENT_TYPES),
        bad(clips, "episode_clips", "clip_type", CLIP_TYPES),
        bad(markers, "ad_markers", "type", MARKER_TYPES),
    ])


def check_unique(marker_ads: DataFrame, ad_set_ads: DataFrame, group_sets: DataFrame) -> DataFrame:
    """Membership pairs stored more than once."""
    def dups(df: DataFrame, table: str, parent: str, child: str) -> DataFrame:
        return (
            df.groupBy(F.col(parent).alias("parent_id"), F.col(child).alias("child_id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "parent_id", "child_id", "copies")
        )

    return _union([
        dups(marker_ads, "marker_ads", "marker_id", "ad_id"),
        dups(ad_set_ads, "ad_set_ads", "ad_set_id", "asset_id"),
        dups(group_sets, "ab_test_group_sets", "ab_test_group_id", "ad_set_id"),
    ])


def dangling(child: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` matches no ``parent.id``."""
    keys = parent.select(F.col("id").alias("_ref"))
    refs = child.filter(F.col(column).isNotNull())
    return refs.join(keys, refs[column] == keys["_ref"], "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("id").alias("row_id"), F.col(column).alias("missing_value"),
    )


def check_references(episodes, assets, clips, markers, marker_ads, ad_sets, ad_set_ads, group_sets) -> DataFrame:
    """Every reference whose target row does not exist."""
    return _union([
        dangling(clips, "episode_clips", "episode_id", episodes),
        dangling(clips, "episode_clips", "asset_id", assets),
        dangling(markers, "ad_markers", "episode_id", episodes),
        dangling(marker_ads, "marker_ads", "marker_id", markers),
        dangling(marker_ads, "marker_ads", "ad_id", assets),
        dangling(ad_set_ads, "ad_set_ads", "ad_set_id", ad_sets),
        dangling(ad_set_ads, "ad_set_ads", "asset_id", assets),
        dangling(group_sets, "ab_test_group_sets", "ad_set_id", ad_sets),
    ])


def check_marker_rules(markers: DataFrame, marker_ads: DataFrame) -> DataFrame:
    """Markers with a negative time, an unknown type, or the wrong number of ads."""
    counts = marker_ads.groupBy("marker_id").agg(F.count(F.lit(1)).alias("ad_count"))
    m = markers.join(counts, markers["id"] == counts["marker_id"], "left").select(
        F.col("id").alias("marker_id"), "episode_id", "timestamp", "type",
        F.coalesce("ad_count", F.lit(0).cast("bigint")).alias("ad_count"),
    )
    rules = F.array(
        F.when(F.col("timestamp") < 0, F.lit("negative_time")),
        F.when(~F.coalesce(F.col("type").isin(MARKER_TYPES), F.lit(False)), F.lit("bad_type")),
        F.when((F.col("type") == "STATIC") & (F.col("ad_count") != 1), F.lit("static_needs_one")),
        F.when((F.col("type") == "AB_TEST") & (F.col("ad_count") < 2), F.lit("ab_test_needs_two")),
    )
    broken = m.select("marker_id", "episode_id", "ad_count", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return broken.select("marker_id", "rule", "episode_id", "ad_count")


def check_nonempty_names(assets: DataFrame, episodes: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Required text that is missing or blank."""
    def blank(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.filter(is_blank(F.col(column))).select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(column).alias("column_name")
        )

    return _union([
        blank(assets, "assets", "name"),
        blank(assets, "assets", "file_path"),
        blank(episodes, "episodes", "title"),
        blank(ad_sets, "ad_sets", "name"),
    ])
