"""A/B-test analytics jobs over the tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import abtest, catalog, silver
from castlake.sources.publish import publish_tables
from castlake.sources.tables import Tables, table_path

DAILY_AS_OF = dt.date(2026, 7, 31)


def _report(t: Tables) -> DataFrame:
    variants = catalog.restore_ab_variants(t.episode_clips, t.assets)
    return abtest.ab_variant_report(variants, silver.silver_ad_events(t.ad_events))


def ab_variant_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(Tables(spark, root))


def ab_winner(spark: SparkSession, root: str) -> DataFrame:
    return abtest.ab_winner(_report(Tables(spark, root)))


def ab_summary(spark: SparkSession, root: str) -> DataFrame:
    return abtest.ab_summary(_report(Tables(spark, root)))


def ab_significance(spark: SparkSession, root: str) -> DataFrame:
    return abtest.ab_significance(_report(Tables(spark, root)))


def ab_daily_impressions(spark: SparkSession, root: str, as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    variants = catalog.restore_ab_variants(t.episode_clips, t.assets)
    return abtest.ab_daily_impressions(variants, silver.silver_ad_events(t.ad_events), as_of)


def rank_marker_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return abtest.rank_marker_ads(t.ad_markers, t.marker_ads, silver.silver_ad_events(t.ad_events))


def ab_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    conversions = spark.read.parquet(table_path(root, "conversions"))
    return abtest.ab_conversion_report(_report(Tables(spark, root)), conversions)


def marker_winner_update(spark: SparkSession, root: str) -> DataFrame:
    """Write every A/B marker's best-played ad into the markers table; returns all markers and what changed."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    updated = abtest.marker_winners(Tables(spark, root).ad_markers, rank_marker_ads(spark, root), now)
    changes = spark.read.parquet(publish_tables(spark, "marker_winners", {"changes": updated})["changes"])
    publish_tables(spark, "marker_winners", {"ad_markers": changes.drop("changed")})
    return changes.select("id", "episode_id", "type", "winner_id", "changed")
