"""Reports for producers and advertisers over the feeds under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import qualified, reports, timeline
from castlake.plans import pipeline
from castlake.sources.tables import Tables


def campaign_delivery(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_delivery(pipeline.silver_ad_events(spark, root))


def listener_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.listener_cohort_retention(pipeline.silver_playback(spark, root))


def show_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.show_monthly_report(
        pipeline.silver_playback(spark, root), pipeline.silver_ad_events(spark, root), pipeline.silver_opportunities(spark, root))


def daily_figure_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_figure_history(Tables(spark, root).playback_events)


def ad_break_dropoff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.ad_break_dropoff(pipeline.silver_playback(spark, root), timeline.packed_clips(t.episode_clips, t.assets))


def qualified_plays(spark: SparkSession, root: str) -> DataFrame:
    return qualified.qualified_plays(pipeline.silver_playback(spark, root))
