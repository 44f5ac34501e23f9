"""Dashboard jobs: chart-ready slices and pivots of the gold rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import dashboard
from castlake.plans import pipeline


def overlap_top20(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.overlap_top20(pipeline.gold_episode_overlap(spark, root))


def new_vs_returning_last90(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.last_days(pipeline.gold_new_vs_returning(spark, root))


def daily_performance_last90(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.last_days(pipeline.gold_daily_performance(spark, root))


def ad_funnel_last90(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.last_days(pipeline.gold_ad_delivery_funnel(spark, root))


def audience_source_pivot_last90(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.audience_source_pivot(pipeline.gold_audience_source(spark, root))


def device_platform_pivot(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.device_platform_pivot(pipeline.gold_device_breakdown(spark, root))


def relative_performance_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.relative_performance_matrix(pipeline.gold_relative_performance(spark, root), "listens")


def geo_top15(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.geo_top15(pipeline.gold_geo_breakdown(spark, root))


def top_videos_top25(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_videos_top25(pipeline.gold_top_videos(spark, root))
