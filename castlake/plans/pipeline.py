"""Pipeline jobs: each reads the raw feeds under ``root`` and builds one table.

Every job takes ``(spark, root)`` and returns the table as a DataFrame.  Jobs
whose purpose is to publish a table write it under the shared folder and
return the written table, so later reads start from storage, not lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import gold, silver
from castlake.operators.expectations import REPORT_SCHEMA, observe_rules, observed_report, rule_report
from castlake.sources.reuse import built_once
from castlake.sources.sinks import write_table
from castlake.sources.tables import read_table, table_path
from castlake.sources.workspace import ensure_checkpoint_dir, run_dir

RELATIVE_AS_OF = dt.date(2026, 8, 3)


def silver_playback(spark: SparkSession, root: str) -> DataFrame:
    """Silver playback of the feed under ``root``, stored at first use and then read by every rollup."""
    return _stored_silver(spark, root, "playback_events", silver.silver_playback)


def silver_ad_events(spark: SparkSession, root: str) -> DataFrame:
    return _stored_silver(spark, root, "ad_events", silver.silver_ad_events)


def silver_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _stored_silver(spark, root, "ad_opportunities", silver.silver_ad_opportunities)


def _stored_silver(spark: SparkSession, root: str, feed: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return built_once(spark, table_path(root, feed), feed, lambda: build(read_table(spark, root, feed)))


def _materialized_user_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, episode) pairs, checkpointed to the shared folder.

    The overlap reads them on both sides of a self-join (and once more for
    per-episode totals); storing them once keeps the dedup from running per side.
    """
    ensure_checkpoint_dir(spark)
    return silver.user_episodes(silver_playback(spark, root)).checkpoint(eager=True)


def publish_silver(candidates: DataFrame, rules, columns, name: str, key: list[str], path: str) -> DataFrame:
    """Validate and write one silver table, with its rule counts next to it.

    The counts are observed while the table is written (no second pass) and
    stored as ``<path>_expectations``: the pipeline metrics of this build.
    """
    spark = candidates.sparkSession
    observed, obs = observe_rules(candidates, rules, name)
    # Stored before the partitioned write, which runs its input twice and would count every row twice.
    ensure_checkpoint_dir(spark)
    kept = silver.apply_rules(observed, rules).select(*columns).checkpoint()
    write_table(kept, path, partition_by="event_date", cluster_by=key)
    report = spark.createDataFrame(observed_report(obs.get, rules, name), REPORT_SCHEMA)
    report.coalesce(1).write.mode("overwrite").parquet(f"{path}_expectations")
    return spark.read.parquet(path).select(*columns)


def _publish(candidates: DataFrame, rules, columns, name: str, key: list[str]) -> DataFrame:
    spark = candidates.sparkSession
    return publish_silver(candidates, rules, columns, name, key, f"{run_dir(spark, 'silver')}/{name}")


def build_silver_playback(spark: SparkSession, root: str) -> DataFrame:
    """Write silver playback (clean, dedup latest-wins, validate) and return it."""
    candidates = silver.playback_candidates(read_table(spark, root, "playback_events"))
    return _publish(candidates, silver.PLAYBACK_RULES, silver.SILVER_PLAYBACK_COLUMNS,
                    "playback_events", silver.PLAYBACK_KEY)


def build_silver_ad_events(spark: SparkSession, root: str) -> DataFrame:
    """Write silver ad events and return it."""
    candidates = silver.ad_event_candidates(read_table(spark, root, "ad_events"))
    return _publish(candidates, silver.AD_EVENT_RULES, silver.SILVER_AD_EVENT_COLUMNS,
                    "ad_events", silver.AD_EVENT_KEY)


def build_silver_ad_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Write silver ad opportunities and return it."""
    candidates = silver.ad_opportunity_candidates(read_table(spark, root, "ad_opportunities"))
    return _publish(candidates, silver.AD_OPPORTUNITY_RULES, silver.SILVER_AD_OPPORTUNITY_COLUMNS,
                    "ad_opportunities", silver.AD_OPPORTUNITY_KEY)


def _written(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a table under the shared folder and return the written rows."""
    path = f"{run_dir(df.sparkSession, layer)}/{name}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_user_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _written(silver.user_episodes(silver_playback(spark, root)), "silver", "user_episodes")


def build_user_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return _written(silver.user_first_seen(silver_playback(spark, root)), "silver", "user_first_seen")


def build_dim_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _written(silver.dim_episodes(silver_playback(spark, root)), "silver", "dim_episodes")


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail counts of every silver rule, on deduplicated rows before any drop."""
    return (
        rule_report(silver.playback_candidates(read_table(spark, root, "playback_events")),
                    silver.PLAYBACK_RULES, "playback_events")
        .unionByName(rule_report(silver.ad_event_candidates(read_table(spark, root, "ad_events")),
                                 silver.AD_EVENT_RULES, "ad_events"))
        .unionByName(rule_report(silver.ad_opportunity_candidates(read_table(spark, root, "ad_opportunities")),
                                 silver.AD_OPPORTUNITY_RULES, "ad_opportunities"))
    )


def gold_episode_overlap(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.episode_overlap(_materialized_user_episodes(spark, root)), "gold", "episode_overlap")


def gold_listener_retention_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.listener_retention_funnel(silver.user_episodes(silver_playback(spark, root))), "gold", "listener_retention_funnel")


def gold_new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.new_vs_returning(silver_playback(spark, root)), "gold", "new_vs_returning")


def gold_relative_performance(spark: SparkSession, root: str, as_of: dt.date = RELATIVE_AS_OF) -> DataFrame:
    s = silver_playback(spark, root)
    return _written(gold.relative_performance(s, silver.dim_episodes(s), as_of), "gold", "relative_performance")


def gold_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.daily_performance(silver_playback(spark, root)), "gold", "daily_performance")


def gold_audience_source(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.audience_source(silver_playback(spark, root)), "gold", "audience_source")


def gold_geo_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.geo_breakdown(silver_playback(spark, root)), "gold", "geo_breakdown")


def gold_device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.device_breakdown(silver_playback(spark, root)), "gold", "device_breakdown")


def gold_ad_delivery_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.ad_delivery_funnel(silver_opportunities(spark, root), silver_ad_events(spark, root)), "gold", "ad_delivery_funnel")


def gold_top_videos(spark: SparkSession, root: str) -> DataFrame:
    return _written(gold.top_videos(silver_playback(spark, root)), "gold", "top_videos")


def bench_daily_multi_metric(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_multi_metric(silver_playback(spark, root))


def bench_episode_overlap(spark: SparkSession, root: str) -> DataFrame:
    return gold.episode_pairs(_materialized_user_episodes(spark, root))


def bench_dedup_count(spark: SparkSession, root: str) -> DataFrame:
    return gold.dedup_count(read_table(spark, root, "playback_events"))


def episode_completion(spark: SparkSession, root: str) -> DataFrame:
    """Plays, average watch time and completion rate per episode (catalog durations)."""
    return gold.episode_completion(silver_playback(spark, root), read_table(spark, root, "episodes"))
