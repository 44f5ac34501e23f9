"""A/B-test analytics from ad events.

A test is an A/B ad clip; its variants are the existing assets of its stored
variant list.  Ad events are first reduced to counts per (video, ad, event
date), a table that grows with the catalog rather than with traffic, and only
those counts are joined to the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959964  # two-sided 5% critical value of the standard normal


def _rate(part: Column, whole: Column, digits: int | None) -> Column:
    r = F.lit(100.0) * part / F.nullif(whole, F.lit(0))
    return F.round(r, digits) if digits is not None else r


def event_counts(silver_ad_events: DataFrame) -> DataFrame:
    """Impressions, completions and clicks per (video_id, ad_id)."""
    return silver_ad_events.groupBy("video_id", "ad_id").agg(
        F.count(F.when(F.col("event_type") == "impression", 1)).alias("impressions"),
        F.count(F.when(F.col("event_type") == "complete", 1)).alias("completions"),
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
    )


def test_variants(variants: DataFrame) -> DataFrame:
    """Distinct (test_id, episode_id, variant) from ``restore_ab_variants`` rows."""
    return variants.select(F.col("clip_id").alias("test_id"), "episode_id", F.col("asset_id").alias("variant")).distinct()


def ab_variant_report(variants: DataFrame, silver_ad_events: DataFrame) -> DataFrame:
    tv = test_variants(variants)
    counts = event_counts(silver_ad_events)
    j = tv.join(counts, (tv["episode_id"] == counts["video_id"]) & (tv["variant"] == counts["ad_id"]), "left")
    zero = F.lit(0).cast("bigint")
    imp = F.coalesce(F.col("impressions"), zero)
    comp = F.coalesce(F.col("completions"), zero)
    clk = F.coalesce(F.col("clicks"), zero)
    return j.select(
        "test_id", "episode_id", "variant", imp.alias("impressions"), comp.alias("completions"), clk.alias("clicks"),
        _rate(clk, imp, 2).alias("ctr"), _rate(comp, imp, 2).alias("completion_rate"),
    )


def _winner_order() -> list[Column]:
    return [F.col("ctr").desc_nulls_last(), F.col("impressions").desc(), F.col("variant").asc()]


def ab_winner(report: DataFrame) -> DataFrame:
    totals = report.groupBy("test_id").agg(F.sum("impressions").alias("total_impressions"))
    ranked = report.filter(F.col("ctr").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("test_id").orderBy(*_winner_order()))
    ).filter(F.col("_r") == 1)
    return ranked.join(totals, "test_id").select(
        "test_id", F.col("variant").alias("winner"), F.col("ctr").alias("winner_ctr"), "total_impressions"
    )


def ab_summary(report: DataFrame) -> DataFrame:
    return report.agg(
        F.countDistinct("test_id").alias("tests"),
        F.coalesce(F.sum("impressions"), F.lit(0).cast("bigint")).alias("total_impressions"),
        F.coalesce(F.avg("ctr"), F.lit(0.0)).alias("avg_ctr"),
    )


def ab_daily_impressions(variants: DataFrame, silver_ad_events: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Impressions per test and day over the ``days`` days ending ``as_of``, zero days included."""
    first = as_of - dt.timedelta(days=days - 1)
    daily = silver_ad_events.filter(
        (F.col("event_type") == "impression") & F.col("event_date").between(F.lit(first), F.lit(as_of))
    ).groupBy("video_id", "ad_id", F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("_imp"))
    tv = test_variants(variants)
    per = tv.join(daily, (tv["episode_id"] == daily["video_id"]) & (tv["variant"] == daily["ad_id"])).groupBy(
        "test_id", "day").agg(F.sum("_imp").alias("_imp"))
    grid = tv.select("test_id").distinct().select(
        "test_id", F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day")
    )
    out = grid.join(per, ["test_id", "day"], "left").withColumn(
        "impressions", F.coalesce(F.col("_imp"), F.lit(0).cast("bigint"))
    )
    peak = F.max("impressions").over(Window.partitionBy("test_id"))
    return out.select(
        "test_id", "day", "impressions",
        F.coalesce(F.lit(100.0) * F.col("impressions") / F.nullif(peak, F.lit(0)), F.lit(0.0)).alias("bar_percent"),
    )


def ab_significance(report: DataFrame) -> DataFrame:
    """Two-proportion z-test of the winner against the runner-up on clicks per impression."""
    live = report.filter(F.col("impressions") > 0).withColumn(
        "_r", F.row_number().over(Window.partitionBy("test_id").orderBy(*_winner_order()))
    ).filter(F.col("_r") <= 2)
    top = live.groupBy("test_id").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("variant", "clicks", "impressions"))).alias("w"),
        F.max(F.when(F.col("_r") == 2, F.struct("variant", "clicks", "impressions"))).alias("u"),
    ).filter(F.col("u").isNotNull())
    c1, n1 = F.col("w.clicks").cast("double"), F.col("w.impressions").cast("double")
    c2, n2 = F.col("u.clicks").cast("double"), F.col("u.impressions").cast("double")
    p = (c1 + c2) / (n1 + n2)
    root = F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    z = F.when(root != 0, (c1 / n1 - c2 / n2) / root)
    return top.select(
        "test_id", F.col("w.variant").alias("winner"), F.col("u.variant").alias("runner_up"), z.alias("z"),
        F.coalesce(F.abs(z) >= Z_95, F.lit(False)).alias("significant"),
    )


def ab_conversion_report(report: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions and revenue next to clicks per test and variant, with each test's winner by revenue.

    ``report`` is the output of ``ab_variant_report``.  Conversions reported
    again (same conversion_id) count once; an unreported value adds nothing.
    """
    once = conversions.select("conversion_id", "test_id", F.col("ad_id").alias("variant"), "value_cents").where(
        "test_id is not null and variant is not null").dropDuplicates(["conversion_id"])
    sums = once.groupBy("test_id", "variant").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value_cents").alias("_cents"))
    revenue = (F.coalesce(F.col("_cents"), F.lit(0)).cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")
    joined = report.join(sums, ["test_id", "variant"], "left").select(
        "test_id", "variant", "episode_id", "clicks",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("conversions"), revenue.alias("revenue"))
    best = Window.partitionBy("test_id").orderBy(F.desc("revenue"), F.desc("conversions"), "variant")
    return joined.select(
        "test_id", "variant", "episode_id", "clicks", "conversions",
        _rate(F.col("conversions"), F.col("clicks"), 2).alias("conversion_rate"), "revenue",
        ((F.row_number().over(best) == 1) & (F.col("revenue") > 0)).alias("is_winner"))


def marker_winners(markers: DataFrame, ranked: DataFrame, now: dt.datetime) -> DataFrame:
    """``markers`` with the top ad of ``rank_marker_ads`` as winner, and whether that ``changed`` the marker.

    Markers without a played ad keep their winner; only changed ones get a new ``updated_at``.
    """
    top = ranked.where("rank = 1 and plays > 0").select(F.col("marker_id").alias("id"), F.col("ad_id").alias("_top"))
    winner = F.coalesce(F.when(F.col("type") == "AB_TEST", F.col("_top")), F.col("winner_id"))
    return (
        markers.join(top, "id", "left").withColumn("changed", ~winner.eqNullSafe(F.col("winner_id")))
        .withColumn("winner_id", winner)
        .withColumn("updated_at", F.when(F.col("changed"), F.lit(now)).otherwise(F.col("updated_at"))).drop("_top")
    )


def rank_marker_ads(markers: DataFrame, marker_ads: DataFrame, silver_ad_events: DataFrame) -> DataFrame:
    """Ads of AB_TEST markers ranked by plays, with click-through and completion rates."""
    ab = markers.filter(F.col("type") == "AB_TEST").select(F.col("id").alias("marker_id"), "episode_id")
    ads = marker_ads.select("marker_id", "ad_id").distinct().join(ab, "marker_id")
    counts = event_counts(silver_ad_events)
    j = ads.join(counts, (ads["episode_id"] == counts["video_id"]) & (ads["ad_id"] == counts["ad_id"]), "left")
    zero = F.lit(0).cast("bigint")
    plays = F.coalesce(F.col("impressions"), zero)
    j = j.select("marker_id", ads["ad_id"], plays.alias("plays"),
                 _rate(F.coalesce(F.col("clicks"), zero), plays, None).alias("ctr"),
                 _rate(F.coalesce(F.col("completions"), zero), plays, None).alias("completion_rate"))
    rank = F.row_number().over(Window.partitionBy("marker_id").orderBy(F.col("plays").desc(), F.col("ad_id")))
    return j.withColumn("rank", rank)
