"""Dashboard views over the gold rollups: top-k slices, recent days, pivots.

Top-k slices use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a k-row merge; positions are numbered after the limit, on at
most k rows.  Every ordering ends in a unique column so the slice is stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCES = ["search", "browse", "direct", "notification", "external", "playlist"]
PLATFORMS = ["youtube", "spotify", "apple", "rss"]
MISSING_RANK = 999  # rank shown for an episode without a value in the sort metric
MS_PER_HOUR = 3_600_000


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k when ``position`` is given."""
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    w = Window.partitionBy(F.lit(0)).orderBy(*order)  # k rows at most
    return head.withColumn(position, F.row_number().over(w))


def overlap_top20(overlap: DataFrame) -> DataFrame:
    order = [F.col("shared_users").desc(), F.col("episode_a").asc(), F.col("episode_b").asc()]
    return top_k(overlap, order, 20).select(
        "position", "episode_a", "episode_b", "shared_users", "users_in_a", "overlap_percent"
    )


def last_days(rollup: DataFrame, n: int = 90) -> DataFrame:
    """The ``n`` rows with the latest day, oldest first (days without data are not filled)."""
    return top_k(rollup, [F.col("day").desc_nulls_last()], n, position=None).orderBy(
        F.col("day").asc_nulls_first()
    )


def audience_source_pivot(audience: DataFrame, n: int = 90) -> DataFrame:
    """Day x known-source matrix of views for the ``n`` latest days; gaps stay null."""
    days = top_k(audience.select("day").distinct(), [F.col("day").desc_nulls_last()], n, None)
    recent = audience.join(F.broadcast(days), audience["day"].eqNullSafe(days["day"]), "left_semi")
    wide = recent.groupBy("day").pivot("source", SOURCES).agg(F.sum("views"))
    return wide.select("day", *[F.col(s).cast("bigint").alias(s) for s in SOURCES])


def device_platform_pivot(devices: DataFrame) -> DataFrame:
    """Device x platform matrix of views; missing combinations are 0."""
    wide = devices.groupBy("device_type").pivot("platform", PLATFORMS).agg(F.sum("views"))
    return wide.select(
        "device_type", *[F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(p) for p in PLATFORMS]
    )


def relative_performance_matrix(relative: DataFrame, sort_metric: str = "listens") -> DataFrame:
    """Episode x metric table ordered by the rank in ``sort_metric`` (missing rank last)."""
    wide = relative.groupBy("episode_id").agg(
        F.first("window_days", ignorenulls=True).alias("window_days"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
          for m in ["views", "listens", "likes", "comments", "shares", "watch_time"]],
        F.max(F.when(F.col("metric") == sort_metric, F.col("rank"))).alias("_rank"),
    )
    sort_rank = F.coalesce(F.col("_rank"), F.lit(MISSING_RANK)).cast("int")
    wide = wide.withColumn("sort_rank", sort_rank).withColumn(
        "watch_time_hours",
        F.expr(f"(watch_time + {MS_PER_HOUR // 2}) div {MS_PER_HOUR}"),
    )
    # one row per compared episode: ten at most
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("sort_rank"), F.col("episode_id"))
    return wide.select(
        F.row_number().over(w).alias("position"),
        "episode_id",
        "window_days",
        *[F.col(m).cast("bigint").alias(m) for m in ["views", "listens", "likes", "comments", "shares"]],
        "watch_time_hours",
        "sort_rank",
    )


def geo_top15(geo: DataFrame) -> DataFrame:
    order = [F.col("views").desc(), F.col("country").asc_nulls_last()]
    return top_k(geo, order, 15).select("position", "country", "views", "listens", "unique_users")


def watch_time_text(watch_ms: Column) -> Column:
    """'1.2k hrs' from a thousand hours up, else whole hours as 'n hrs' (hours floored)."""
    hours = F.floor(watch_ms / F.lit(MS_PER_HOUR)).cast("bigint")
    thousands = F.round(hours.cast("decimal(38,0)") / F.lit(1000), 1).cast("decimal(38,1)")
    return F.when(hours >= 1000, F.concat(thousands.cast("string"), F.lit("k hrs"))).otherwise(
        F.concat(hours.cast("string"), F.lit(" hrs"))
    )


def top_videos_top25(top: DataFrame) -> DataFrame:
    head = top_k(top, [F.col("rank").asc(), F.col("video_id").asc()], 25, position=None)
    return head.select(
        "video_id",
        "rank",
        "views",
        "listens",
        watch_time_text(F.col("watch_time")).alias("watch_time_text"),
        (F.col("rank") <= 3).alias("podium"),
    )
