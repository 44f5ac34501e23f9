"""Plays that advertisers pay for: long enough, and one per listener and episode in 24 hours.

Whether a play qualifies depends on the last one that did, which reads like a
loop over a listener's plays.  Here every play instead points to the first one
24 hours or more after it; the plays that qualify are those on the path from the
first.  Paths are followed in doubling steps (1, 2, 4, ... plays at once), so half
a year takes eight rounds, and no listener's plays are gathered in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.sources.workspace import ensure_checkpoint_dir

LEAST_WATCH_MS = 60_000
PAIR = ["user_id_hash", "video_id"]
DAY = timedelta(hours=24)


def next_after_a_day(plays: DataFrame) -> DataFrame:
    """Each play ``at`` with the ``next`` one of its pair 24 hours or more later; plays without one go.

    Plays and the moments 24 hours after them lie on one line per pair.  The line is
    read backwards hour by hour; what follows a whole hour comes from one row per hour.
    """
    line = plays.select(*PAIR, "at", F.col("at").alias("play"), F.lit(None).cast("timestamp_ntz").alias("origin")).union(
        plays.select(*PAIR, F.col("at") + DAY, F.lit(None).cast("timestamp_ntz"), "at")
    ).withColumn("hour", F.unix_date(F.to_date("at")) * 24 + F.hour("at"))
    within = F.min("play").over(Window.partitionBy(*PAIR, "hour").orderBy(F.desc("at")))
    earlier_read = Window.partitionBy(*PAIR).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy(*PAIR, "hour").agg(F.min("play").alias("first")).select(
        *PAIR, "hour", F.min("first").over(earlier_read).alias("later"))
    return line.withColumn("within", within).where("origin is not null").join(hours, [*PAIR, "hour"]).select(
        *PAIR, F.col("origin").alias("at"), F.coalesce("within", "later").alias("next")).where("next is not null")


def qualifying(candidates: DataFrame) -> DataFrame:
    """The times ``at`` that qualify among the ``candidates`` (user_id_hash, video_id, at) of each pair."""
    ensure_checkpoint_dir(candidates.sparkSession)
    pairs = candidates.groupBy(*PAIR).agg(F.min("at").alias("at"), F.max("at").alias("last")).checkpoint()
    # Where all plays lie within a day only the first counts, and that is nearly every pair.
    returning = pairs.where(F.col("last") >= F.col("at") + DAY)
    plays = candidates.join(returning.select(*PAIR), PAIR, "left_semi").distinct().checkpoint()
    reached, jumps = returning.select(*PAIR, "at"), next_after_a_day(plays).checkpoint()
    while not jumps.isEmpty():
        reached = reached.union(reached.join(jumps, [*PAIR, "at"]).select(*PAIR, "next")).checkpoint()
        onward = jumps.select(*PAIR, F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(onward, [*PAIR, "next"]).select(*PAIR, "at", F.col("after").alias("next")).checkpoint()
    return pairs.where(F.col("last") < F.col("at") + DAY).select(*PAIR, "at").union(reached)


def qualified_plays(playback: DataFrame) -> DataFrame:
    """Plays and qualified plays per episode and day of silver playback.

    A play of a minute or more qualifies if it is the first of its listener and
    episode or lies 24 hours or more after the last that qualified; an unknown
    watch time is long enough.  Plays without a time never qualify; their day is null.
    """
    candidates = playback.where((F.col("watch_time_ms") >= LEAST_WATCH_MS) & F.col("event_timestamp").isNotNull())
    qualified = qualifying(candidates.select(*PAIR, F.col("event_timestamp").alias("at"))).groupBy(
        "video_id", F.to_date("at").alias("day")).agg(F.lit(0).cast("bigint").alias("plays"), F.count(F.lit(1)).alias("qualified"))
    plays = playback.groupBy("video_id", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.lit(0).cast("bigint").alias("qualified"))
    return plays.union(qualified).groupBy("video_id", "day").agg(
        F.sum("plays").alias("plays"), F.sum("qualified").alias("qualified_plays"))
