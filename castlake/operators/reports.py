"""Reports over the silver tables for producers and advertisers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.operators import silver

AD_STAGES = {
    "impressions": "impression", "starts": "start", "first_quartiles": "first_quartile", "midpoints": "midpoint",
    "third_quartiles": "third_quartile", "completions": "complete", "clicks": "click",
}
MINUTE = 60_000


def _share(part: str, whole: str) -> Column:
    return F.lit(100.0) * F.col(part) / F.nullif(F.col(whole), F.lit(0))


def campaign_delivery(ad_events: DataFrame) -> DataFrame:
    """What each ad of each campaign delivered: stages, clicks, rates, episodes reached and days.

    Episodes and days are those of impressions.  Rates are null without impressions.
    """
    seen = F.col("event_type") == "impression"
    per_episode = ad_events.groupBy("campaign_id", "ad_id", "video_id").agg(
        *(F.count(F.when(F.col("event_type") == kind, 1)).alias(name) for name, kind in AD_STAGES.items()),
        F.min(F.when(seen, F.col("event_date"))).alias("first_day"), F.max(F.when(seen, F.col("event_date"))).alias("last_day"))
    reached = (F.col("impressions") > 0) & F.col("video_id").isNotNull()
    return per_episode.withColumn("reached", reached).groupBy("campaign_id", "ad_id").agg(
        *(F.sum(name).alias(name) for name in AD_STAGES), F.count(F.when(F.col("reached"), 1)).alias("episodes"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    ).withColumns({"click_rate": _share("clicks", "impressions"), "completion_rate": _share("completions", "impressions")})


def listener_cohort_retention(playback: DataFrame) -> DataFrame:
    """How many of the users first seen in a week are active in each later week.

    Each user shrinks to the set of weeks with a play; its first week is the cohort.
    """
    weeks = playback.where("event_date is not null").groupBy("user_id_hash").agg(
        F.collect_set(F.trunc("event_date", "week").cast("date")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "cohort_users",
        "active_users", _share("active_users", "cohort_users").alias("retention_percent"))


def show_monthly_report(playback: DataFrame, ad_events: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per show and month: plays, audience, new listeners, the strongest episode and ad delivery.

    A new listener's earliest play of the show lies in the month.  Rows without
    a date form a month of their own, null, which has no new listeners.
    """
    month = F.trunc("event_date", "month").cast("date").alias("month")
    keys = ["show_id", "month"]
    plays = playback.groupBy("show_id", month, "video_id", "user_id_hash").agg(
        F.sum("views").alias("views"), F.sum("watch_time_ms").alias("watch_time"))
    episodes = plays.groupBy(*keys, "video_id").agg(F.sum("views").alias("views"), F.sum("watch_time").alias("watch_time"))
    strongest = F.min(F.struct((-F.col("views")).alias("order"), F.col("video_id"))).alias("top")
    first = F.min("month").over(Window.partitionBy("show_id", "user_id_hash"))
    users = plays.select(*keys, "user_id_hash").distinct().withColumn("new", F.col("month") == first)
    events = ad_events.groupBy("show_id", month).agg(
        *(F.count(F.when(F.col("event_type") == AD_STAGES[n], 1)).alias(n) for n in ("impressions", "completions")))
    parts = [
        episodes.groupBy(*keys).agg(F.sum("views").alias("views"), F.sum("watch_time").alias("watch_time"),
                                    F.count(F.lit(1)).alias("episodes"), strongest),
        users.groupBy(*keys).agg(F.count(F.lit(1)).alias("listeners"), F.count(F.when(F.col("new"), 1)).alias("new_listeners")),
        opportunities.groupBy("show_id", month).agg(F.sum("opportunities").alias("opportunities")),
        events,
    ]
    # Each part has one row per show and month; summing them also brings null months together.
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return every.groupBy(*keys).agg(
        *(total(n) for n in ("views", "watch_time", "listeners", "new_listeners", "episodes")),
        F.max("top.video_id").alias("top_episode"), *(total(n) for n in ("opportunities", "impressions", "completions")))


def daily_figure_history(bronze: DataFrame) -> DataFrame:
    """Each day's views and watch time as known on every date that changed them.

    A play's figures change where a later date delivers it again.  Each such
    date adds the difference to the play's day, so history is read once.
    """
    key = {"_user": F.trim("user_id_hash"), "_video": F.trim("video_id"), "_time": F.col("timestamp")}
    known_on = F.to_date("_ingested_at")
    versions = silver.latest_wins(bronze, [*key.values(), known_on], silver.PLAYBACK_DELIVERED).withColumns(
        key | {"known_on": known_on})
    counts = F.lit(True)
    for rule in silver.PLAYBACK_RULES:
        counts = counts & rule.passed() if rule.action == "drop" else counts
    order = Window.partitionBy(*key).orderBy("known_on")
    figures = {"views": "views", "watch_time": "watch_time_ms"}
    steps = silver.clean_playback(versions).select(*key, "known_on", F.col("event_date").alias("day"), *(
        F.when(counts, F.col(source)).otherwise(0).cast("bigint").alias(name) for name, source in figures.items()))
    steps = steps.withColumns({name: F.col(name) - F.coalesce(F.lag(name).over(order), F.lit(0)) for name in figures})
    changes = steps.groupBy("day", "known_on").agg(*(F.sum(name).alias(name) for name in figures)).where(
        "views <> 0 or watch_time <> 0")
    day = Window.partitionBy("day")
    final = F.nullif(F.sum("views").over(day), F.lit(0))
    known = {name: F.sum(name).over(day.orderBy("known_on")) for name in figures}
    return changes.withColumn("_final", final).withColumns(known).select(
        "day", "known_on", "views", "watch_time", (F.lit(100.0) * F.col("views") / F.col("_final")).alias("percent_of_final"))


def ad_break_dropoff(playback: DataFrame, packed: DataFrame) -> DataFrame:
    """How many plays reach each ad clip and end during it, or in as long a span before it.

    A play runs from the episode's beginning for its watch time; plays of
    unknown watch time don't count.  Plays and the borders of breaks are laid on
    one line per episode and minute and counted from the end, so plays are never
    paired with breaks, and a hot episode is spread over its minutes.
    """
    millis = lambda seconds: F.round(seconds * 1000).cast("bigint")
    start, stop = millis(F.col("start")), millis(F.col("start") + F.col("dur"))
    breaks = packed.where("clip_type = 'ad'").select(
        F.col("id").alias("clip_id"), "episode_id", "asset_id",
        F.explode(F.create_map(F.lit("before"), start - (stop - start), F.lit("start"), start, F.lit("stop"), stop)).alias("border", "at"))
    ended = playback.where(F.col("watch_time_ms") < silver.MAX_WATCH_MS).groupBy(
        F.col("video_id").alias("episode_id"), F.col("watch_time_ms").alias("at")).agg(F.count(F.lit(1)).alias("plays"))
    line = ended.join(breaks.select("episode_id").distinct(), "episode_id", "left_semi").unionByName(
        breaks.select("episode_id", "at").distinct().withColumn("plays", F.lit(0).cast("bigint"))
    ).withColumn("minute", F.floor(F.col("at") / MINUTE))
    within = F.sum("plays").over(Window.partitionBy("episode_id", "minute").orderBy(F.desc("at")))
    later = F.sum("plays").over(Window.partitionBy("episode_id").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1))
    minutes = line.groupBy("episode_id", "minute").agg(F.sum("plays").alias("plays")).select(
        "episode_id", "minute", F.coalesce(later, F.lit(0)).alias("later"))
    counted = line.withColumn("within", within).join(minutes, ["episode_id", "minute"]).groupBy("episode_id", "at").agg(
        F.max(F.col("within") + F.col("later")).alias("lasting"))
    at = lambda border: F.max(F.when(F.col("border") == border, F.col("lasting")))
    return breaks.join(counted, ["episode_id", "at"]).groupBy("clip_id", "episode_id", "asset_id").agg(
        at("start").alias("reached"), (at("start") - at("stop")).alias("left_during"), (at("before") - at("start")).alias("left_before")
    ).withColumn("drop_percent", _share("left_during", "reached"))
