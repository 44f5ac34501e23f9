"""Tables kept current while batches arrive: the daily overview and the episode overlap."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.operators import gold, silver
from castlake.sources.tableset import Change, TableSet, part_name
from castlake.streaming.corrections import FEEDS, Feed, counted, follow

OVERVIEW, OVERLAP, LISTENERS, PLAYS = "daily_overview", "episode_overlap", "episode_listeners", "user_episode_plays"


# Who played what depends on these columns only: rows that agree up to the views pass or fail the drop rules alike.
PLAYED = replace(
    FEEDS["playback_events"],
    delivered=silver.PLAYBACK_DELIVERED[:silver.PLAYBACK_DELIVERED.index("views") + 1],
    clean=lambda df: df.withColumns({name: F.trim(name) for name in ("show_id", "video_id", "user_id_hash")}),
    rules=[rule for rule in silver.PLAYBACK_RULES if rule.action == "drop"],
)


def _is(kind: str) -> Column:
    return (F.col("event_type") == kind).cast("int")


# What each feed adds to a day.
_MEASURES = {
    "playback_events": lambda: {"views": F.col("views"), "listens": gold.listens(), "watch_time": F.col("watch_time_ms")},
    "ad_events": lambda: {"impressions": _is("impression"), "completions": _is("complete")},
    "ad_opportunities": lambda: {"opportunities": F.col("opportunities")},
}
_FIGURES = ["views", "listens", "watch_time", "opportunities", "impressions", "completions"]


def overview_change(changes: DataFrame, feed: Feed, tables: TableSet) -> Change:
    """The days that signed ``changes`` touch, with their new totals; days without rows go."""
    measures = _MEASURES[feed.name]() | {"rows": F.lit(1)}
    added = counted(changes, feed).groupBy(F.col("event_date").alias("day")).agg(
        *(F.sum(F.col("sign") * value).cast("bigint").alias(name) for name, value in measures.items()))
    days = tuple(part_name(r[0]) for r in changes.select(F.to_date("timestamp")).distinct().collect())
    if OVERVIEW in tables.current().tables:
        added = added.unionByName(tables.read(OVERVIEW, days), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint") if name in added.columns else F.lit(0).cast("bigint")
    totals = added.groupBy("day").agg(*(total(name).alias(name) for name in [*_FIGURES, "rows"])).where("rows > 0")
    return Change(totals, F.col("day"), touched=days)


def keep_overview_current(spark: SparkSession, landing_root: str, tables: TableSet, files_per_batch: int = 64) -> DataFrame:
    """Take newly landed files of all three feeds into the daily overview, and return it.

    A batch rewrites only the days it touches; corrected events take their old
    values back.  Null dates form one day.
    """
    for feed in FEEDS.values():
        follow(spark, landing_root, feed, tables, "overview",
               lambda changes, feed=feed: {OVERVIEW: overview_change(changes, feed, tables)}, files_per_batch)
    return tables.read(OVERVIEW).select("day", *_FIGURES)


def overlap_changes(changes: DataFrame, feed: Feed, tables: TableSet) -> dict[str, Change]:
    """New overlap and listener counts; only users whose episodes ``changes`` touch are compared.

    Stored and new plays are dealt out by user once, and all later steps up to the pair lists stay there.
    """
    spark, version = changes.sparkSession, tables.current()
    stored = lambda name, schema: tables.read(name, version=version) if name in version.tables else spark.createDataFrame([], schema)
    pair = ["user_id_hash", "video_id"]
    known = stored(PLAYS, "user_id_hash string, video_id string, plays long").select(*pair, F.col("plays").alias("before"), "plays")
    added = counted(changes, feed).select(*pair, F.lit(0).cast("bigint").alias("before"), F.col("sign").cast("bigint").alias("plays"))
    histories = known.union(added).repartition("user_id_hash").groupBy(*pair).agg(F.sum("before").alias("before"), F.sum("plays").alias("plays"))
    touched = F.max(F.col("before") != F.col("plays")).over(Window.partitionBy("user_id_hash"))
    histories = histories.withColumn("touched", touched).where("touched").persist()
    plays = histories.where("before <> plays").select(*pair, (F.col("plays") - F.col("before")).alias("plays"))
    members = histories.select(*pair, (F.col("before") > 0).alias("was"), (F.col("plays") > 0).alias("now")).where("was or now")
    gained = members.where("was <> now").groupBy("video_id").agg(F.sum(F.when(F.col("now"), 1).otherwise(-1)).alias("users"))
    listeners = stored(LISTENERS, gained.schema).unionByName(gained).groupBy("video_id").agg(F.sum("users").alias("users")).where("users > 0")
    audience = F.broadcast(listeners.select(F.col("video_id").alias("episode_a"), F.col("users").alias("users_in_a")))
    earlier = stored(OVERLAP, "episode_a string, episode_b string, shared_users long").select("episode_a", "episode_b", "shared_users")
    overlap = gold.pair_changes(members, earlier).join(audience, "episode_a").select(
        "episode_a", "episode_b", "shared_users", "users_in_a",
        gold.percent(F.col("shared_users"), F.col("users_in_a")).alias("overlap_percent"))
    return {PLAYS: Change(plays, append=True), LISTENERS: Change(listeners), OVERLAP: Change(overlap)}


def keep_overlap_current(spark: SparkSession, landing_root: str, tables: TableSet, files_per_batch: int = 64) -> DataFrame:
    """Take newly landed plays into the overlap of all episode pairs, and return it."""
    follow(spark, landing_root, PLAYED, tables, "overlap", lambda changes: overlap_changes(changes, PLAYED, tables), files_per_batch)
    return tables.read(OVERLAP)
