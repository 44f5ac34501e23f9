"""Bronze to silver: clean, deduplicate latest-wins, validate.

Each feed is cleaned column-wise (trim, case, clamp), deduplicated on its
logical key keeping the latest ``_ingested_at`` and validated with its rules.
Rules run on the deduplicated rows, so a newer row that fails a drop rule wins
the dedup and then removes its key.

Ties on ``_ingested_at`` (copies delivered in one batch) are broken by the
greater ``_source_file`` and then by the greater delivered value of each
column in table order, nulls last, so the result never depends on task order.
Dedup runs on the delivered rows with the cleaned key as partition
expressions; cleaning is applied to the surviving rows only.

Dedup is ``row_number() == 1`` over the key.  Rows are dealt by key to tasks of
about ``TASK_ROWS`` rows and sorted there, so a task's sort stays the same size
however large the feed is.  Keys delivered very often (even a third of the feed)
go another way: Spark first reduces them to one row per task and then exchanges
those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.operators.expectations import Rule, apply_rules

MAX_WATCH_MS = 86_400_000  # one day: the cap applied to a single play's watch time
TASK_ROWS = 250_000  # delivered rows that one task sorts
MANY_COPIES = 10_000  # a key with more delivered rows than this is reduced before the exchange
KEY_GROUPS = 2**20  # keys are counted in so many groups, which bounds the memory that counting takes

PLAYBACK_DELIVERED = [
    "timestamp", "show_id", "video_id", "user_id_hash", "provider", "views",
    "watch_time_ms", "likes", "comments", "shares", "country", "device_type", "source",
]
AD_EVENT_DELIVERED = [
    "timestamp", "campaign_id", "ad_id", "show_id", "video_id", "event_type", "country",
]
AD_OPPORTUNITY_DELIVERED = [
    "timestamp", "show_id", "video_id", "country", "opportunities", "filled", "unfilled",
]

SILVER_PLAYBACK_COLUMNS = [
    "event_timestamp", "event_date", "show_id", "video_id", "user_id_hash", "provider",
    "views", "watch_time_ms", "likes", "comments", "shares", "country", "device_type",
    "source", "_ingested_at",
]
SILVER_AD_EVENT_COLUMNS = [
    "event_timestamp", "event_date", "campaign_id", "ad_id", "show_id", "video_id",
    "event_type", "country", "_ingested_at",
]
SILVER_AD_OPPORTUNITY_COLUMNS = [
    "event_timestamp", "event_date", "show_id", "video_id", "country", "opportunities",
    "filled", "unfilled", "_ingested_at",
]

PLAYBACK_KEY = ["user_id_hash", "video_id", "event_timestamp"]
AD_EVENT_KEY = ["ad_id", "video_id", "event_type", "event_timestamp"]
AD_OPPORTUNITY_KEY = ["show_id", "video_id", "event_timestamp"]

PLAYBACK_RULES = [
    Rule("has_user", "user_id_hash IS NOT NULL", "drop"),
    Rule("has_video", "video_id IS NOT NULL", "drop"),
    Rule("has_show", "show_id IS NOT NULL", "drop"),
    Rule("valid_views", "views > 0", "drop"),
    Rule("valid_watch_time", "watch_time_ms >= 0", "warn"),
    Rule("valid_timestamp", "event_timestamp IS NOT NULL", "warn"),
    Rule("known_provider", "provider IN ('youtube', 'spotify', 'apple', 'rss')", "warn"),
]
AD_EVENT_RULES = [
    Rule("has_campaign", "campaign_id IS NOT NULL", "drop"),
    Rule("has_ad", "ad_id IS NOT NULL", "drop"),
    Rule("has_show", "show_id IS NOT NULL", "drop"),
    Rule(
        "valid_event_type",
        "event_type IN ('impression', 'start', 'first_quartile', 'midpoint', "
        "'third_quartile', 'complete', 'click')",
        "drop",
    ),
]
AD_OPPORTUNITY_RULES = [
    Rule("has_show", "show_id IS NOT NULL", "drop"),
    Rule("positive_opportunities", "opportunities > 0", "drop"),
    Rule("filled_lte_total", "filled <= opportunities", "warn"),
    Rule("unfilled_consistent", "unfilled = opportunities - filled", "warn"),
]


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_timestamp", F.col("timestamp")).withColumn(
        "event_date", F.to_date("timestamp")
    )


def clamp_watch_time(c: Column) -> Column:
    """Clamp to [0, one day]; a missing watch time counts as the full day."""
    cap = F.lit(MAX_WATCH_MS).cast("bigint")
    return F.greatest(F.lit(0).cast("bigint"), F.least(F.coalesce(c, cap), cap))


def clean_playback(df: DataFrame) -> DataFrame:
    """Trimmed and case-normalised playback rows with event time columns."""
    return _event_time(df).withColumns(
        {
            "show_id": F.trim("show_id"),
            "video_id": F.trim("video_id"),
            "user_id_hash": F.trim("user_id_hash"),
            "provider": F.lower(F.trim("provider")),
            "country": F.upper(F.trim("country")),
            "device_type": F.lower(F.trim("device_type")),
            "source": F.lower(F.trim("source")),
            "watch_time_ms": clamp_watch_time(F.col("watch_time_ms")),
        }
    )


def clean_ad_events(df: DataFrame) -> DataFrame:
    """Ad beacons with event type and country normalised; ids as delivered."""
    return _event_time(df).withColumns(
        {"event_type": F.lower(F.trim("event_type")), "country": F.upper(F.trim("country"))}
    )


def clean_ad_opportunities(df: DataFrame) -> DataFrame:
    """Ad-slot summaries with the country normalised; ids as delivered."""
    return _event_time(df).withColumn("country", F.upper(F.trim("country")))


# Dedup keys as expressions over the delivered columns: the cleaned key values.
def playback_key() -> list[Column]:
    return [F.trim("user_id_hash"), F.trim("video_id"), F.col("timestamp")]


def ad_event_key() -> list[Column]:
    return [F.col("ad_id"), F.col("video_id"), F.lower(F.trim("event_type")), F.col("timestamp")]


def ad_opportunity_key() -> list[Column]:
    return [F.col("show_id"), F.col("video_id"), F.col("timestamp")]


def latest_order(delivered: list[str]) -> list[Column]:
    """Latest ingestion first, then the deterministic tie-break on delivered values."""
    order = [F.col("_ingested_at").desc_nulls_last(), F.col("_source_file").desc_nulls_last()]
    return order + [F.col(c).desc_nulls_last() for c in delivered]


def key_hash(key: list[Column]) -> Column:
    """One number for a key; nulls are hashed as values of their own."""
    return F.xxhash64(*key, *(part.isNull() for part in key))


def latest_wins(delivered_rows: DataFrame, key: list[Column], delivered: list[str]) -> DataFrame:
    """One delivered row per ``key`` (nulls group together): the latest one.

    Runs on the rows as delivered, before cleaning: the sort carries each
    column once and only the surviving rows are cleaned.
    """
    w = Window.partitionBy(*key).orderBy(*latest_order(delivered))
    first = lambda rows: rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    total = delivered_rows.count()
    if total <= MANY_COPIES:
        return first(delivered_rows)
    group = F.pmod(key_hash(key), F.lit(KEY_GROUPS))
    many = max(MANY_COPIES, 16 * total // KEY_GROUPS)  # well above the average, so few groups are frequent
    frequent = F.broadcast(delivered_rows.groupBy(group.alias("_group")).count().where(F.col("count") > many).select("_group"))
    rows = lambda how: delivered_rows.join(frequent, group == F.col("_group"), how)
    tasks = max(delivered_rows.sparkSession.sparkContext.defaultParallelism, total // TASK_ROWS + 1)
    return first(rows("left_anti").repartition(tasks, *key)).unionByName(first(rows("left_semi")))


def playback_winners(bronze: DataFrame) -> DataFrame:
    """The delivered playback row that wins each key (before cleaning and rules)."""
    return latest_wins(bronze, playback_key(), PLAYBACK_DELIVERED)


def ad_event_winners(bronze: DataFrame) -> DataFrame:
    return latest_wins(bronze, ad_event_key(), AD_EVENT_DELIVERED)


def ad_opportunity_winners(bronze: DataFrame) -> DataFrame:
    return latest_wins(bronze, ad_opportunity_key(), AD_OPPORTUNITY_DELIVERED)


def playback_candidates(bronze: DataFrame) -> DataFrame:
    """Cleaned, deduplicated playback rows before the drop rules run."""
    return clean_playback(playback_winners(bronze))


def ad_event_candidates(bronze: DataFrame) -> DataFrame:
    return clean_ad_events(ad_event_winners(bronze))


def ad_opportunity_candidates(bronze: DataFrame) -> DataFrame:
    return clean_ad_opportunities(ad_opportunity_winners(bronze))


def silver_playback(bronze: DataFrame) -> DataFrame:
    """Silver playback: clean, dedup latest-wins, drop rule failures."""
    return apply_rules(playback_candidates(bronze), PLAYBACK_RULES).select(*SILVER_PLAYBACK_COLUMNS)


def silver_ad_events(bronze: DataFrame) -> DataFrame:
    """Silver ad events: clean, dedup latest-wins, drop rule failures."""
    return apply_rules(ad_event_candidates(bronze), AD_EVENT_RULES).select(*SILVER_AD_EVENT_COLUMNS)


def silver_ad_opportunities(bronze: DataFrame) -> DataFrame:
    """Silver ad opportunities: clean, dedup latest-wins, drop rule failures."""
    return apply_rules(ad_opportunity_candidates(bronze), AD_OPPORTUNITY_RULES).select(
        *SILVER_AD_OPPORTUNITY_COLUMNS
    )


def user_episodes(silver: DataFrame) -> DataFrame:
    """Distinct (user, episode) pairs: the base of overlap and retention."""
    return silver.select("user_id_hash", "video_id").distinct()


def user_first_seen(silver: DataFrame) -> DataFrame:
    """First activity date of each user."""
    return silver.groupBy("user_id_hash").agg(F.min("event_date").alias("first_date"))


def dim_episodes(silver: DataFrame) -> DataFrame:
    """Episode dimension from events, per (video, show): first date and longest watch."""
    return silver.groupBy("video_id", "show_id").agg(
        F.min("event_date").alias("published_at"),
        F.max("watch_time_ms").alias("duration_ms"),
    )
