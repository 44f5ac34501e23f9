"""What a new batch of events changes: rows that newly count, and rows they replace.

A redelivered event replaces an earlier one, so adding up batches would count it
twice.  The delivered rows are kept by event day; a batch is compared only with
rows of the same keys on its days, and yields every new winner with sign 1 and
the row it beats with sign -1.  Totals that add the signed values stay equal to
totals over everything delivered so far, in whatever order it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.operators import silver
from castlake.operators.expectations import Rule, apply_rules
from castlake.sources.tableset import Change, TableSet, part_name
from castlake.streaming.ingest import feed_stream

FOLDERS = 24  # a day kept in more folders than this is written anew


@dataclass(frozen=True)
class Feed:
    """How one feed tells events apart, which rows win, and which count.

    Only the ``delivered`` columns are kept; they also decide between rows of one file.
    """

    name: str
    key: Callable[[], list[Column]]
    delivered: list[str]
    clean: Callable[[DataFrame], DataFrame]
    rules: list[Rule]

    @property
    def table(self) -> str:
        return f"delivered_{self.name}"


FEEDS = {f.name: f for f in (
    Feed("playback_events", silver.playback_key, silver.PLAYBACK_DELIVERED, silver.clean_playback, silver.PLAYBACK_RULES),
    Feed("ad_events", silver.ad_event_key, silver.AD_EVENT_DELIVERED, silver.clean_ad_events, silver.AD_EVENT_RULES),
    Feed("ad_opportunities", silver.ad_opportunity_key, silver.AD_OPPORTUNITY_DELIVERED, silver.clean_ad_opportunities,
         silver.AD_OPPORTUNITY_RULES),
)}


def signed_changes(batch: DataFrame, tables: TableSet, feed: Feed) -> DataFrame:
    """The delivered rows that ``batch`` makes win (``sign`` 1) and those they beat (-1)."""
    batch = batch.select(*feed.delivered, "_ingested_at", "_source_file")
    fresh = silver.latest_wins(batch, feed.key(), feed.delivered)
    days = [part_name(r[0]) for r in batch.select(F.to_date("timestamp")).distinct().collect()]  # as many as history has days
    version = tables.current()
    if feed.table not in version.tables:
        return fresh.withColumn("sign", F.lit(1))
    key = silver.key_hash(feed.key())
    known = tables.read(feed.table, days, version).join(batch.select(key.alias("_key")).distinct(), key == F.col("_key"), "left_semi")
    rows = fresh.withColumn("_fresh", F.lit(True)).unionByName(known.withColumn("_fresh", F.lit(False)))
    order = Window.partitionBy(*feed.key()).orderBy(*silver.latest_order(feed.delivered), F.col("_fresh"))
    ranked = rows.withColumns({"_place": F.row_number().over(order), "_beaten": F.lag("_fresh", 1, False).over(order)})
    wins = (F.col("_place") == 1) & F.col("_fresh")
    return ranked.where(wins | ((F.col("_place") == 2) & F.col("_beaten"))).withColumn(
        "sign", F.when(F.col("_fresh"), 1).otherwise(-1)).drop("_fresh", "_place", "_beaten")


def counted(changes: DataFrame, feed: Feed) -> DataFrame:
    """The signed rows that are in silver: cleaned, and past the drop rules."""
    return apply_rules(feed.clean(changes), feed.rules)


def delivered_change(changes: DataFrame) -> Change:
    """The new winners, to be kept with the other delivered rows of their days."""
    return Change(changes.where("sign = 1").drop("sign"), F.to_date("timestamp"), append=True)


def compact(tables: TableSet, feed: Feed) -> None:
    """Write days that lie in many folders anew, with the winners only."""
    parts = tables.current().tables.get(feed.table, {})
    crowded = tuple(p for p, folders in parts.items() if len(folders) > FOLDERS)
    if crowded:
        winners = silver.latest_wins(tables.read(feed.table, crowded), feed.key(), feed.delivered)
        tables.commit({feed.table: Change(winners, F.to_date("timestamp"), touched=crowded)})


def follow(spark: SparkSession, landing_root: str, feed: Feed, tables: TableSet, job: str,
           update: Callable[[DataFrame], dict[str, Change]], files_per_batch: int = 64) -> None:
    """Take every file of ``feed`` that hasn't been taken yet into ``tables``, batch by batch.

    ``update`` turns a batch's signed changes into changes of the job's own
    tables.  They switch together with the delivered rows and the batch's
    number, so a batch repeated after a stop is skipped or done again whole.
    """
    mark = f"{job}:{feed.name}"

    def take(batch: DataFrame, number: int) -> None:
        if number <= tables.current().marks.get(mark, -1):
            return
        changes = signed_changes(batch, tables, feed).persist()
        tables.commit({feed.table: delivered_change(changes)} | update(changes), {mark: number})
        changes.unpersist()
        compact(tables, feed)

    query = (
        feed_stream(spark, landing_root, feed.name, max_files_per_trigger=files_per_batch)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{tables.base}/_checkpoints/{job}_{feed.name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
