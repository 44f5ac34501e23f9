"""Ad marker operators: automatic placement, bulk moves and patches, for every episode at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.catalog_changes import content_id, one_change

AUTO_INTERVAL = 600.0  # seconds between automatic markers on long episodes
END_MARGIN = 30.0  # no automatic marker in the last 30 s
NEAR = 30.0  # a candidate this close to an existing marker is skipped


def auto_place_markers(episodes: DataFrame, markers: DataFrame) -> DataFrame:
    """Candidate AUTO markers every 10 minutes (or a third of a short episode), away from existing ones."""
    d = F.col("duration")
    interval = F.when(d > AUTO_INTERVAL, F.lit(AUTO_INTERVAL)).otherwise(F.floor(d / 3).cast("double"))
    eps = episodes.filter(d > 0).select(F.col("id").alias("episode_id"), d.alias("_d"), interval.alias("_i"))
    eps = eps.filter(F.col("_i") > 0)
    count = F.ceil((F.col("_d") - END_MARGIN) / F.col("_i")).cast("int")
    cands = eps.filter(count >= 1).select(
        "episode_id", "_d", "_i", F.explode(F.sequence(F.lit(1), count)).alias("_k")
    ).withColumn("timestamp", F.col("_k") * F.col("_i")).filter(F.col("timestamp") < F.col("_d") - END_MARGIN)
    # An existing marker within 30 s of t lies in t's 30 s bucket or a neighbouring one.
    probes = cands.select("episode_id", "timestamp",
                          F.explode(F.sequence(F.floor(F.col("timestamp") / NEAR) - 1,
                                               F.floor(F.col("timestamp") / NEAR) + 1)).alias("_b"))
    existing = markers.select("episode_id", F.col("timestamp").alias("_m"), F.floor(F.col("timestamp") / NEAR).alias("_b"))
    near = probes.join(existing, ["episode_id", "_b"]).filter(F.abs(F.col("_m") - F.col("timestamp")) < NEAR)
    kept = cands.join(near.select("episode_id", "timestamp").distinct(), ["episode_id", "timestamp"], "left_anti")
    return kept.select("episode_id", "timestamp", F.lit("AUTO").alias("type"))


def move_markers(markers: DataFrame, episodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Shift markers by ``moves`` (marker_id, delta; several add up), kept in [0, episode duration].

    A duration of 0, or an unknown episode, sets no upper bound.
    """
    m = markers.join(moves.groupBy(F.col("marker_id").alias("id")).agg(F.sum("delta").alias("delta")), "id", "left")
    e = episodes.select(F.col("id").alias("episode_id"), F.col("duration").alias("_d"))
    m = m.join(e, "episode_id", "left")
    moved = F.col("timestamp") + F.coalesce(F.col("delta"), F.lit(0.0))
    upper = F.when(F.coalesce(F.col("_d"), F.lit(0.0)) > 0, F.least(moved, F.col("_d"))).otherwise(moved)
    return m.withColumn("timestamp", F.greatest(F.lit(0.0), upper)).drop("delta", "_d")


MARKER_TYPES = ["AUTO", "STATIC", "AB_TEST"]


def patch_markers(markers: DataFrame, marker_ads: DataFrame, assets: DataFrame, patches: DataFrame,
                  now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply partial updates to markers and their lists of ads.

    ``patches``: id, timestamp, type and ad_ids (null: not given), and winner_id,
    which is given where ``set_winner_id`` is true and may then be null.  A patch
    is rejected whole if its time is negative, its type unknown, or its ads
    repeat or aren't in ``assets``.  Of several patches for one marker the
    largest counts, column by column.  Returns the new markers, the new marker
    ads, and the markers with their ordered ``ad_ids`` and whether a patch was
    ``rejected``.
    """
    given = one_change(patches.select("id", "timestamp", "type", "ad_ids", "winner_id", "set_winner_id"), "id").join(
        markers.select("id"), "id", "left_semi")
    named = given.select("id", F.explode("ad_ids").alias("ad_id"))
    unknown = named.join(assets.select(F.col("id").alias("ad_id")), "ad_id", "left_anti").select("id").distinct()
    wrong = (F.col("timestamp") < 0) | ~F.col("type").isin(MARKER_TYPES) | (
        F.size("ad_ids") > F.size(F.array_distinct("ad_ids"))) | F.col("_unknown")
    given = given.join(unknown.withColumn("_unknown", F.lit(True)), "id", "left").withColumn(
        "rejected", F.coalesce(wrong, F.lit(False)))
    new = given.select("id", F.struct("timestamp", "type", "winner_id", "set_winner_id").alias("_new"), "rejected")
    joined = markers.join(new, "id", "left").withColumn("_patched", F.coalesce(~F.col("rejected"), F.lit(False)))
    take = lambda c: F.when(F.col("_patched"), F.coalesce(F.col(f"_new.{c}"), F.col(c))).otherwise(F.col(c))
    values = {
        "timestamp": take("timestamp"), "type": take("type"),
        "winner_id": F.when(F.col("_patched") & F.col("_new.set_winner_id"), F.col("_new.winner_id")).otherwise(F.col("winner_id")),
        "updated_at": F.when(F.col("_patched"), F.lit(now).cast(markers.schema["updated_at"].dataType)).otherwise(F.col("updated_at")),
    }
    patched = joined.select(*[values.get(c, F.col(c)).alias(c) for c in markers.columns],
                            F.coalesce("rejected", F.lit(False)).alias("_rejected"))
    lists = given.where("not rejected and ad_ids is not null").select(F.col("id").alias("marker_id"), "ad_ids")
    fresh = lists.select("marker_id", F.posexplode("ad_ids").alias("position", "ad_id"))
    fresh = fresh.select(content_id(F.col("marker_id"), F.col("ad_id"), F.col("position")).alias("id"),
                         "marker_id", "ad_id", "position")
    new_ads = marker_ads.join(lists, "marker_id", "left_anti").unionByName(fresh)
    ordered = new_ads.groupBy(F.col("marker_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("position", "id", "ad_id"))).alias("_ads"))
    outcome = patched.join(ordered, "id", "left").select(
        "id", "timestamp", "type", "winner_id",
        F.coalesce(F.col("_ads.ad_id"), F.array().cast("array<string>")).alias("ad_ids"), F.col("_rejected").alias("rejected"))
    return patched.drop("_rejected"), new_ads, outcome
