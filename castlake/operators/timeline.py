"""Episode timelines: packing, lookups and summaries over every episode at once.

A timeline is the ordered list of an episode's clips (order_index, then clip
id).  Packing gives each clip its playing length and its start on the episode
timeline (running sum of the earlier lengths).  All operators are keyed by
``episode_id`` windows; time lookups use a bucketed equi-join (time bucket of
``bucket_seconds``) so a query only meets the few clips overlapping its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.text import clock_label
from castlake.operators.catalog import DEFAULT_GROUP_NAME, list_clips

MIN_LOOKUP_SPAN = 0.001  # a zero-length clip still answers lookups for 1 ms
DEFAULT_BUCKET_SECONDS = 60.0


def _episode_order() -> Window:
    return Window.partitionBy("episode_id").orderBy("position")


def pack(listed: DataFrame) -> DataFrame:
    """Add end, dur and start to clips that carry position, start_offset, end_offset, asset_duration."""
    end = F.when(F.col("end_offset") >= 0, F.col("end_offset")).otherwise(F.coalesce(F.col("asset_duration"), F.lit(0.0)))
    dur = F.greatest(end - F.col("start_offset"), F.lit(0.0))
    earlier = _episode_order().rowsBetween(Window.unboundedPreceding, -1)
    with_dur = listed.withColumn("dur", dur)
    return with_dur.withColumn("start", F.coalesce(F.sum("dur").over(earlier), F.lit(0.0)))


def packed_clips(clips: DataFrame, assets: DataFrame) -> DataFrame:
    """Every clip with a known asset, packed: position, start and dur per episode."""
    return pack(list_clips(clips, assets))


def content_timeline(clips: DataFrame, assets: DataFrame) -> DataFrame:
    """The episode timeline with its ad clips removed, re-packed."""
    listed = list_clips(clips.filter(~F.coalesce(F.col("clip_type") == "ad", F.lit(False))), assets)
    return pack(listed)


def pack_clips(clips: DataFrame, assets: DataFrame) -> DataFrame:
    return packed_clips(clips, assets).select("id", "episode_id", "position", "clip_type", "asset_id", "start", "dur")


def episode_duration(episodes: DataFrame, packed: DataFrame) -> DataFrame:
    """Packed clip count and total playing time of every episode (0 for none)."""
    per = packed.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("clips"),
        F.max_by(F.col("start") + F.col("dur"), F.col("position")).alias("duration"),
    )
    out = episodes.select(F.col("id").alias("episode_id")).join(per, "episode_id", "left")
    return out.select("episode_id", F.coalesce("clips", F.lit(0).cast("bigint")).alias("clips"),
                      F.coalesce("duration", F.lit(0.0)).alias("duration"))


def _bucket(c: Column, width: float) -> Column:
    return F.floor(c / F.lit(width)).cast("bigint")


def locate(points: DataFrame, packed: DataFrame, keys: list[str],
           bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the clip playing at each point's time ``t``: first clip with
    start <= t < start + max(dur, 1 ms), else the episode's last clip.

    ``points`` has episode_id, t and the ``keys`` that identify a point.
    Adds clip_id, clip_type, clip_start, clip_dur.  Points meet only the clips
    overlapping their time bucket (a left equi-join on episode and bucket).
    """
    span_end = F.col("start") + F.greatest(F.col("dur"), F.lit(MIN_LOOKUP_SPAN))
    spans = packed.select(
        F.col("episode_id").alias("_ep"), F.col("id").alias("_clip"), F.col("position").alias("_pos"),
        F.col("clip_type").alias("_type"), F.col("start").alias("_start"), F.col("dur").alias("_dur"),
        span_end.alias("_end"),
        F.explode(F.sequence(_bucket(F.col("start"), bucket_seconds), _bucket(span_end, bucket_seconds))).alias("_b"),
    )
    p = points.withColumn("_pb", _bucket(F.col("t"), bucket_seconds))
    cond = ((p["episode_id"] == spans["_ep"]) & (p["_pb"] == spans["_b"])
            & (spans["_start"] <= p["t"]) & (p["t"] < spans["_end"]))
    hit = F.struct(F.col("_pos"), F.col("_clip").alias("clip_id"), F.col("_type").alias("clip_type"),
                   F.col("_start").alias("clip_start"), F.col("_dur").alias("clip_dur"))
    first = p.join(spans, cond, "left").groupBy(*keys).agg(F.min(F.when(F.col("_clip").isNotNull(), hit)).alias("_hit"))
    last = packed.groupBy(F.col("episode_id").alias("_ep")).agg(F.max_by(F.struct(
        F.col("id").alias("clip_id"), F.col("clip_type").alias("clip_type"), F.col("start").alias("clip_start"),
        F.col("dur").alias("clip_dur")), "position").alias("_last"))
    j = first.join(last, first["episode_id"] == last["_ep"])
    return j.select(
        *keys,
        *[F.coalesce(F.col(f"_hit.{c}"), F.col(f"_last.{c}")).alias(c) for c in ["clip_id", "clip_type", "clip_start", "clip_dur"]],
    )


def clip_at_time(packed: DataFrame, queries: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Which clip plays at each (episode_id, t), falling back to the last clip past the end.

    Returns episode_id, t, clip_id, clip_start, offset_in_clip.
    """
    q = queries.select("episode_id", "t").distinct()
    found = locate(q, packed, ["episode_id", "t"], bucket_seconds)
    return found.select("episode_id", "t", "clip_id", "clip_start",
                        (F.col("t") - F.col("clip_start")).alias("offset_in_clip"))


def next_clip(packed: DataFrame) -> DataFrame:
    """Each clip's successor, its timeline start (episode end for the last) and its seek offset."""
    w = _episode_order()
    nxt_id = F.lead("id").over(w)
    nxt_start = F.coalesce(F.lead("start").over(w), F.col("start") + F.col("dur"))
    return packed.select(F.col("id").alias("clip_id"), "episode_id", nxt_id.alias("next_clip_id"),
                         nxt_start.alias("next_start"), F.lead("start_offset").over(w).alias("seek_offset"))


def content_asset_summary(packed: DataFrame) -> DataFrame:
    """Per episode, each content asset's total playing time, numbered by first appearance."""
    content = packed.filter(F.col("clip_type") == "content")
    per = content.groupBy("episode_id", "asset_id").agg(
        F.sum("dur").alias("total_dur"), F.min("position").alias("_first")
    )
    ordinal = F.row_number().over(Window.partitionBy("episode_id").orderBy("_first"))
    return per.select("episode_id", "asset_id", ordinal.alias("ordinal"), "total_dur")


def episode_ad_markers(packed: DataFrame, clips: DataFrame, variants: DataFrame) -> DataFrame:
    """Numbered ad breaks per episode with time label and single/A-B kind."""
    ads = packed.filter(F.col("clip_type") == "ad")
    counts = variants.groupBy("clip_id").agg(F.count(F.lit(1)).alias("_n"))
    names = clips.select(F.col("id").alias("clip_id"), "ab_test_group_name")
    j = ads.withColumnRenamed("id", "clip_id").join(counts, "clip_id", "left").join(names, "clip_id", "left")
    is_ab = F.coalesce(F.col("_n"), F.lit(0)) > 0
    number = F.row_number().over(Window.partitionBy("episode_id").orderBy("position"))
    return j.select(
        "episode_id", number.alias("marker_number"), "clip_id", "start", "dur",
        clock_label(F.col("start")).alias("time_label"),
        F.when(is_ab, F.lit("ab")).otherwise(F.lit("single")).alias("kind"),
        F.when(is_ab, F.col("_n")).otherwise(F.lit(1)).cast("int").alias("variants"),
        F.when(is_ab, F.coalesce(F.col("ab_test_group_name"), F.lit(DEFAULT_GROUP_NAME)))
        .otherwise(F.col("asset_name")).alias("label"),
    )
