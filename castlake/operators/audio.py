"""Ad placement from audio: zones, loudness, quiet spots, split snapping, auto insertion.

Audio arrives as decoded samples (asset_id, sample_idx, amplitude) at a fixed
rate.  Loudness is the RMS of short windows.  Samples are gathered in blocks of
a few seconds; clips join the blocks they cover and add up their windows there,
with no per-asset sort and no sample/clip range join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.operators.timeline import locate
from castlake.operators.timeline_edits import finish_edit, ranked_clips, renumber

SAMPLE_RATE = 8  # samples per second of the decoded envelope
WINDOW_SAMPLES = 4  # 0.5 s windows
HOP_SAMPLES = 2  # every 0.25 s
BLOCK_SAMPLES = 64  # samples that are kept together
EDGE_MARGIN = 0.1  # seconds kept clear of clip edges when cutting at a quiet spot
SPLIT_MARGIN = 0.3  # seconds kept clear of clip edges when snapping a requested cut


def ad_queue(packed: DataFrame, new_ad_id: str | None) -> DataFrame:
    """Ads to place per episode: its ad clips in order, then the new ad ``new_ad_id``.

    Returns episode_id, zone_index (0-based), ad_asset_id.
    """
    existing = packed.filter(F.col("clip_type") == "ad").select(
        "episode_id", (F.row_number().over(Window.partitionBy("episode_id").orderBy("position")) - 1).alias("zone_index"),
        F.col("asset_id").alias("ad_asset_id"),
    )
    counts = packed.groupBy("episode_id").agg(F.count(F.when(F.col("clip_type") == "ad", 1)).alias("_n"))
    extra = counts.select(
        "episode_id", F.col("_n").cast("int").alias("zone_index"), F.lit(new_ad_id).cast("string").alias("ad_asset_id")
    )
    return existing.withColumn("zone_index", F.col("zone_index").cast("int")).unionByName(extra)


def ad_zones(content: DataFrame, queue: DataFrame) -> DataFrame:
    """Search windows per episode: zone i = [T(2i+1)/(2N+1), T(2i+2)/(2N+1)] for N queued ads.

    ``content`` is the packed timeline without ads; episodes whose content
    lasts less than a second get no zones.
    """
    totals = content.groupBy("episode_id").agg(F.max_by(F.col("start") + F.col("dur"), "position").alias("_T"))
    n = queue.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_N"))
    z = totals.filter(F.col("_T") >= 1).join(n, "episode_id")
    z = z.select("episode_id", "_T", "_N", F.explode(F.sequence(F.lit(0), F.col("_N").cast("int") - 1)).alias("zone_index"))
    parts = 2 * F.col("_N") + 1
    return z.select(
        "episode_id", F.col("zone_index").cast("int").alias("zone_index"),
        (F.col("_T") * (2 * F.col("zone_index") + 1) / parts).alias("zone_start"),
        (F.col("_T") * (2 * F.col("zone_index") + 2) / parts).alias("zone_end"),
    )


def sample_blocks(samples: DataFrame) -> DataFrame:
    """The squares of each asset's samples, a list per BLOCK_SAMPLES indices: asset_id, block, sq.

    Copies of a sample count once; missing samples count as silence.  A block
    also gets the first samples of the next one, so that no window is cut.
    """
    square = F.struct("sample_idx", (F.col("amplitude") * F.col("amplitude")).alias("sq")).alias("x")
    block, within = F.floor(F.col("sample_idx") / BLOCK_SAMPLES), F.col("sample_idx") % BLOCK_SAMPLES
    shared = samples.where((within < WINDOW_SAMPLES - 1) & (block > 0))
    rows = samples.select("asset_id", block.alias("block"), square).union(shared.select("asset_id", (block - 1).alias("block"), square))
    blocks = rows.groupBy("asset_id", "block").agg(F.array_sort(F.collect_set("x")).alias("xs"))
    first, size = F.col("block") * BLOCK_SAMPLES, BLOCK_SAMPLES + WINDOW_SAMPLES - 1
    # With no sample missing, each stands at its own place in the list.
    whole = (F.size("xs") == size) & (F.col("xs")[0]["sample_idx"] == first) & (F.col("xs")[size - 1]["sample_idx"] == first + size - 1)
    placed = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(
        F.get(F.filter("xs", lambda x: x["sample_idx"] == first + i), F.lit(0))["sq"], F.lit(0.0)))
    return blocks.select("asset_id", "block", F.when(whole, F.col("xs.sq")).otherwise(placed).alias("sq"))


def audio_energy(timeline: DataFrame, samples: DataFrame) -> DataFrame:
    """RMS of half-second windows every quarter second of each content clip, in timeline time.

    Clips meet their audio block by block, and windows are listed after that.
    Returns episode_id, clip_id, window_start, virtual_time, energy.
    """
    lengths = samples.groupBy("asset_id").agg((F.max("sample_idx") + 1).alias("_n"))
    clips = timeline.filter(F.col("clip_type") == "content").join(lengths, "asset_id")
    end = F.when(F.col("end_offset") >= 0, F.col("end_offset")).otherwise(F.col("_n") / F.lit(SAMPLE_RATE))
    a = F.floor(F.lit(SAMPLE_RATE) * F.col("start_offset")).cast("bigint")
    b = F.least(F.floor(F.lit(SAMPLE_RATE) * end).cast("bigint"), F.col("_n"))
    bounded = clips.select("episode_id", F.col("id").alias("clip_id"), "asset_id", "start", "start_offset",
                           a.alias("_a"), (b - WINDOW_SAMPLES).alias("_last")).filter("_a <= _last")
    block_of = lambda s: F.floor(s / BLOCK_SAMPLES)
    blocks = bounded.withColumn("block", F.explode(F.sequence(block_of(F.col("_a")), block_of(F.col("_last")))))
    first = F.col("block") * BLOCK_SAMPLES
    # The first window of the clip's own rhythm in this block, and its last.
    begin = F.greatest(F.col("_a"), first + F.pmod(F.col("_a") - first, F.lit(HOP_SAMPLES)))
    stop = F.least(F.col("_last"), first + BLOCK_SAMPLES - 1)
    s = F.when(begin <= stop, F.sequence(begin, stop, F.lit(HOP_SAMPLES).cast("bigint")))
    windows = blocks.join(sample_blocks(samples), ["asset_id", "block"], "left").withColumn("s", F.explode(s))
    # Added in sample order, so that equal windows get bit-identical sums and ties stay ties.
    squares = [F.coalesce(F.get("sq", (F.col("s") - first).cast("int") + k), F.lit(0.0)) for k in range(WINDOW_SAMPLES)]
    power = reduce(Column.__add__, squares)
    return windows.select(
        "episode_id", "clip_id", F.col("s").alias("window_start"),
        (F.col("start") + F.col("s") / F.lit(float(SAMPLE_RATE)) - F.col("start_offset")).alias("virtual_time"),
        F.sqrt(power / F.lit(float(WINDOW_SAMPLES))).alias("energy"),
    )


def quiet_spots(content: DataFrame, energy: DataFrame, zones: DataFrame, queue: DataFrame) -> DataFrame:
    """Quietest point of each zone on content, more than 0.1 s inside its clip, with the ad meant for it."""
    bounds = zones.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_N"), F.max("zone_end").alias("_zend"))
    totals = content.groupBy("episode_id").agg(F.max_by(F.col("start") + F.col("dur"), "position").alias("_T"))
    pts = energy.join(bounds, "episode_id").join(totals, "episode_id")
    # The zone of a point follows from its time; check it and its neighbours exactly.
    u = F.col("virtual_time") * (2 * F.col("_N") + 1) / F.col("_T")
    guess = F.floor((u - 1) / 2).cast("int")
    pts = pts.select("episode_id", "virtual_time", "energy",
                     F.explode(F.array(guess - 1, guess, guess + 1)).alias("zone_index"))
    cands = pts.join(zones, ["episode_id", "zone_index"]).filter(
        (F.col("zone_start") <= F.col("virtual_time")) & (F.col("virtual_time") <= F.col("zone_end"))
    )
    located = locate(cands.withColumnRenamed("virtual_time", "t"), content,
                     ["episode_id", "zone_index", "t", "energy"])
    off = F.col("t") - F.col("clip_start")
    ok = located.filter(
        (F.col("clip_type") == "content") & (off > EDGE_MARGIN) & (off < F.col("clip_dur") - EDGE_MARGIN)
    )
    best = ok.groupBy("episode_id", "zone_index").agg(
        F.min(F.struct("energy", F.col("t").alias("virtual_time"))).alias("_b")
    )
    return best.join(queue, ["episode_id", "zone_index"], "left").select(
        "episode_id", "zone_index", F.col("_b.virtual_time").alias("time"), F.col("_b.energy").alias("energy"),
        "ad_asset_id",
    )


def nearest_valid_split(packed: DataFrame, queries: DataFrame, margin: float = SPLIT_MARGIN) -> DataFrame:
    """Snap each requested cut (episode_id, t) into a content clip, ``margin`` from its edges.

    A clip containing t strictly inside its margins wins; otherwise the clip
    whose clamped time is nearest (the earlier one on ties).  Eligible
    intervals [start + margin, start + dur - margin] are disjoint and ordered
    like the clips, so the answer is the interval at or before t or the one
    after it: an as-of lookup done with windows over one time-ordered stream
    of interval starts and requested times per episode, with no pairing of
    requests and clips.
    """
    eligible = packed.filter(F.col("clip_type") == "content").select(
        "episode_id", F.col("id").alias("clip_id"), "position", "start", "start_offset",
        (F.col("start") + margin).alias("_l"), (F.col("start") + F.col("dur") - margin).alias("_r"),
    ).filter(F.col("_r") > F.col("_l"))
    clip = F.struct("clip_id", "position", "start", "start_offset", "_l", "_r")
    starts = eligible.select("episode_id", F.col("_l").alias("_time"), F.lit(0).alias("_kind"),
                             clip.alias("_clip"), F.lit(None).cast("double").alias("t"))
    asks = queries.select("episode_id", "t").distinct().select(
        "episode_id", F.col("t").alias("_time"), F.lit(1).alias("_kind"),
        F.lit(None).cast(starts.schema["_clip"].dataType).alias("_clip"), "t")
    stream = starts.unionByName(asks)
    w = Window.partitionBy("episode_id").orderBy("_time", "_kind", F.col("_clip.position"))
    before = F.last("_clip", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    # Seen from the end, the next clip is the last one passed: a running value instead of a rescan per row.
    back = Window.partitionBy("episode_id").orderBy(
        F.desc("_time"), F.desc("_kind"), F.col("_clip.position").desc())
    after = F.last("_clip", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    looked = stream.select("episode_id", "t", "_kind", before.alias("_prev"), after.alias("_next")).filter(
        F.col("_kind") == 1)
    t = F.col("t")
    prev_inside = F.col("_prev").isNotNull() & (F.col("_prev._l") < t) & (t < F.col("_prev._r"))
    prev_dist = t - F.least(t, F.col("_prev._r"))  # t >= prev._l here
    next_dist = F.col("_next._l") - t
    use_prev = F.col("_prev").isNotNull() & (
        prev_inside | F.col("_next").isNull() | (prev_dist <= next_dist)
    )
    chosen = F.when(use_prev, F.col("_prev")).otherwise(F.col("_next"))
    adjusted = F.when(prev_inside & use_prev, t).otherwise(
        F.greatest(chosen["_l"], F.least(t, chosen["_r"])))
    picked = looked.filter(F.col("_prev").isNotNull() | F.col("_next").isNotNull())
    return picked.select(
        "episode_id", "t", chosen["clip_id"].alias("clip_id"), adjusted.alias("adjusted_time"),
        (adjusted - chosen["start"] + chosen["start_offset"]).alias("split_offset"),
    )


def auto_insert_ads(clips: DataFrame, content: DataFrame, spots: DataFrame, created_at) -> DataFrame:
    """Remove every ad clip and cut an ad in at each quiet spot.

    Spots are applied latest first, so each cut leaves earlier times where
    they were; a spot is used when it lies more than 0.1 s inside a content
    clip and more than 0.1 s before the last cut already made in that clip.
    The spots of one clip (at most one per zone) are folded in that order,
    and all cuts of a clip are applied in one pass.
    """
    no_ads = clips.filter(~F.coalesce(F.col("clip_type") == "ad", F.lit(False)))
    renumbered = no_ads.withColumn(
        "order_index",
        (F.row_number().over(Window.partitionBy("episode_id").orderBy("order_index", "id")) - 1).cast("int"),
    )
    offsets = content.select(F.col("id").alias("clip_id"), "start_offset")
    time = F.col("time")
    hits = locate(spots.withColumnRenamed("time", "t"), content, ["episode_id", "zone_index", "t", "ad_asset_id"]).withColumnsRenamed(
        {"t": "time", "clip_start": "start", "clip_dur": "dur"}).where(
        (F.col("clip_type") == "content") & (F.col("start") + EDGE_MARGIN < time) & (time < F.col("start") + F.col("dur") - EDGE_MARGIN)
    ).join(offsets, "clip_id")
    spots_of_clip = hits.groupBy("clip_id", "start", "start_offset").agg(
        F.sort_array(F.collect_list(F.struct("time", "ad_asset_id")), asc=False).alias("_desc")
    )
    # Latest first: a spot is used when it lies more than 0.1 s before the
    # last cut made in the same clip (the head piece then ends at that cut).
    seed = F.struct(F.lit(None).cast("double").alias("last"),
                    F.array().cast("array<struct<time:double,ad_asset_id:string>>").alias("kept"))
    chosen = F.aggregate(
        "_desc", seed,
        lambda acc, x: F.when(
            acc["last"].isNull() | (x["time"] < acc["last"] - EDGE_MARGIN),
            F.struct(x["time"].alias("last"), F.concat(acc["kept"], F.array(x)).alias("kept")),
        ).otherwise(acc),
    )["kept"]
    ordered = spots_of_clip.select(
        "clip_id",
        F.array_sort(F.transform(chosen, lambda x: F.struct(
            (x["time"] - F.col("start") + F.col("start_offset")).alias("offset"), x["ad_asset_id"].alias("ad_asset_id")
        ))).alias("_cuts"),
    )
    return _multi_cut(renumbered, ordered, created_at)


def _multi_cut(clips: DataFrame, cuts: DataFrame, created_at) -> DataFrame:
    """Split each clip at every offset of its sorted ``_cuts`` list, one ad after each piece but the last."""
    ranked = ranked_clips(clips).join(cuts, F.col("id") == cuts["clip_id"], "left").drop("clip_id")
    n = F.coalesce(F.size("_cuts"), F.lit(0))
    empty = F.array().cast(T.ArrayType(T.StructType([T.StructField("offset", T.DoubleType()),
                                                     T.StructField("ad_asset_id", T.StringType())])))
    cl = F.coalesce(F.col("_cuts"), empty)
    pieces = F.transform(
        F.sequence(F.lit(0), 2 * n),
        lambda k: F.when(
            k % 2 == 0,
            F.struct(
                k.alias("_sub"),
                F.when(k == 0, F.col("id")).alias("source_clip_id"),
                F.when(k == 0, F.col("created_at")).alias("created_at"),
                F.col("clip_type").alias("clip_type"), F.col("asset_id").alias("asset_id"),
                F.when(k == 0, F.col("start_offset")).otherwise(cl[(k / 2 - 1).cast("int")]["offset"]).alias("start_offset"),
                F.when(k == 2 * n, F.col("end_offset")).otherwise(cl[(k / 2).cast("int")]["offset"]).alias("end_offset"),
            ),
        ).otherwise(
            F.struct(
                k.alias("_sub"), F.lit(None).cast("string").alias("source_clip_id"),
                F.lit(None).cast(clips.schema["created_at"].dataType).alias("created_at"), F.lit("ad").alias("clip_type"),
                cl[((k - 1) / 2).cast("int")]["ad_asset_id"].alias("asset_id"),
                F.lit(0.0).alias("start_offset"), F.lit(-1.0).alias("end_offset"),
            )
        ),
    )
    rows = ranked.select("episode_id", "_rank", F.explode(pieces).alias("p")).select("episode_id", "_rank", "p.*")
    return finish_edit(renumber(rows, ["_rank", "_sub"]), created_at)


def single_ad(ad_col: Column) -> Column:
    """An ``inserted`` list holding one plain ad."""
    return F.array(F.struct(ad_col.alias("asset_id"), *[F.lit(None).cast("string").alias(c) for c in
                                                        ["ab_test_group_id", "ab_test_variant_ids", "ab_test_group_name"]]))

