"""Timeline laws on hand-made episodes and on the medium tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from castlake.operators import timeline
from castlake.operators.catalog import restore_ab_variants
from castlake.sources.schemas import ASSETS, EPISODE_CLIPS, EPISODES
from castlake.sources.tables import Tables

NOW = dt.datetime(2026, 1, 1)


def _clip(cid, ep, asset, ctype, idx, start, end, gid=None, ids=None, name=None):
    return (cid, ep, asset, ctype, idx, NOW, start, end, gid, ids, name)


def demo(spark):
    """A demo episode: one content asset cut in three pieces around an A/B ad break."""
    assets = spark.createDataFrame([
        ("content", "Intro reel", "/m/intro.mp4", "video", "content", 63.32, None, NOW),
        ("ad_a", "Ad A", "/m/a.mp4", "video", "ad", 21.7, "Demo", NOW),
        ("ad_b", "Ad B", "/m/b.m4a", "audio", "ad", 8.01, "Demo", NOW),
    ], ASSETS)
    clips = spark.createDataFrame([
        _clip("c1", "ep", "content", "content", 0, 0.0, 11.7),
        _clip("c2", "ep", "content", "content", 1, 11.7, 21.45),
        _clip("c3", "ep", "ad_a", "ad", 2, 0.0, -1.0, "g1", '["ad_a","ad_b"]', "Demo test"),
        _clip("c4", "ep", "content", "content", 3, 21.45, -1.0),
    ], EPISODE_CLIPS)
    episodes = spark.createDataFrame([("ep", "Demo", "/m/ep.mp4", 0.0, None, None, NOW, NOW)], EPISODES)
    return assets, clips, episodes


def _fixpoint(rows):
    """Merge seamless content neighbours until nothing changes (the defining loop)."""
    rows = sorted(rows, key=lambda r: (r["order_index"], r["id"]))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows) - 1):
            a, b = rows[i], rows[i + 1]
            if (a["clip_type"] == "content" and b["clip_type"] == "content" and a["asset_id"] == b["asset_id"]
                    and a["end_offset"] == b["start_offset"]):
                a = dict(a, end_offset=b["end_offset"])
                rows = rows[:i] + [a] + rows[i + 2:]
                changed = True
                break
    return [(r["id"], i + 1, r["start_offset"], r["end_offset"]) for i, r in enumerate(rows)]


def test_pack_law_start_plus_dur_is_next_start(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    nxt = timeline.next_clip(timeline.packed_clips(t.episode_clips, t.assets))
    packed = timeline.packed_clips(t.episode_clips, t.assets).select(F.col("id").alias("clip_id"), "start", "dur")
    bad = nxt.join(packed, "clip_id").filter(F.abs(F.col("start") + F.col("dur") - F.col("next_start")) > 1e-6)
    assert bad.count() == 0


def _nearest_brute(clips, t, margin=0.3):
    """The defining rule: first clip strictly containing t, else the nearest clamp (first on ties)."""
    eligible = [c for c in clips if c["type"] == "content" and c["start"] + c["dur"] - margin > c["start"] + margin]
    for c in eligible:
        if c["start"] + margin < t < c["start"] + c["dur"] - margin:
            return c["id"], t
    best = None
    for c in eligible:
        lo, hi = c["start"] + margin, c["start"] + c["dur"] - margin
        clamp = max(lo, min(t, hi))
        if best is None or abs(clamp - t) < best[0]:
            best = (abs(clamp - t), c["id"], clamp)
    return (best[1], best[2]) if best else None


def test_nearest_valid_split_edges(spark):
    from castlake.operators.audio import nearest_valid_split

    rows = [("a", "content", 0.0, 10.0), ("b", "ad", 10.0, 5.0), ("c", "content", 15.0, 0.5),
            ("d", "content", 15.5, 4.5), ("e", "content", 20.0, 10.0)]
    clips = [dict(id=i, type=ty, start=s, dur=d) for i, ty, s, d in rows]
    packed = spark.createDataFrame(
        [("ep", i, p + 1, ty, s, d, 0.0) for p, (i, ty, s, d) in enumerate(rows)],
        "episode_id string, id string, position int, clip_type string, start double, dur double, start_offset double")
    times = [-3.0, 0.3, 5.0, 9.7, 12.0, 12.65, 15.8, 17.0, 19.9, 20.1, 30.0, 99.0]
    queries = spark.createDataFrame([("ep", t) for t in times], "episode_id string, t double")
    got = {r.t: (r.clip_id, round(r.adjusted_time, 9)) for r in nearest_valid_split(packed, queries).collect()}
    for t in times:
        cid, adj = _nearest_brute(clips, t)
        assert got[t] == (cid, round(adj, 9)), t
