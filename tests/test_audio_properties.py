"""Quiet spots and automatic ad insertion on the small tables."""

import datetime as dt
import os

import numpy as np

from pyspark.sql import functions as F

from castlake.operators import audio, timeline
from castlake.plans.timeline import smallest_ad_id
from castlake.sources.tables import Tables


def _setup(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    packed = timeline.packed_clips(t.episode_clips, t.assets)
    content = timeline.content_timeline(t.episode_clips, t.assets)
    queue = audio.ad_queue(packed, smallest_ad_id(t.assets))
    zones = audio.ad_zones(content, queue)
    energy = audio.audio_energy(content, t.audio_samples)
    return t, content, queue, zones, energy


def test_quiet_spot_is_the_minimum_of_valid_candidates(spark):
    t, content, queue, zones, energy = _setup(spark)
    spots = audio.quiet_spots(content, energy, zones, queue).toPandas()
    e = energy.toPandas()
    z = zones.toPandas()
    c = content.select("episode_id", "id", "clip_type", "start", "dur", "position").toPandas()
    assert len(spots) > 0
    for _, s in spots.iterrows():
        zone = z[(z.episode_id == s.episode_id) & (z.zone_index == s.zone_index)].iloc[0]
        pts = e[(e.episode_id == s.episode_id) & (e.virtual_time >= zone.zone_start) & (e.virtual_time <= zone.zone_end)]
        clips = c[c.episode_id == s.episode_id].sort_values("position")
        starts = clips.start.to_numpy()
        ends = starts + np.maximum(clips.dur.to_numpy(), 0.001)
        vt = pts.virtual_time.to_numpy()
        inside = (starts[None, :] <= vt[:, None]) & (vt[:, None] < ends[None, :])
        idx = np.where(inside.any(axis=1), inside.argmax(axis=1), len(clips) - 1)
        chosen = clips.iloc[idx]
        off = vt - chosen.start.to_numpy()
        ok = (chosen.clip_type.to_numpy() == "content") & (off > 0.1) & (off < chosen.dur.to_numpy() - 0.1)
        valid = list(zip(pts.energy.to_numpy()[ok], vt[ok]))
        assert valid, (s.episode_id, s.zone_index)
        best = min(valid)
        assert abs(best[0] - s.energy) < 1e-12 and abs(best[1] - s.time) < 1e-9


def test_auto_insert_keeps_content_contiguous(spark):
    t, content, queue, zones, energy = _setup(spark)
    spots = audio.quiet_spots(content, energy, zones, queue)
    out = audio.auto_insert_ads(t.episode_clips, content, spots, dt.datetime(2026, 1, 1)).toPandas()
    assert (out[out.clip_type == "ad"].source_clip_id.isna()).all()  # every ad is new
    inserted = (out.clip_type == "ad").sum()
    assert inserted <= spots.count() and inserted > 0
    originals = {r.id: r for r in t.episode_clips.filter(F.col("clip_type") != "ad").collect()}
    for ep, rows in out.sort_values("position").groupby("episode_id"):
        pieces = rows[rows.clip_type != "ad"]
        current = None
        for _, r in pieces.iterrows():
            if isinstance(r.source_clip_id, str):
                if current is not None:
                    assert current[1] == current[0].end_offset  # previous clip fully restored
                current = [originals[r.source_clip_id], r.end_offset]
                assert r.start_offset == current[0].start_offset
            else:
                assert r.start_offset == current[1]
                current[1] = r.end_offset
        if current is not None:
            assert current[1] == current[0].end_offset


def _sequential_insert(clips, durations, spots):
    """The defining procedure: strip ads, then cut at each spot, latest first, in the current timeline."""
    out = {}
    for ep, rows in clips.items():
        timeline = [dict(r, source=r["id"]) for r in sorted(rows, key=lambda r: (r["order_index"], r["id"]))
                    if r["clip_type"] != "ad"]
        for spot in sorted(spots.get(ep, []), key=lambda s: -s["time"]):
            start = 0.0
            for i, c in enumerate(timeline):
                if c["asset_id"] not in durations:
                    continue
                end = c["end_offset"] if c["end_offset"] >= 0 else durations[c["asset_id"]]
                dur = max(end - c["start_offset"], 0.0)
                if c["clip_type"] == "content" and start + 0.1 < spot["time"] < start + dur - 0.1:
                    cut = spot["time"] - start + c["start_offset"]
                    head = dict(c, end_offset=cut)
                    ad = dict(clip_type="ad", asset_id=spot["ad_asset_id"], start_offset=0.0, end_offset=-1.0, source=None)
                    tail = dict(c, start_offset=cut, source=None)
                    timeline[i:i + 1] = [head, ad, tail]
                    break
                start += dur
        out[ep] = [(r["source"], r["clip_type"], r["asset_id"], round(r["start_offset"], 6), round(r["end_offset"], 6))
                   for r in timeline]
    return out


def test_auto_insert_equals_sequential_procedure(spark):
    t, content, queue, zones, energy = _setup(spark)
    spots = audio.quiet_spots(content, energy, zones, queue)
    got = {}
    for r in audio.auto_insert_ads(t.episode_clips, content, spots, dt.datetime(2026, 1, 1)).collect():
        got.setdefault(r.episode_id, []).append((r.position, (r.source_clip_id, r.clip_type, r.asset_id,
                                                              round(r.start_offset, 6), round(r.end_offset, 6))))
    clips = {}
    for r in t.episode_clips.collect():
        clips.setdefault(r.episode_id, []).append(r.asDict())
    durations = {r.id: r.duration for r in t.assets.collect()}
    by_ep = {}
    for s in spots.collect():
        by_ep.setdefault(s.episode_id, []).append(s.asDict())
    expected = _sequential_insert(clips, durations, by_ep)
    for ep, rows in expected.items():
        assert [x for _, x in sorted(got.get(ep, []))] == rows, ep
