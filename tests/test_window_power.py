"""Loudness windows across gaps and copies, against a plain loop."""

from __future__ import annotations

import math
import random

import pytest

from castlake.operators import audio


@pytest.mark.parametrize("first", [0, 1, 70])
def test_windows_match_a_plain_loop(spark, first):
    rng = random.Random(3)
    signal = {i: rng.uniform(-1, 1) for i in range(500) if i > 300 or rng.random() < 0.6 or i % 16 == 0}
    signal = {i: x for i, x in signal.items() if not 200 <= i < 280}
    rows = [("a", i, x) for i, x in signal.items()] + [("a", i, x) for i, x in signal.items() if i % 7 == 0]
    clip = spark.createDataFrame([("e", "c", "content", "a", 5.0, first / 8, -1.0)],
                                 "episode_id string, id string, clip_type string, asset_id string, start double, start_offset double, end_offset double")
    found = audio.audio_energy(clip, spark.createDataFrame(rows, "asset_id string, sample_idx bigint, amplitude double")).collect()
    expected = {}
    for s in range(first, 500 - audio.WINDOW_SAMPLES + 1, audio.HOP_SAMPLES):
        power = 0.0
        for i in range(s, s + audio.WINDOW_SAMPLES):  # sum() corrects rounding errors; the squares are added one by one instead
            power += signal.get(i, 0.0) ** 2
        expected[s] = math.sqrt(power / audio.WINDOW_SAMPLES)
    assert len(found) == len(expected) and {r.window_start: r.energy for r in found} == expected
