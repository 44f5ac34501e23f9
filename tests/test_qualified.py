"""Qualified plays against a loop over each listener's plays."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from castlake.operators.qualified import qualified_plays, qualifying

START = datetime(2026, 3, 28)
SCHEMA = "user_id_hash string, video_id string, event_timestamp timestamp_ntz, event_date date, watch_time_ms bigint"


def by_loop(plays):
    """The plays that qualify, one after the other."""
    last, found = {}, set()
    for user, video, at in sorted(set(plays)):
        if (user, video) not in last or at >= last[user, video] + timedelta(hours=24):
            last[user, video] = at
            found.add((user, video, at))
    return found


def test_same_plays_qualify_as_in_a_loop(spark):
    pick = random.Random(4)
    plays = [("busy", "e1", START + timedelta(seconds=pick.randrange(40 * 86_400))) for _ in range(4_000)]
    plays += [(f"u{pick.randrange(60)}", f"e{pick.randrange(4)}", START + timedelta(minutes=30 * pick.randrange(48 * 20)))
              for _ in range(1_500)]
    plays += plays[:50]
    got = [tuple(r) for r in qualifying(spark.createDataFrame(plays, "user_id_hash string, video_id string, at timestamp_ntz")).collect()]
    assert len(got) == len(set(got)) and set(got) == by_loop(plays)
    assert max(Counter((user, video, at.date()) for user, video, at in got).values()) == 1


def test_borders_of_a_day_and_of_a_minute(spark):
    at = lambda hours, micros=0: START + timedelta(hours=hours, microseconds=micros)
    plays = [
        ("exact", at(1), 60_000), ("exact", at(25), 60_000),  # 24 hours later counts again
        ("short", at(1), 60_000), ("short", at(25, -1), 60_000),  # a microsecond less does not
        ("night", at(23), 86_400_000), ("night", at(25), 60_000),  # midnight has no meaning
        ("brief", at(1), 59_999), ("brief", at(3), 60_000), ("brief", at(26), 60_000),  # a play under a minute starts nothing
        ("chain", at(0), 60_000), ("chain", at(20), 60_000), ("chain", at(30), 60_000), ("chain", at(50), 60_000),
        ("timeless", None, 60_000),
    ]
    rows = [(user, "e", t, t and t.date(), watch) for user, t, watch in plays]
    got = {r.day and r.day.day: (r.plays, r.qualified_plays) for r in qualified_plays(spark.createDataFrame(rows, SCHEMA)).collect()}
    # 28th: exact, short, night, brief, chain; 29th: exact at 25 h, chain at 30 h; chain at 50 h is too early.
    assert got == {28: (7, 5), 29: (5, 2), 30: (1, 0), None: (1, 0)}


def test_no_plays(spark):
    assert qualified_plays(spark.createDataFrame([], SCHEMA)).collect() == []
