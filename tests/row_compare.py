"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

TABLE_NAMES = [
    "playback_events", "ad_events", "ad_opportunities", "assets", "episodes", "episode_clips",
    "ad_markers", "marker_ads", "ad_sets", "ad_set_ads", "ab_test_group_sets", "audio_samples",
]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False):
    """Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    con = duck(root)
    expected_rel = con.execute(sql)
    cols = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in r) for r in expected_rel.fetchall()]
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns {got_cols} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} rows"
    for g, e in zip(got, expected):
        assert g == e, f"{g} != {e}"
