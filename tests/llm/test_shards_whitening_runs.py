"""Shards, whitening and periodic runs: brute force, exact values and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from castlake.llm import jobs, sharding, whitening
from castlake.llm.periodic_runs import periodic_runs, runs_of, text_runs

ODD = "doc_id long, text string, shard string, size int, row int, `a.b` string, item int, place int"


# Shards

def test_differencing_finds_the_best_split_of_few_items():
    rng = np.random.default_rng(2)
    for _ in range(20):
        sizes = rng.integers(1, 100, 7)
        best = min(max(np.bincount(p, sizes, minlength=3)) for p in itertools.product(range(3), repeat=7))
        assert np.bincount(sharding.balanced_parts(sizes, 3), sizes, minlength=3).max() <= 1.15 * best


def test_items_above_an_equal_share_stand_alone():
    sizes = np.r_[np.full(3000, 10), 40_000, 9_000]
    shard = sharding.shards_of_items(sizes, 8)
    loads = np.bincount(shard, sizes, minlength=8)
    assert sorted(loads) == [5000] * 6 + [9000, 40_000]


def test_shards_hold_equal_bytes_and_whole_groups(spark):
    rng = random.Random(4)
    texts = ["x" * rng.randint(0, 400) + str(i % 700) for i in range(2000)] + ["same words"] * 300 + [None, "", "é"]
    docs = spark.createDataFrame([(i, t, "s", 1, 2, "x", 3, 4) for i, t in enumerate(texts)], ODD)
    rows = sharding.shard_listing(docs, 8).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert dict(zip(rows["doc_id"], rows["size"])) == {i: len((t or "").encode()) + 16 for i, t in enumerate(texts)}
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() < 0.01 * loads.mean()
    assert rows.assign(text=[texts[i] or "" for i in rows["doc_id"]]).groupby("text")["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_slots_of_a_shard_are_numbered_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 7)
    docs = spark.createDataFrame([(i, "one text") for i in range(200)] + [(None, None)] * 3, "doc_id long, text string")
    rows = sharding.shard_listing(docs, 4).toPandas()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in rows.groupby("shard")) and len(rows) == 203


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, "w" * i, None, 1, 2, "x", 3, 4) for i in range(50)], ODD)
    sharding.write_shards(docs, str(tmp_path / "out"), 4, file_rows=10)
    assert spark.read.parquet(str(tmp_path / "out")).select("doc_id", "`a.b`", "shard").count() == 50
    assert sharding.with_shards(docs.where("false"), 4).columns == ["doc_id", "text", "size", "row", "a.b", "item", "place", "shard"]
    assert sharding.shard_listing(docs.where("false"), 4).collect() == []


# Whitening


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 5
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, 2.0], 1), (903, [None] * 6, 1), (904, [float("inf")] * 6, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, deviation int")
    model = whitening.fit_whitening(table, components=4)
    got = table.select("vec_id", whitening.whitened(model, "embedding").alias("w")).select("vec_id", "w.*").toPandas()
    assert got["whitened"].isna().sum() == 5 and model.rows == 401
    white = np.stack(got["whitened"].dropna())
    assert white.shape == (401, 4) and np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-12
    grid = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int)
    expected = ((401 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert got["deviation"].dropna().astype(int).tolist() == expected.tolist()
    shares = np.sort(np.linalg.eigvalsh(np.cov(grid.T, bias=True)))[::-1]
    assert np.allclose(model.explained, (shares / shares.sum())[:4], rtol=1e-9) and model.identity_error < 1e-12


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1e300, -1e300])], "vec_id long, embedding array<double>")
    flat = whitening.fit_whitening(table.where("vec_id < 3"))
    assert flat.explained == [] and flat.identity_error == 0
    assert [r.w.whitened for r in table.select(whitening.whitened(flat, "embedding").alias("w")).collect()] == [[], [], []]
    assert len(whitening.fit_whitening(table).explained) == 1
    assert whitening.fit_whitening(table.where("false")) is None


# Periodic runs

def _all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        for value, part in itertools.groupby(range(len(same)), key=same.__getitem__):
            part = list(part)
            length, stretch = len(part) + period, words[part[0]:part[0] + len(part) + period]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if value and length >= max(6, 4 * period) and not smaller:
                found.append((part[0], length, period))
    return sorted(found)


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert runs_of(words) == _all_runs(words)
        texts = [" ".join(map(str, words)), None, " ".join(map(str, words[::-1]))]
        assert text_runs(pa.array(texts)) == {
            i: runs for i, runs in ((0, _all_runs(words)), (2, _all_runs(words[::-1]))) if runs}


def test_long_periods_in_long_texts():
    tail = [f"w{i}" for i in range(3000)]
    text = " ".join(["before"] * 3 + tail * 4 + ["after"])
    assert text_runs(pa.array(["a b"] * 5 + [text])) == {5: [(3, 12_000, 3000)]}


def test_repetition_report_of_odd_texts(spark):
    texts = [None, "", " \t\n", "so so\tso so  so\nso end", "a b a b a b a b", "one word here"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, texts[3], 1, 2)],
                                 "doc_id long, text string, found int, runs int")
    found = docs.select("doc_id", periodic_runs("text").alias("f")).select("doc_id", "f.*").collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 6, 1)], "so end"), (4, [(0, 8, 2)], "a b"), (5, [], texts[5]),
        (None, [(0, 6, 1)], "so end")]
    report = jobs.repetition_report(docs)
    assert [tuple(r)[1:6] for r in report.where("doc_id = 4 or doc_id = 1").orderBy("doc_id").collect()] == [
        (0, None, None, None, None), (1, 0, 8, 2, 4000)]
    assert report.where(F.col("runs_sha256").isNull() | F.col("collapsed_sha256").isNull()).count() == 0
    assert jobs.repetition_report(docs.where("false")).collect() == []
