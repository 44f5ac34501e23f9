"""The five stages from documents to a mixture, on made-up tables."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from castlake.llm import decontaminate

DOCS = "doc_id long, text string, lang string, source string, lines string"


def _prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioudlmnrst", k=rng.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose, junk, copies, shared passages, a benchmark item and odd rows."""
    root, item = str(tmp_path_factory.mktemp("corpus")), _prose(999, 2)
    good = [(i, _prose(i), "en", f"s{i % 3}", "x") for i in range(90)]
    junk = [(100 + i, "$$$ ### !!! 000 |||| " * 40, "en", "s1", "x") for i in range(40)]
    copies = [(200 + i, _prose(i), "en", None, "x") for i in range(10)]
    leaks = [(300, f"{_prose(300)} {item} {_prose(301)}", "en", "s2", "x")]
    odd = [(400, None, None, None, None), (None, _prose(401), "en", "s0", None), (402, "", "en", "s0", "x")]
    rows = {
        "documents": (good + junk + copies + leaks + odd, DOCS),
        "labels": ([(r[0], 1, 0) for r in good] + [(r[0], 0, 1) for r in junk], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root, item


def test_every_stage_takes_effect(spark, tables):
    root, item = tables
    mixed = corpus_pipeline.run(spark, root)
    assert set(mixed.columns) == {"doc_id", "text", "lang", "source", "lines", "shard"}
    found = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert not found & set(range(100, 140)) and not found & {300, *range(200, 210)}
    assert len(found & set(range(90))) > 60
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontaminate.drop_contaminated(mixed, items).count() == mixed.count()


def test_stages_before_the_last_keep_the_columns_and_take_empty_tables(spark, tables):
    root, _ = tables
    empty = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, empty, root)
        assert left.collect() == [] and (left.columns == empty.columns or name == "mixture")


def test_lines_of_long_documents_take_linear_time(spark, tables):
    root, _ = tables

    def seconds(lines: int) -> float:
        text = "\n".join(f"line {i} of a long text" for i in range(lines))
        docs = spark.createDataFrame([(1, text), (2, f"{text}\none more")], "doc_id long, text string")
        start = time.perf_counter()
        kept = corpus_pipeline.cut_repeated_lines(spark, docs, root).select(F.length("text").alias("n"), "doc_id").collect()
        assert {r.doc_id: r.n for r in kept} == {1: len(text), 2: len("one more")}
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(16_000) < 16 * max(seconds(1000), 1.0)
