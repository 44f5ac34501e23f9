"""Behaviour that only shows on large tables, long values or missing data."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from castlake.functions.ordering import with_position
from castlake.functions.text import parse_string_array
from castlake.operators import silver
from castlake.plans import pipeline


def test_positions_of_many_wide_rows(spark):
    rows = spark.range(1_000_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("name"))
    placed = with_position(rows, [F.col("name"), F.col("id")])
    n, distinct, high = placed.agg(F.count("*"), F.countDistinct("position"), F.max("position")).first()
    assert (n, distinct, high) == (1_000_000,) * 3
    first = placed.where("position <= 5").orderBy("position").select("name")
    assert first.collect() == rows.orderBy("name", "id").limit(5).select("name").collect()


def test_long_and_invalid_id_lists(spark):
    ids = [f"id-{i}" for i in range(10_000)]
    values = [json.dumps(ids), '["a", "b\\"c"]', "[]", '["a", null]', '["a", 1]', "[null]", '{"a": 1}', '["a"', "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r[0]: r[1] for r in rows.select("i", parse_string_array(F.col("v"))).collect()}
    assert got[0] == ids and got[1] == ["a", 'b"c'] and got[2] == []
    assert all(got[i] is None for i in range(3, 10))


def test_stored_rule_counts_match_the_report(spark, sf_small):
    report = {tuple(r) for r in pipeline.expectation_report(spark, sf_small).collect() if r.table_name == "playback_events"}
    path = pipeline.build_silver_playback(spark, sf_small).inputFiles()[0].split("/event_date=")[0]
    assert {tuple(r) for r in spark.read.parquet(f"{path}_expectations").collect()} == report


def test_latest_wins_sorts_a_bounded_number_of_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(silver, "TASK_ROWS", 500, raising=False)
    monkeypatch.setattr(silver, "MANY_COPIES", 1000, raising=False)
    # Made-up deliveries: 10,000 keys that come twice, and one key that comes 5,000 times.
    rows = spark.range(25_000).select(
        F.when(F.col("id") < 20_000, F.col("id") % 10_000).alias("key"), F.col("id").alias("_ingested_at"), F.lit("f").alias("_source_file"))
    kept = silver.latest_wins(rows, [F.col("key")], ["key"]).withColumn("task", F.spark_partition_id()).collect()
    assert {r.key: r._ingested_at for r in kept} == {k: k + 10_000 for k in range(10_000)} | {None: 24_999}
    assert len(kept) == 10_001
    assert max(Counter(r.task for r in kept).values()) < 500
