"""Distributed positions and ranks equal a brute-force sort, including ties and nulls."""

import random

from pyspark.sql import functions as F

from castlake.functions.ordering import with_position, with_rank_desc


def test_position_and_rank_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 0, 1, 1, 2, 5, 5, 5, 9])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, score int").repartition(5)

    pos = with_position(df, [F.col("score").desc_nulls_last(), F.col("id").asc()])
    got = {r["id"]: r["position"] for r in pos.collect()}
    expected_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected_order)}

    ranked = with_rank_desc(df, "score")
    got_rank = {r["id"]: r["rank"] for r in ranked.collect()}
    for rid, score in rows:
        larger = sum(1 for _, s in rows if s is not None and (score is None or s > score))
        assert got_rank[rid] == larger + 1, (rid, score)


def test_empty_input(spark):
    df = spark.createDataFrame([], "id int, score int")
    assert with_position(df, [F.col("id")]).count() == 0
    assert with_rank_desc(df, "score").count() == 0
