"""Empty tables, nulls, repeated rows and clashing column names in every corpus operator."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from castlake.llm import archives, decontaminate, line_dedup, mixing, near_dup, privacy, quality, substrings, vectors
from castlake.llm.main_text import main_text_column

# Columns named like those that the operators use themselves.
SCHEMA = ("doc_id long, text string, source string, row string, key string, value int, size long, lines string, "
          "block int, `a.b` string")
PASSAGE = "\n".join(f"line {i} of a passage that several documents share, word for word" for i in range(6))
MAIL = "write to made.up@example.org today"  # made up for the test
TEXTS = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (None, PASSAGE), (3, None), (4, ""), (5, " \n\t "), (None, None), (6, MAIL)]


def _model():
    good = quality.text_features(pa.array(["Plain words in a calm sentence.", "Another one, as calm."]))
    return quality.fit_pairs(good, good + 1.0)


def _items(docs):
    return docs.sparkSession.createDataFrame(
        [(1, "line 3 of a passage that several documents share"), (2, None), (None, "no id")], "item_id long, text string")


KEEP_ALL = {
    "lines": line_dedup.drop_repeated_lines,
    "groups": near_dup.near_duplicates,
    "passages": substrings.drop_repeated_passages,
    "shares": mixing.mix_assignment,
    "spans": privacy.personal_spans,
    "sanitised": privacy.sanitise,
    "scores": lambda docs: docs.select("doc_id", quality.quality_score(_model(), F.col("text")).alias("score")),
    "main text": lambda docs: docs.select("doc_id", main_text_column(F.col("text")).alias("main")),
    "archive": lambda docs: archives.archive_pages(docs, "doc_id", "source", "text"),
}
KEEP_SOME = {
    "near duplicates": near_dup.drop_near_duplicates,
    "mixture": mixing.mix_sources,
    "benchmarks": lambda docs: decontaminate.drop_contaminated(docs, _items(docs)),
}


@pytest.fixture()
def odd(spark):
    rows = [(i, t, None if i == 2 else "web", "r", "k", 1, 2, "l", 3, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", [*KEEP_ALL, *KEEP_SOME])
def test_empty_table(spark, name):
    assert (KEEP_ALL | KEEP_SOME)[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", KEEP_ALL)
def test_every_row_has_a_result(odd, name):
    assert len(KEEP_ALL[name](odd).collect()) == len(TEXTS)


def test_near_duplicates_and_leaks_go_and_columns_stay(odd):
    kept = near_dup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == [(0, ""), (1, PASSAGE), (3, ""), (4, ""), (5, " \n\t "), (6, MAIL)]
    clean = decontaminate.drop_contaminated(odd, _items(odd))
    assert clean.columns == odd.columns
    assert clean.where(F.col("text") == PASSAGE).count() == 0 and clean.count() == 5


def test_repeated_rows_are_cut_alike(odd):
    cut = {(r.doc_id, r.n_removed, r.kept.decode()) for r in substrings.drop_repeated_passages(odd).where("n_bytes > 100").collect()}
    assert cut == {(1, len(PASSAGE), ""), (2, len(PASSAGE), ""), (None, len(PASSAGE), "")}


def test_vectors_that_take_no_part_and_ties(spark):
    schema = "vec_id long, embedding array<float>, id string, cell int, score int"
    vector = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, []),
              (7, [float("nan"), 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", 1, 1) for i, v in vector], schema)
    found = vectors.nearest_vectors(table, table.where("vec_id = 0"), k=20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 9, -1.0)]
    assert vectors.nearest_vectors(table.where("false"), table.where("false")).collect() == []
