"""Small hand-made rows for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def texts(spark):
    """Documents from a list of texts, with ids from 0."""

    def build(values, start: int = 0):
        return spark.createDataFrame([(i, v) for i, v in enumerate(values, start)], "doc_id long, text string")

    return build
