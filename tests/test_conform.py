"""Drifted rows are cast to the declared schema and what does not fit is kept aside."""

import json

from castlake.sources.conform import conform
from castlake.sources.schemas import AD_OPPORTUNITIES


def test_conform_casts_and_rescues(spark):
    # made-up drifted rows: numbers as text, one unreadable, a new column, a missing column
    df = spark.createDataFrame(
        [("2026-02-01 10:00:00", "s1", "v1", "US", "3", "2", "1", "2026-02-01 11:00:00", "f", "x"),
         ("2026-02-01 10:00:01", "s1", "v2", "US", "three", "2", None, "2026-02-01 11:00:00", "f", None)],
        "timestamp string, show_id string, video_id string, country string, opportunities string, "
        "filled string, unfilled string, _ingested_at string, _source_file string, extra string")
    out = conform(df.drop("filled"), AD_OPPORTUNITIES).collect()
    assert out[0].opportunities == 3 and out[0].filled is None and out[0].unfilled == 1
    assert json.loads(out[0]._rescued_data) == {"extra": "x"}
    assert out[1].opportunities is None and json.loads(out[1]._rescued_data) == {"opportunities": "three"}
    assert out[0].timestamp.year == 2026
