"""Schema evolution defaults and landing reruns on hand-made rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from castlake.sources import landing
from castlake.sources.evolution import CLIP_COLUMN_DEFAULTS, read_evolving
from castlake.sources.schemas import AD_OPPORTUNITIES, EPISODE_CLIPS

NOW = dt.datetime(2025, 6, 1)


def test_old_files_get_declared_defaults(spark):
    base = tempfile.mkdtemp(prefix="evolve-")
    spark.createDataFrame([("c1", "e1", "a1", "content", 0, NOW)],
                          "id string, episode_id string, asset_id string, clip_type string, order_index int, "
                          "created_at timestamp_ntz").write.parquet(f"{base}/v1")
    spark.createDataFrame([("c2", "e1", "a2", "ad", 1, NOW, 2.5, 9.0, "g", '["a2"]', "Test")],
                          EPISODE_CLIPS).write.parquet(f"{base}/v2")
    rows = {r.id: r for r in read_evolving(spark, [f"{base}/v1", f"{base}/v2"], EPISODE_CLIPS,
                                           CLIP_COLUMN_DEFAULTS).collect()}
    assert (rows["c1"].start_offset, rows["c1"].end_offset, rows["c1"].ab_test_group_id) == (0.0, -1.0, None)
    assert (rows["c2"].start_offset, rows["c2"].end_offset, rows["c2"].ab_test_group_name) == (2.5, 9.0, "Test")


def test_landing_rerun_replaces_partitions(spark):
    ts = dt.datetime(2026, 2, 1, 23, 59, 59)
    rows = [(ts, "s", "v", "US", 1, 1, 0, ts, "f"), (ts + dt.timedelta(seconds=2), "s", "v", "US", 1, 1, 0, ts, "f"),
            (None, "s", "v", "US", 1, 1, 0, ts, "f"), (None, "s", "v", "US", 1, 1, 0, ts, "f")]
    df = spark.createDataFrame(rows, AD_OPPORTUNITIES)
    path = tempfile.mkdtemp(prefix="land-") + "/ad_opportunities"
    landing.land_by_date(df, path)
    landing.land_by_date(df, path)
    counts = {r.event_date: r.rows for r in landing.partition_counts(spark, path, "ad_opportunities").collect()}
    assert counts == {dt.date(2026, 2, 1): 1, dt.date(2026, 2, 2): 1, None: 2}
    back = landing.read_landed(spark, path, "ad_opportunities").drop("event_date")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert landing.read_date_range(spark, path, "ad_opportunities", dt.date(2026, 2, 2), dt.date(2026, 2, 2)) \
        .filter(F.col("timestamp").isNotNull()).count() == 1
