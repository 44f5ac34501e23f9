"""Silver is stored once per state of its feed."""

import shutil

from castlake.plans import pipeline


def test_silver_is_built_anew_when_the_feed_changes(spark, sf_small, tmp_path):
    feed = tmp_path / "playback_events"
    feed.mkdir()
    shutil.copyfile(f"{sf_small}/playback_events.parquet", feed / "a.parquet")
    first = pipeline.silver_playback(spark, str(tmp_path))
    assert pipeline.silver_playback(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    rows = first.count()
    spark.read.parquet(str(feed / "a.parquet")).limit(0).write.parquet(str(feed / "b"))
    again = pipeline.silver_playback(spark, str(tmp_path))
    assert again.inputFiles() != first.inputFiles() and again.count() == rows
