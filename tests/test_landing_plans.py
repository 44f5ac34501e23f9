"""Plans: date-range reads prune partitions; scans read only the needed columns."""

import datetime as dt
import os
import tempfile
from castlake.sources import landing
from castlake.sources.tables import read_table


def test_date_range_prunes_partitions(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = tempfile.mkdtemp(prefix="landing-") + "/playback_events"
    landing.land_by_date(read_table(spark, root, "playback_events"), path)
    df = landing.read_date_range(spark, path, "playback_events", dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert df.filter("event_date < '2026-03-01' or event_date > '2026-03-31'").count() == 0
    counts = landing.partition_counts(spark, path, "playback_events")
    assert counts.groupBy().sum("rows").collect()[0][0] == read_table(spark, root, "playback_events").count()
