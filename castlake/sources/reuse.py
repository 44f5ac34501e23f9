"""Tables built from a feed once and read from storage while the feed stays the same."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castlake.sources.sinks import write_table
from castlake.sources.workspace import path_exists, run_dir

_WRITTEN: dict[tuple, tuple[str, StructType]] = {}  # what this process has written, by session, table and state of the feed


def _state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a feed's file or folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(hadoop)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(hadoop).getModificationTime()


def built_once(spark: SparkSession, feed_path: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build`` gives, written under the shared folder at first use.

    Later calls read the written table.  It is built anew when the feed's files
    have changed, in another session, or if the table has been removed.
    """
    key = (spark.sparkContext.applicationId, name, feed_path, *_state(spark, feed_path))
    if key not in _WRITTEN or not path_exists(spark, _WRITTEN[key][0]):
        table, path = build(), f"{run_dir(spark, 'silver')}/{name}"
        write_table(table, path)
        _WRITTEN[key] = path, table.schema
    path, schema = _WRITTEN[key]
    return spark.read.schema(schema).parquet(path)
