"""Date-partitioned landing layout and pruned date-range reads.

Feeds land as hive-style ``event_date=YYYY-MM-DD`` folders of snappy Parquet.
Reads of a date range filter on the partition column, so Spark lists and
opens only the folders inside the range (``PartitionFilters`` in the plan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.sources.schemas import TABLES


def land_by_date(feed_df: DataFrame, path: str) -> None:
    """Write rows unchanged into ``event_date`` folders; a rerun replaces the partitions it writes.

    Rows are range-partitioned on (event_date, timestamp) so one task writes
    one or two date folders and a busy day is still spread over tasks; a hash
    does the same for rows without a timestamp.
    """
    dated = feed_df.withColumn("event_date", F.to_date("timestamp"))
    (
        dated.repartitionByRange("event_date", "timestamp", F.xxhash64(*feed_df.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("event_date")
        .parquet(path)
    )


def landed_schema(feed: str) -> T.StructType:
    return T.StructType(TABLES[feed].fields + [T.StructField("event_date", T.DateType(), True)])


def read_landed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The landed feed with its ``event_date`` partition column."""
    return spark.read.schema(landed_schema(feed)).option("basePath", path).parquet(path)


def read_date_range(spark: SparkSession, path: str, feed: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose event_date lies in [start, end]; only those partitions are read."""
    return read_landed(spark, path, feed).filter(F.col("event_date").between(F.lit(start), F.lit(end)))


def partition_counts(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Rows per landed partition: table_name, event_date, rows."""
    return (
        read_landed(spark, path, feed)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("table_name"), "event_date", "rows")
    )
