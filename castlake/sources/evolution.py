"""Additive schema evolution: older files lack columns added later.

Files are read together with ``mergeSchema``; a column missing from a file
reads as null and then takes its declared default (the value an
``ADD COLUMN ... DEFAULT`` gives existing rows).  Columns given here are the
ones the catalog declares with a default, so a null in them means "absent".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns added to episode_clips after its first version, with their defaults.
CLIP_COLUMN_DEFAULTS = {
    "start_offset": 0.0,
    "end_offset": -1.0,
    "ab_test_group_id": None,
    "ab_test_variant_ids": None,
    "ab_test_group_name": None,
}


def with_default_columns(df: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Conform ``df`` to ``schema``: add missing columns, fill defaulted ones."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        value = F.col(f.name) if f.name in present else F.lit(None)
        if f.name in defaults and defaults[f.name] is not None:
            value = F.coalesce(value.cast(f.dataType), F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_evolving(spark: SparkSession, paths: list[str], schema: T.StructType, defaults: dict) -> DataFrame:
    """Read files written under different versions of a table's schema."""
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    return with_default_columns(merged, schema, defaults)
