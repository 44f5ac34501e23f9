"""Typed reads of the input tables.

A table lives either as ``<root>/<name>.parquet`` (one file or a folder of part
files) or as a folder ``<root>/<name>``.  Reads always use the declared schema,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from castlake.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog or event table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).assets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
