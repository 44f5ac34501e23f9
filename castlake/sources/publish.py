"""Write a set of updated tables together under one fresh folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.sources.workspace import run_dir


def publish_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write every table of one change under ``<run>/<name>``; returns the paths.

    All tables of a change land in the same new folder, which becomes visible
    to readers only when the caller points them at it, so a change is never
    half applied.
    """
    base = run_dir(spark, job)
    paths = {}
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
