"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from castlake.sources.workspace import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a reread instead
    of the whole lineage, and Spark plans them with the table's real size.
    """
    path = f"{run_dir(df.sparkSession, name)}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
