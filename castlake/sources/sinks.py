"""Table writes shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: str | None = None, cluster_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as snappy Parquet.

    With ``partition_by`` the table gets hive-style folders; rows are first
    range-partitioned on the partition column plus ``cluster_by`` so each
    task writes one or two folders and a busy day is still split over many
    tasks (a plain hash on the day would put a whole day in one task).
    """
    writer_df = df
    if partition_by is not None:
        keys = [F.col(partition_by)] + [F.col(c) for c in (cluster_by or [])]
        writer_df = df.repartitionByRange(*keys)
    writer = writer_df.write.mode("overwrite").option("compression", "snappy")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
