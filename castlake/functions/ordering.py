"""Global positions and ranks computed without funnelling rows into one task.

A window without ``partitionBy`` moves every row to a single task.  These
helpers instead range-partition on the sort key, number rows inside each range
and add the row count of all earlier ranges (a table with one row per
partition, so its size is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.sources.workspace import ensure_checkpoint_dir

_PID = "_range_pid"
RANGE_ROWS = 500_000  # about as many rows as one task sorts, where the number of rows is known


def _partitions(df: DataFrame, rows: int = 0) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), rows // RANGE_ROWS + 1)


def global_cumsum(
    df: DataFrame,
    order: list[Column],
    weight: Column,
    out: str,
    inclusive: bool = True,
    rows: int = 0,
) -> DataFrame:
    """Add ``out`` = running sum of ``weight`` over the total order ``order``.

    ``order`` should be a total order (end it with a unique column); rows with
    equal keys always land in the same range, so ties never straddle ranges.
    With the number of ``rows``, large tables get more ranges instead of larger ones.
    """
    ranges = _partitions(df, rows)
    ranged = df.withColumn("_w", weight).repartitionByRange(ranges, *order)
    # Range borders are sampled anew by every run of the plan; stored rows keep numbers and offsets on the same ones.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint()
    frame = Window.partitionBy(_PID).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # The window would put all ranges into the session's number of tasks.
    spread = ranged.repartition(ranges, _PID) if ranges > _partitions(df) else ranged
    local = spread.withColumn("_local", F.coalesce(F.sum("_w").over(frame), F.lit(0)))
    sizes = ranged.groupBy(_PID).agg(F.sum("_w").alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop(_PID, "_off", "_local", "_w")
    )


def with_position(df: DataFrame, order: list[Column], out: str = "position", rows: int = 0) -> DataFrame:
    """Add a 1-based int position in the total order ``order``."""
    return global_cumsum(df, order, F.lit(1), out, rows=rows).withColumn(out, F.col(out).cast("int"))


def with_rank_desc(df: DataFrame, score: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows with a larger ``score`` (SQL RANK).

    Counts rows per distinct score first, ranks the distinct scores, and joins
    the rank back on the score, so a score shared by many rows never has to be
    sorted in one task.
    """
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = global_cumsum(
        hist, [F.col(score).desc_nulls_last()], F.col("_cnt"), "_before", inclusive=False
    )
    ranked = ranked.select(score, (F.col("_before") + 1).cast("int").alias(out))
    return df.join(ranked, df[score].eqNullSafe(ranked[score]), "inner").drop(ranked[score])
