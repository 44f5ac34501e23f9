"""Incremental silver playback: merge each bronze batch latest-wins.

Instead of rebuilding silver from all history, each micro-batch of new bronze
rows is merged into a stored table of per-key winners ("candidates"): the
winners of the batch and the stored winners of the same keys compete under
the same order as the full rebuild.  Candidates are the winning rows as
delivered (with lineage), which is what tie-breaks compare; silver is the
cleaned candidates that pass the drop rules, so a newer failing row still
removes its key.

The candidates table is partitioned by event_date, and a key always lives in
the partition of its own event date, so a batch rewrites only the dates it
touches (dynamic partition overwrite).  Merging is idempotent: replaying a
batch after a failure yields the same table, so a restart that re-runs the
last batch cannot merge it twice in effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators import silver
from castlake.operators.expectations import apply_rules
from castlake.sources.workspace import path_exists, remove_path

_CANDIDATE_DATE = "event_date"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def merge_batch(batch: DataFrame, candidates_path: str, staging_root: str) -> None:
    """Merge one batch of bronze playback rows into the candidates table."""
    spark = batch.sparkSession
    fresh = batch.withColumn(_CANDIDATE_DATE, F.to_date("timestamp"))
    stored = _stored(spark, candidates_path, fresh.schema)
    if stored is not None:
        # The dates a batch touches are few (bounded by the days of history),
        # so they are listed and pushed to the scan as a partition filter.
        dates = [r[0] for r in fresh.select(_CANDIDATE_DATE).distinct().collect()]
        known = [d for d in dates if d is not None]
        wanted = F.col(_CANDIDATE_DATE).isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            wanted = wanted | F.col(_CANDIDATE_DATE).isNull()
        previous = stored.filter(wanted).select(*fresh.columns)
        fresh = fresh.unionByName(previous)
    # Batch and stored rows compete once; a date's winners are then put together, so that it gets few files.
    merged = silver.playback_winners(fresh).hint("rebalance", _CANDIDATE_DATE)
    staged = f"{staging_root}/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(_CANDIDATE_DATE).parquet(staged)
    (
        spark.read.schema(fresh.schema).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_CANDIDATE_DATE)
        .parquet(candidates_path)
    )
    remove_path(spark, staged)  # this batch's own copy, no longer needed


def run_incremental(stream: DataFrame, candidates_path: str, staging_root: str, checkpoint: str) -> None:
    """Consume all available bronze batches of ``stream`` into the candidates table."""
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, _batch_id: merge_batch(batch, candidates_path, staging_root)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError("incremental silver merge failed") from query.exception()


def silver_from_candidates(candidates: DataFrame) -> DataFrame:
    """Silver playback from the merged table of winning delivered rows."""
    cleaned = silver.clean_playback(candidates.drop(_CANDIDATE_DATE))
    return apply_rules(cleaned, silver.PLAYBACK_RULES).select(*silver.SILVER_PLAYBACK_COLUMNS)
