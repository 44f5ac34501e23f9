"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept and is stored as
Parquet under the shared folder, so a run can be inspected stage by stage.
Null texts count as empty and null keys and sources as values of their own;
empty tables give an empty mixture, and columns beside the usual ones are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import decontaminate, jobs, line_dedup, mixing, near_dup, quality
from castlake.llm.staging import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = jobs.quality_model(spark, sf_dir, docs)
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.CUT)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line passages of earlier ones; those with nothing else go."""
    cut = line_dedup.drop_repeated_lines(docs, removed="_removed").where("_removed = 0 or text rlike '[^\\\\s]'").drop("_removed")
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_dup.drop_near_duplicates(docs, words=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of all sources by weight, dealt out over shards."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
