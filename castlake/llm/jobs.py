"""The operators applied to the tables of one folder, each in one function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import archives, decontaminate, line_dedup, mixing, near_dup, privacy, quality, sharding, substrings, vectors, whitening
from castlake.llm.main_text import main_text_column
from castlake.llm.periodic_runs import periodic_runs


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    text = main_text_column(F.col("html"))
    return table(spark, root, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    mixed = mixing.mix_assignment(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance and place."""
    found = decontaminate.benchmark_matches(spark, F.col("text"), table(spark, root, "benchmark"))
    return table(spark, root, "documents").select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = table(spark, root, "embeddings")
    return vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=20)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document, with the words that give it away."""
    found = privacy.personal_spans(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in privacy.KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "terms")).alias("spans"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the line passages that earlier documents have."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    left = substrings.drop_repeated_passages(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC files by way of legacy volumes, and read back."""
    records = archives.archive_pages(table(spark, root, "pages"))
    revisit = F.col("record_type") == "revisit"
    return records.select(F.col("key").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                          "record_type", F.when(revisit, F.col("response_key")).alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_dup.near_duplicates(table(spark, root, "documents"), words=2).drop("row")


def held_out(key: Column) -> Column:
    """A quarter of the keys, never used for fitting."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.QualityModel:
    return quality.fit_quality(docs, table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from the labels that are not held out."""
    docs = table(spark, root, "documents")
    score = quality.quality_score(quality_model(spark, root, docs), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.CUT).cast("int"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of almost equally many bytes."""
    listing = sharding.shard_listing(table(spark, root, "documents"), shards=40)
    return listing.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Up to 32 whitened components of every usable embedding, one row each."""
    rows = table(spark, root, "embeddings")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    model = whitening.fit_whitening(rows, components=32)
    if model is None:
        return spark.createDataFrame([], schema)
    white = whitening.whitened(model, "embedding")
    parts = rows.select("vec_id", white.alias("w")).select(
        "vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained)), F.col("place"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each text repeats itself: number of runs, the longest one, digests of all runs and of the text without them.

    Of runs of equal length the first counts as the longest, then the one with
    the smallest period; without runs its columns are null.
    """
    found = docs.select(F.col(key).alias("key"), periodic_runs(text).alias("found")).select("key", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("key").alias(key), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
