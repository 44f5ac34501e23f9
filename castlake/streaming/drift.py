"""Bronze ingestion of files whose columns have drifted from the declared schema.

A Parquet stream needs one schema for all files, and a file of other types stops
it.  Here the stream only follows which files land.  Each batch groups its files
by their own schemas, reads every group as it is and brings it to the declared
columns; what doesn't fit is kept as text beside them.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.sources.conform import conform
from castlake.sources.schemas import TABLES
from castlake.sources.tableset import Change, TableSet

_FILES = "path string, modificationTime timestamp, length bigint, content binary"  # only the path is ever read


def _by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files in groups of equal columns and types, read from their footers."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    groups = defaultdict(list)
    for path in paths:
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, jvm.org.apache.hadoop.fs.Path(path))
        groups[footer.getFileMetaData().getSchema().toString()].append(path)
    return list(groups.values())


def read_drifted(spark: SparkSession, paths: list[str], feed: str) -> DataFrame:
    """The rows of landed files in the feed's declared columns, with ``_rescued_data`` for what doesn't fit."""
    parts = []
    for files in _by_schema(spark, paths):
        rows = conform(spark.read.parquet(*files), TABLES[feed])
        parts.append(rows.withColumns({
            "_ingested_at": F.coalesce("_ingested_at", F.current_timestamp().cast("timestamp_ntz")),
            "_source_file": F.coalesce("_source_file", F.col("_metadata.file_path"))}))
    return reduce(DataFrame.unionByName, parts)


def ingest_drifted(spark: SparkSession, landing_root: str, feed: str, tables: TableSet, files_per_batch: int = 1000) -> DataFrame:
    """Append the not yet ingested files of ``feed`` to its bronze table, exactly once, and return the table."""
    bronze = f"bronze_{feed}"

    def take(batch: DataFrame, number: int) -> None:
        if number <= tables.current().marks.get(bronze, -1):
            return
        paths = [r[0] for r in batch.collect()]  # at most ``files_per_batch`` names
        if paths:
            tables.commit({bronze: Change(read_drifted(spark, paths, feed), append=True)}, {bronze: number})

    files = (
        spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(files_per_batch)).load(f"{landing_root.rstrip('/')}/{feed}").select("path")
    )
    query = (files.writeStream.foreachBatch(take).option("checkpointLocation", f"{tables.base}/_checkpoints/{bronze}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read(bronze)
