"""Sharding documents so that all shards hold almost equally many bytes.

Documents with equal texts form a group and share a shard.  Groups are balanced
by Karmarkar-Karp differencing: the two partial partitions whose sums differ
most are put on top of each other, the heaviest part of one on the lightest of
the other, until one partition is left.

Differencing needs all sizes in one place, so it works on a bounded number of
items: a group above a small share of all bytes is an item of its own, smaller
groups are first summed into a fixed number of items by hash.  At most
``2 * shards * FINENESS`` sums leave the executors, whatever the number of
documents; texts and ids never do.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.staging import stored

FINENESS = 1024  # items per shard: an item of several groups holds about 1/1024 of a shard
ROW_BYTES = 16  # what a row takes beside its text
SLOT_ROWS = 20_000  # rows of a shard that are numbered in one task


def balanced_parts(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part (from 0) of each item, so that the parts' sums are almost equal."""
    sizes = np.asarray(sizes, float)
    if parts == 1 or not len(sizes):
        return np.zeros(len(sizes), int)
    # A partition is its parts' sums in falling order, less the smallest. Item i starts as partition i.
    sums = {i: np.concatenate([[s], np.zeros(parts - 1)]) for i, s in enumerate(sizes)}
    heap = [(-s, i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        sums[node := len(sizes) + len(merges)] = both - both[-1]
        merges.append((a, b, order))
        heapq.heappush(heap, (both[-1] - both[0], node))
    # Back from the last partition: which part each place of the merged partitions went to.
    places = {heap[0][1]: np.arange(parts)}
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        own = np.empty(parts, int)
        own[order] = places.pop(node)
        places[a], places[b] = own, own[::-1]
    return np.array([places[i][0] for i in range(len(sizes))])


def shards_of_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item.  Items above an equal share get shards of their own first."""
    sizes, shard = np.asarray(sizes, float), np.full(len(sizes), -1)
    free = shards
    for item in np.argsort(-sizes, kind="stable"):
        if free == 1 or sizes[item] * free < sizes[shard < 0].sum():
            break
        free -= 1
        shard[item] = free
    rest = shard < 0
    shard[rest] = balanced_parts(sizes[rest], free)
    return shard


def _text(text: str):
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def with_shards(docs: DataFrame, shards: int, text: str = "text", shard: str = "shard") -> DataFrame:
    """``docs`` with the column ``shard`` (0 to ``shards`` - 1, replaced if it exists).

    A row counts its text's UTF-8 bytes plus ``ROW_BYTES``; equal texts, and
    null and empty ones, go to the same shard.  A group above an equal share
    has a shard to itself.  Rows keep their place: both joins broadcast a
    bounded number of rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    items = shards * FINENESS
    size = F.octet_length(_text(text)) + F.lit(ROW_BYTES)
    groups = stored(docs.groupBy(F.xxhash64(_text(text)).alias("group")).agg(F.sum(size.cast("long")).alias("size")),
                    "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > F.lit(total / items)
    sums = (
        groups.where(large).select(F.lit(True).alias("own"), F.col("group").alias("id"), "size")
        .union(groups.where(~large).groupBy(F.lit(False).alias("own"), F.pmod("group", F.lit(items)).alias("id")).agg(F.sum("size")))
        .toPandas().sort_values(["size", "own", "id"], ascending=False)
    )
    sums["shard"] = shards_of_items(sums["size"].to_numpy(), shards)
    spark = docs.sparkSession
    table = lambda rows, name: F.broadcast(spark.createDataFrame(
        [(int(i), int(s)) for i, s in zip(rows["id"], rows["shard"])], f"_{name} long, _{name}_shard int"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != shard]
    return (
        docs.withColumn("_hash", F.xxhash64(_text(text)))
        .join(table(sums[sums["own"]], "group"), F.col("_hash") == F.col("_group"), "left")
        .join(table(sums[~sums["own"]], "item"), F.pmod("_hash", F.lit(items)) == F.col("_item"), "left")
        .select(*columns, F.coalesce("_group_shard", "_item_shard").alias(shard))
    )


def shard_listing(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row and its place there: ``key``, size, text_crc32, shard, slot.

    Slots count from 0 without gaps, in an order that only the rows decide.
    Null keys and texts are listed like others, repeated rows once each.
    """
    rows = with_shards(docs.select(F.col(key).alias("key"), _text(text).alias("text")), shards).select(
        "key", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "shard", F.xxhash64("key", "text").alias("row"))
    rows = stored(rows, "shard-rows")
    # A shard may hold a third of all rows: it is numbered in stretches of bounded size.
    stretches = max(1, -(-rows.count() // SLOT_ROWS))
    rows = rows.withColumn("stretch", F.pmod("row", F.lit(stretches)))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("row", "key", "size"))
    return rows.withColumn("place", place).join(starts, ["shard", "stretch"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text",
                 file_rows: int = 100_000) -> None:
    """Write ``docs`` to a new folder ``path``, a folder ``shard=<n>`` each, in files of about ``file_rows`` rows."""
    files = max(1, -(-docs.count() // file_rows))
    place = F.pmod(F.xxhash64(key, text), F.lit(files))  # a shard that holds most rows is written by many tasks
    with_shards(docs, shards, text).repartition("shard", place).write.partitionBy("shard").parquet(path)
