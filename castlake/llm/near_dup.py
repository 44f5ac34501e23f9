"""Groups of near-duplicate documents, found with bottom-k sketches.

One hash function orders all word shingles; a document's sketch is its ``KEPT``
smallest hashes.  Documents of which 80% of the shingles agree share most of
their sketches, so at least one of the rarer retained values: inverted lists
of those values bring all candidates together.  Inside a list's group the
sketches' overlap filters pairs, and full shingle sets confirm every link.

Documents with the same set are one node from the start, and a group is walked
from document to document, comparing each only with those not yet reached: a
thousand copies of one text take about a thousand comparisons, not a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.components import components
from castlake.llm.scan import _mix, shingle_set, words_by_row
from castlake.llm.staging import stored

KEPT = 32
# Sketches of 32 values share 25.6 values on average at 80% similarity; fewer than 12 has a chance below 1e-6.
SHARED = 12
BLOCK_ROWS = 2048
SKETCH = "struct<n:bigint,h1:bigint,h2:bigint,low:array<bigint>>"


def _sketch_udf(words: int):
    kind = pa.struct([("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("low", pa.list_(pa.int64()))])

    @F.arrow_udf(SKETCH)
    def sketch(column: pa.Array) -> pa.Array:
        n, sums, low = [], [], []
        for hashes in words_by_row(column, fold=True):
            s = shingle_set(hashes, words)
            n.append(len(s))
            sums.append((_mix(s).sum(dtype=np.uint64), _mix(~s).sum(dtype=np.uint64)))
            low.append(s[:KEPT])
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in low])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *low]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], fields=list(kind))

    return sketch


def linked_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int, exact: bool) -> np.ndarray:
    """For each document the first member of its group.

    ``sets`` are sorted shingle hashes, of which the first ``KEPT`` are the
    sketch; ``sizes`` are the sizes of the full sets.  Sketches that share too
    little rule a link out; with ``exact`` the full sets then decide.
    """
    held = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(held)[:-1]])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    low = np.concatenate([place[a:a + min(n, KEPT)] for a, n in zip(starts, held)])
    low_starts = np.concatenate([[0], np.cumsum(np.minimum(held, KEPT))[:-1]])
    enough = np.minimum(SHARED, -(-sizes * percent // 100))
    root, open_ = np.full(len(sets), -1), np.ones(len(sets), bool)
    mark = np.zeros(len(values), np.int32)
    for first in range(len(sets)):
        if not open_[first]:
            continue
        open_[first], queue = False, [first]
        while queue:
            u = queue.pop()
            root[u] = first
            if not open_.any():
                continue
            own = place[starts[u]:starts[u] + held[u]]
            mark[own[:KEPT]] = 1
            close = open_ & (np.add.reduceat(mark[low], low_starts) >= np.maximum(enough, enough[u]))
            if exact and close.any():
                mark[own] = 1
                both = np.add.reduceat(mark[place], starts)
                close &= 100 * both >= percent * (sizes + sizes[u] - both)
            mark[own] = 0
            open_ &= ~close
            queue.extend(np.flatnonzero(close))
    return root


def _sketch_groups(batch: pa.RecordBatch, words: int, percent: int) -> np.ndarray:
    low = batch.column("low")
    values = low.flatten().to_numpy().view(np.uint64)
    sets = np.split(values, np.cumsum(low.value_lengths().to_numpy())[:-1])
    return linked_groups(sets, batch.column("n").to_numpy(), percent, exact=False)


def _text_groups(batch: pa.RecordBatch, words: int, percent: int) -> np.ndarray:
    sets = [shingle_set(w, words) for w in words_by_row(batch.column("text"), fold=True)]
    return linked_groups(sets, np.array([len(s) for s in sets]), percent, exact=True)


def _by_task(compare, words: int, percent: int):
    """Applies ``compare`` to the documents of each task, which come sorted by (pivot, block)."""

    def group(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(parts)
        ids, first = np.unique(batch.column("row").to_numpy(), return_index=True)
        root = compare(batch.take(pa.array(first)), words, percent)
        pivot, block = batch.column("pivot")[0].as_py(), batch.column("block")[0].as_py()
        own = root == root[np.searchsorted(ids, pivot)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), pivot)), pa.array(np.full(len(ids), block)), pa.array(ids),
             pa.array(np.where(own, pivot, ids[root]))], names=["pivot", "block", "row", "root"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            pivots, blocks = (batch.column(c).to_numpy() for c in ("pivot", "block"))
            if not len(pivots):
                continue
            change = np.flatnonzero((np.diff(pivots) != 0) | (np.diff(blocks) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(pivots)]):
                if held and (pivots[a], blocks[a]) != now:
                    yield group(held)
                    held = []
                now = (pivots[a], blocks[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield group(held)

    return link


def compared(members: DataFrame, content: DataFrame, compare, words: int, percent: int) -> DataFrame:
    """Links (row, root) between the members (pivot, row) of each pivot's group.

    ``content`` has row and what ``compare`` looks at.  A large group is dealt
    into blocks, each with the pivot.  What a block doesn't link to the pivot
    then visits the other blocks, so every pair is covered.
    """
    sizes = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    own = members.join(sizes, "pivot").select("pivot", "row", F.pmod(F.xxhash64("row"), "blocks").alias("block"))
    tasks = own.union(sizes.select("pivot", F.col("pivot").alias("row"), every)).distinct()

    def links(tasks: DataFrame) -> DataFrame:
        placed = content.join(tasks, "row").repartition("pivot", "block").sortWithinPartitions("pivot", "block")
        return stored(placed.mapInArrow(_by_task(compare, words, percent), "pivot long, block long, row long, root long"), "links")

    found = links(tasks)
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return found.select("row", "root")
    # Visitors go in parties of a block's size, and each party meets each block in a task of its own.
    visitors = found.where("root <> pivot").select("pivot", "row").join(large, "pivot")
    parties = visitors.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parties"))
    meeting = (F.col("block") * F.col("parties") + F.col("party")).alias("block")
    visits = visitors.select("pivot", "row", every).join(parties, "pivot").withColumn(
        "party", F.pmod(F.xxhash64("row"), "parties"))
    hosts = tasks.join(parties, "pivot").withColumn("party", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parties") - 1)))
    more = links(visits.select("pivot", "row", meeting).union(hosts.select("pivot", "row", meeting)).distinct())
    return found.select("row", "root").union(more.select("row", "root"))


def candidate_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Pivot and member rows: any two similar documents have a pivot in common.

    Values are ranked by how many sketches retain them.  Two sketches with
    ``s`` shared values agree in one of the ``size - s + 1`` rarest of each.
    """
    held = nodes.select("row", "n", F.size("low").alias("size"), F.explode("low").alias("value"))
    common = held.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    enough = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))
    rare = (
        held.join(common, "value").groupBy("row", "n", "size")
        .agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("values"))
        # Values that no other sketch retains are the rarest and need no list.
        .withColumn("take", (F.size("values") - enough + 1).cast("int")).where("take > 0")
        .select("row", F.explode(F.slice("values", F.lit(1), F.col("take"))).alias("v")).select("row", "v.value")
    )
    rare = stored(rare, "inverted-lists")
    lists = rare.groupBy("value").agg(F.min("row").alias("pivot"), F.count(F.lit(1)).alias("df")).where("df > 1")
    return rare.join(lists, "value").select("pivot", "row").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row: ``key``, row (hash of key and text), n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles (A-Z as
    a-z) are ``percent`` similar or more; ``component_id`` is the smallest key
    of all documents linked directly or through others, and ``kept`` marks the
    document with that key.  Texts without words have no shingles and no links.
    A null key is smaller than none: it names a group only if nothing else does.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
                  .select("key", "row", _sketch_udf(words)("text").alias("s")).select("key", "row", "s.*"), "sketches")
    nodes = rows.where("n > 0").groupBy("h1", "h2", "n").agg(F.min(F.struct("row", "low")).alias("r"))
    nodes = stored(nodes.select("h1", "h2", "n", "r.row", "r.low"), "distinct-sketches")
    members = stored(candidate_groups(nodes, percent), "candidates")
    # Only documents whose sketches agree with another's are read again.
    likely = compared(members, nodes.select("row", "n", "low"), _sketch_groups, words, percent).distinct()
    likely = likely.join(likely.where("row <> root").select("root").distinct(), "root")
    likely = stored(likely.select(F.col("root").alias("pivot"), "row"), "likely-groups")
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    edges = compared(likely, texts, _text_groups, words, percent).select(F.col("row").alias("a"), F.col("root").alias("b"))
    groups = components(edges.distinct()).select(F.col("a").alias("node"), F.col("b").alias("root"))
    root = nodes.select("h1", "h2", "n", F.col("row").alias("node")).join(groups, "node", "left").select(
        "h1", "h2", "n", F.coalesce("root", "node").alias("root"))
    named = rows.select("key", "row", "h1", "h2", "n").join(root, ["h1", "h2", "n"], "left").withColumn(
        "root", F.coalesce("root", "row"))
    names = named.groupBy("root").agg(F.min("key").alias("component_id"))
    return named.join(names, "root").select(
        F.col("key").alias(key), "row", F.col("n").alias("n_shingles"), "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest key.

    Documents without words are not compared and stay; of rows that agree in
    key and text one stays.
    """
    kept = near_duplicates(docs, key, text, **options).where("kept").select(F.col("row").alias("_row")).distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
                       F.xxhash64(key, text).alias("_row"))
    return rows.join(kept, "_row").dropDuplicates(["_row"]).select(
        *(F.col(f"_doc.`{c}`").alias(c) for c in docs.columns))
