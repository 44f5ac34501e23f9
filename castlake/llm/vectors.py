"""Nearest vectors by inner product, found by counting hash collisions.

Each hash function is a single random projection, kept as a sorted array.  A
query opens a window around its own value in every array and widens all windows
together (virtual rehashing).  Vectors that fall into the windows of enough
functions are candidates; the exact inner product ranks them.

Vectors are dealt into cells of bounded size, each with arrays of its own, and
the queries visit every cell.  One extra coordinate makes all vectors of a cell
equally long, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 8192
QUERY_ROWS = 32768
PROJECTIONS = 64
# Share of the projections in which a candidate must collide with the query.
COLLISIONS = 0.7
# Windows widen until this share of a cell, and at least so many vectors, are candidates; smaller cells are
# searched whole.  In a small cell the nearest vectors lie further off, so that a share alone misses many of them.
VERIFIED, LEAST = 0.15, 1000
# The first half width of the windows, for vectors of length 1, and how it grows.
RADIUS, GROWTH, STEPS = 1.0, 1.12, 30


def directions(parts: int, count: int, seed: int) -> np.ndarray:
    """Random projections as columns, as long as normal ones and at right angles in groups of ``parts``.

    Projections at right angles repeat nothing of each other, so fewer of them tell near from far.
    """
    rng = np.random.default_rng(seed)
    turned = [np.linalg.qr(rng.standard_normal((parts, parts)))[0] for _ in range(-(-count // parts))]
    return np.concatenate(turned, axis=1)[:, :count] * np.sqrt(parts)


class CollisionIndex:
    """Sorted projections of the vectors of one cell."""

    def __init__(self, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 5):
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = float(np.sqrt(squares.max()))
        if not self.length or not np.isfinite(self.length):
            self.length = 1.0
        unit = self.vectors / self.length
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", unit, unit)))
        self.planes = directions(vectors.shape[1] + 1, projections, seed)
        values = np.column_stack([unit, rest]) @ self.planes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(values, axis=0).T.copy()

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the places of the vectors that collide often enough."""
        rows, functions = len(self.vectors), len(self.sorted)
        enough = min(rows, max(LEAST, 8 * wanted, int(VERIFIED * rows)))
        if enough == rows:
            yield from (np.arange(rows) for _ in queries)
            return
        top = np.abs(queries).max(axis=1, keepdims=True)
        scaled = queries / top
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        centre = unit @ self.planes[:-1]
        needed, widths = int(np.ceil(COLLISIONS * functions)), []

        def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
            # The windows of all queries, found together when the first query needs them.
            if step == len(widths):
                radius = RADIUS * GROWTH ** step
                widths.append(tuple(np.column_stack([
                    np.searchsorted(v, c + way * radius) for v, c in zip(self.sorted, centre.T)]) for way in (-1, 1)))
            return widths[step]

        for query in range(len(centre)):
            counts, last = np.zeros(rows, np.int64), None
            for step in range(STEPS):
                low, high = (w[query] for w in windows(step))
                # Only what the wider windows add is counted.
                parts = [o[a:b] for o, a, b in zip(self.order, low, high if last is None else last[0])]
                if last is not None:
                    parts += [o[a:b] for o, a, b in zip(self.order, last[1], high)]
                counts += np.bincount(np.concatenate(parts), minlength=rows)
                found, last = np.flatnonzero(counts >= needed), (low, high)
                if len(found) >= enough:
                    break
            yield found if len(found) >= enough else np.arange(rows)

    def nearest(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """Query id, vector id and inner product of each query's ``k`` nearest in this cell."""
        queries = queries.astype(np.float64)
        for query_id, query, found in zip(query_ids, queries, self.candidates(queries, k + 1)):
            found = found[ids[found] != query_id]
            scores = (self.vectors[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -scores))[:k]
            yield np.full(len(best), query_id), ids[found][best], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Distinct (id, vector) rows without null, zero or non-finite vectors."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad)).distinct()


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product to each of ``queries``.

    Returns query_id, rank (from 1), the neighbour's ``key`` and score, ties by
    smaller key.  A vector is not its own neighbour.  Vectors that are null,
    zero or hold null or non-finite parts take no part, nor do rows without a
    key; repeated rows count once.  Vectors of different lengths never meet.
    """
    base, asked = usable_vectors(table, key, vector), usable_vectors(queries, key, vector)
    cells, groups = max(1, -(-base.count() // CELL_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["parts", "cell", "group"]
    base = base.withColumn("parts", F.size("vector")).withColumn("cell", place(cells)).withColumn("group", every(groups))
    asked = asked.withColumn("parts", F.size("vector")).withColumn("group", place(groups)).withColumn("cell", every(cells))

    def search(own: pa.Table, visitors: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(visitors):
            index = CollisionIndex(_matrix(own))
            found = list(index.nearest(own.column("id").to_numpy(), visitors.column("id").to_numpy(), _matrix(visitors), k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    near = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
