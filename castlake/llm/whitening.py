"""Whitening embeddings: uncorrelated components of unit variance.

Vectors are put on a grid of ``1 / GRID``, so that counts, sums and products
over all rows are whole numbers: the covariance doesn't depend on the order in
which tasks add it up.  Its eigenvectors come from a fast single-precision
solve and are then corrected by matrix products in extended precision
(Ogita-Aishima): every round doubles the number of right digits.  Eigenvectors
whose eigenvalues lie too close for that are turned by a solve of their own
inside the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 64
LIMIT = 2 ** 20  # entries beyond this (as grid steps: 2**26) count as this, which keeps all products exact
EXACT = np.longdouble


def _slices(matrix: np.ndarray, bits: int, number: int = 4) -> list[np.ndarray]:
    """``matrix`` as a sum of doubles that hold ``bits`` binary digits each, relative to its largest entry."""
    found, rest = [], matrix.astype(EXACT)
    scale = EXACT(2) ** (bits - np.ceil(np.log2(np.abs(rest).max() or EXACT(1))))
    for i in range(number):
        step = scale * EXACT(2) ** (i * bits)
        found.append((np.rint(rest * step) / step).astype(float))
        rest = rest - found[-1]
    return found


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in extended precision from ordinary products, each of which is exact."""
    bits = (52 - int(np.ceil(np.log2(a.shape[1] + 1)))) // 2
    left, right = _slices(a, bits), _slices(b, bits)
    return sum((left[i] @ right[j]).astype(EXACT) for s in range(len(left) - 1, -1, -1) for i in range(s + 1) for j in [s - i])


def _rotate_cluster(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Eigenvectors inside the space that ``vectors`` span, from a solve relative to its own eigenvalues."""
    inner = _product(vectors.T, _product(matrix, vectors))
    inner = (inner + inner.T) / 2
    inner = inner - np.eye(len(inner), dtype=EXACT) * (np.trace(inner) / len(inner))
    top = np.abs(inner).max()
    if not top:
        return vectors
    return _product(vectors, np.linalg.eigh((inner / top).astype(float))[1])


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    matrix, width = matrix.astype(EXACT), len(matrix)
    top = np.abs(matrix).max() if width else 0
    if not top:
        return np.zeros(width), np.eye(width)
    scaled, one = matrix / top, np.eye(width, dtype=EXACT)
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(EXACT)
    norm, tiny = np.sqrt((scaled ** 2).sum()), max(float(np.finfo(EXACT).eps), 2.0 ** -75) * width
    for _ in range(rounds):
        skew = one - _product(vectors.T, vectors)
        turned = _product(vectors.T, _product(scaled, vectors))
        values = np.diag(turned) / (1 - np.diag(skew))
        rest = turned - np.diag(np.diag(turned))
        near = 2 * (np.sqrt((rest ** 2).sum()) + norm * np.sqrt((skew ** 2).sum()))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        change = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gap, 1), skew / 2)
        vectors = vectors + _product(vectors, change)
        # Runs of neighbouring eigenvalues that this round could not tell apart.
        order = np.argsort(-values, kind="stable")
        close = -np.diff(values[order]) <= near
        start = 0
        for end in range(1, width + 1):
            if end == width or not close[end - 1]:
                if end - start > 1 and near > tiny * norm:
                    vectors[:, order[start:end]] = _rotate_cluster(scaled, vectors[:, order[start:end]])
                start = end
        if np.abs(change).max() < 1e-17 and (apart.sum() == width * (width - 1) or near <= tiny * norm):
            break
    vectors = vectors + _product(vectors, one - _product(vectors.T, vectors)) / 2
    values = np.diag(_product(vectors.T, _product(scaled, vectors))) * top
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), vectors[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """A fitted basis.  ``centre`` is a whole grid step; ``sums`` are the grid vectors' sums less ``centre``."""

    rows: int
    centre: np.ndarray
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The share of all variance that each component holds."""
        return [float(v / self.trace) for v in self.values]

    def transform(self, grid: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened components of grid vectors, and each one's squared deviation from the mean times rows squared."""
        moved = grid - self.centre
        whitened = (moved - np.array([s / self.rows for s in self.sums])) @ (self.vectors / np.sqrt(self.values))
        reach = int(np.abs(moved).max(initial=0)) * self.rows + max(map(abs, self.sums), default=0)
        if reach * reach * grid.shape[1] < 2 ** 63:
            return whitened, ((moved * self.rows - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((moved.astype(object) * self.rows - np.array(self.sums, object)) ** 2).sum(axis=1)
        return whitened, [int(d) if d < 2 ** 63 else None for d in exact]


def _grid(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid vectors of the usable rows, and which rows those are: ``width`` finite entries."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == width)
    entries = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    usable = np.isfinite(entries).all(axis=1)  # a null entry reads as NaN
    return np.floor(np.clip(entries[usable], -LIMIT, LIMIT) * GRID).astype(np.int64), right[usable]


def _summed(table: DataFrame, vector: str, width: int, part) -> dict[int, list[int]]:
    """Sums over all rows of what ``part(grid vectors)`` gives: a few rows of ``width`` whole numbers per task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            grid, _ = _grid(batch.column(0), width)
            for first in range(0, len(grid), 1024):
                now = part(grid[first:first + 1024]).astype(object)
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "line": pa.array(range(len(total)), pa.int32()),
                "sums": pa.array([[str(x) for x in line] for line in total], pa.list_(pa.string()))})

    rows = table.select(F.col(vector).cast("array<double>").alias("vector")).mapInArrow(sums, "line int, sums array<string>")
    added = rows.select("line", F.posexplode("sums")).groupBy("line", "pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).collect()
    lines = {r["line"]: [0] * width for r in added}
    for r in added:
        lines[r["line"]][r["pos"]] = int(r["sum"])
    return lines


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all vectors without null or non-finite entries; None if there are none.

    Vectors of another length than the most common one take no part.  Components
    without variance can't be whitened and are left out, so there may be fewer
    than ``components``.  The driver sees sums only: width squared numbers.
    """
    entry = F.col(vector).cast("array<double>")
    good = (F.size(entry) > 0) & ~F.exists(entry, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    common = table.where(good).groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return None
    width, rows = common
    totals = np.array(_summed(table, vector, width, lambda g: g.sum(axis=0, keepdims=True))[0], object)
    centre = np.array([(2 * t + rows) // (2 * rows) for t in totals], np.int64)

    def products(grid: np.ndarray) -> np.ndarray:
        moved = (grid - centre).astype(float)
        if np.abs(moved).max(initial=0) ** 2 * len(moved) < 2 ** 53:
            return (moved.T @ moved).astype(np.int64)  # exact, as every partial sum is
        whole = (grid - centre).astype(object)
        return whole.T @ whole

    lines = _summed(table, vector, width, products)
    sums = np.array([int(t) - int(c) * rows for t, c in zip(totals, centre)], object)
    exact = np.array([lines[i] for i in range(width)], object) * rows - np.outer(sums, sums)
    covariance = np.array([[EXACT(str(x)) for x in line] for line in exact]) / EXACT(rows) / EXACT(rows)
    values, vectors = refined_eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > max(values[0], 0) * 1e-13)
    values, vectors = values[kept], vectors[:, kept]
    # The whitened vectors' covariance follows from the basis: they are a linear image of the vectors.
    image = (vectors / np.sqrt(values)).astype(EXACT)
    error = np.abs(_product(image.T, _product(covariance, image)) - np.eye(len(kept))).max(initial=0) if len(kept) else 0
    return Whitening(rows, centre, [int(s) for s in sums], values, vectors, float(np.trace(covariance)), float(error))


def whitened(model: Whitening, vector: str | Column) -> Column:
    """``struct<deviation long, whitened array<double>>`` per vector; null for those that take no part.

    ``deviation`` is the squared distance from the mean in grid steps, times the
    square of the number of rows; null if it needs more than 64 bits.
    """
    width = len(model.centre)
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("deviation long, whitened array<double>")
    def transform(column: pa.Array) -> pa.Array:
        grid, rows = _grid(column, width)
        components, deviations = model.transform(grid)
        size = components.shape[1]
        found = pa.StructArray.from_arrays([
            pa.array(deviations, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(grid) + 1) * size, pa.int32()), pa.array(components.ravel())),
        ], fields=list(kind))
        place = np.full(len(column), -1)
        place[rows] = np.arange(len(rows))
        return found.take(pa.array(place, mask=place < 0))

    return transform((F.col(vector) if isinstance(vector, str) else vector).cast("array<double>"))
