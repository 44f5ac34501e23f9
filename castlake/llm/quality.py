"""Document quality scores learnt from preference pairs (Bradley-Terry).

A good document should score above a bad one.  The model is a weight vector
``w`` over text features; the chance that document *a* is preferred to *b* is
``sigmoid(w . (x_a - x_b))``.  Fitting minimises the logistic loss over all
(good, bad) pairs of labelled documents.  Documents of nearly equal score stand
in nearly the same relation to all others, so each pass adds them up by steps of
the score, and the pairs of steps stand for the pairs of documents.  The raw
scores are then placed on a 0-1 scale on which a fixed cut separates the share
of documents that the labels call bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.scan import slices, text_bytes, words_by_row
from castlake.sources.workspace import ensure_checkpoint_dir

CUT = 0.7
STEP, STEPS = 0.1, 256  # width of a score step, and steps on each side of 0
PARTS = 1000  # parts of a range in which scores are counted

# Byte classes counted per text: 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line feed,
# 6 sentence marks, 7 non-ASCII, 8 separators, 9 exclamation and question marks, 10 symbols.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 11, 12, 13, 32]] = 4
_CLASS[10] = 5
_CLASS[[ord(c) for c in ".,;:'\"()-"]] = 6
_CLASS[128:] = 7
_CLASS[[ord(c) for c in "|/\\<>[]{}_=~^"]] = 8
_CLASS[[ord(c) for c in "!?"]] = 9
_CLASS[[ord(c) for c in "#$%&*+@`"]] = 10
_CLASSES = 11

FEATURES = (
    "log_words", "upper", "digits", "lines", "marks", "separators", "exclamations", "symbols",
    "word_length", "repeated_words", "repeated_neighbours", "top_word", "has_text",
)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from its whole length (null: empty)."""
    raw, offsets = text_bytes(column)
    rows = len(offsets) - 1
    counts = np.zeros((rows, _CLASSES))
    for first, last in slices(offsets):
        part = _CLASS[raw[offsets[first]:offsets[last]]].astype(np.int64)
        part += np.repeat(np.arange(last - first) * _CLASSES, np.diff(offsets[first:last + 1]))
        counts[first:last] = np.bincount(part, minlength=(last - first) * _CLASSES).reshape(-1, _CLASSES)
    words = np.zeros((rows, 4))
    for i, hashes in enumerate(words_by_row(column)):
        if n := len(hashes):
            _, times = np.unique(hashes, return_counts=True)
            # Long texts repeat common words anyway: distinct words are held against a growth of n^0.75.
            words[i] = (n, min(1.0, len(times) / n ** 0.75),
                        np.count_nonzero(hashes[1:] == hashes[:-1]) / n, times.max() / n if n > 5 else 0)
    n, letters = np.maximum(words[:, 0], 1), np.maximum(counts.sum(axis=1) - counts[:, 4] - counts[:, 5], 1)
    share = lambda k: np.sqrt(counts[:, k] / letters)
    return np.column_stack([
        np.log1p(words[:, 0]), share(2), share(3), np.minimum(counts[:, 5] / n, 1), share(6), share(8), share(9),
        share(10), np.minimum(letters / n, 30) / 10, 1 - words[:, 1], words[:, 2], words[:, 3], words[:, 0] > 0,
    ]).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranking and its place on the 0-1 scale."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights
        x = np.clip((z - self.threshold) * self.slope + np.log(CUT / (1 - CUT)), -500, 500)
        return 1 / (1 + np.exp(-x))


def _by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums of ``values`` (one row each) for every distinct key."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(values[order], first)


def _moments(x: np.ndarray, good: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number, sum and sum of products of the features, by label and step of the score."""
    steps = np.clip(np.rint(x @ w / STEP), -STEPS, STEPS - 1).astype(int) + STEPS
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return _by_key(2 * steps + good, np.column_stack([np.ones(len(x)), x, products]))


def _fit(total: Callable, ridge: float = 1e-3) -> QualityModel:
    """Fit by Newton steps; ``total(part)`` adds up by key what ``part(features, labels)`` gives for all rows.

    With only one kind of label there are no pairs: every text then gets the
    same score, on the side that the labels name.
    """
    width = len(FEATURES)
    split = lambda v: (v[:, 0], v[:, 1:width + 1], v[:, width + 1:].reshape(-1, width, width))
    kinds, sums = total(lambda x, good: _moments(x, good, np.zeros(width)))
    if len(kinds) < 2:
        side = 1.0 if not len(kinds) or kinds[0] % 2 else -1.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -side, 1.0)
    n, x, xx = split(sums)
    rows, bad = int(n.sum()), int(n[kinds % 2 == 0].sum())
    centre = x.sum(axis=0) / rows
    scale = np.sqrt(np.maximum(np.diagonal(xx.sum(axis=0)) / rows - centre ** 2, 0))
    scale[scale < 1e-6] = 1.0
    fitted = lambda x: np.clip((x - centre) / scale, -8, 8)
    w = np.zeros(width)
    for _ in range(20):
        keys, sums = total(lambda x, good, w=w: _moments(fitted(x), good, w))
        (n, x, xx), (m, y, yy) = split(sums[keys % 2 == 1]), split(sums[keys % 2 == 0])
        p = 1 / (1 + np.exp(np.clip((x @ w / n)[:, None] - (y @ w / m)[None, :], -500, 500)))
        q, pairs = p * (1 - p), n.sum() * m.sum()
        gradient = ((p @ m) @ x - (n @ p) @ y) / pairs - ridge * w
        cross = x.T @ q @ y
        hessian = (np.tensordot(q @ m, xx, 1) + np.tensordot(n @ q, yy, 1) - cross - cross.T) / pairs + ridge * np.eye(width)
        step = np.linalg.solve(hessian, gradient)
        w = w + step / max(1.0, np.linalg.norm(step) / 5)
        if np.linalg.norm(step) < 1e-3:
            break
    w = np.round(w, 9)  # sums in another order give the same model
    cut = min(bad, rows - 1)  # the quantile that the labels call bad
    threshold = np.mean(_ranked(total, lambda x: fitted(x) @ w, (cut, cut + 1), 8 * np.abs(w).sum() + 1))
    _, sums = total(lambda x, good: (np.zeros(1, int), np.array([[(z := fitted(x) @ w).sum(), z @ z]])))
    spread = np.sqrt(max(sums[0, 1] / rows - (sums[0, 0] / rows) ** 2, 0))
    return QualityModel(centre, scale, w, float(threshold), float(2.0 / (spread if spread > 1e-9 else 1.0)))


def _ranked(total: Callable, score: Callable, ranks: tuple[int, ...], limit: float) -> list[float]:
    """The scores at ``ranks`` (from 1) of all rows, found by counting in ever smaller ranges."""
    low, size, before = [-limit] * len(ranks), 2 * limit, [0] * len(ranks)
    for _ in range(4):
        size /= PARTS

        def part(x, good, low=tuple(low), size=size):
            places = [np.floor((score(x) - start) / size) for start in low]
            keys = np.concatenate([i * PARTS + z[(z >= 0) & (z < PARTS)] for i, z in enumerate(places)]).astype(int)
            return _by_key(keys, np.ones((len(keys), 1)))

        keys, counts = total(part)
        for i, rank in enumerate(ranks):
            mine = keys // PARTS == i
            reached = before[i] + np.cumsum(counts[mine, 0])
            at = min(int(np.searchsorted(reached, rank)), len(reached) - 1)
            before[i] = int(reached[at - 1]) if at else before[i]
            low[i] += size * int(keys[mine][at] % PARTS)
    return [start + size / 2 for start in low]


def fit_pairs(good: np.ndarray, bad: np.ndarray) -> QualityModel:
    """Fit on all pairs of a good and a bad row of features."""
    x, labels = np.vstack([good, bad]), np.repeat([1, 0], [len(good), len(bad)])
    return _fit(lambda part: part(x, labels))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit a model on the texts of all labels.

    Labels other than 0 and 1 are ignored; a null text counts as empty.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    # Only features meet the labels: texts are read in place and not shuffled.
    features = docs.select(F.col(key).alias("key"), _features_udf()(F.col(text)).alias("features"))
    ensure_checkpoint_dir(docs.sparkSession)
    rows = features.join(marks, "key").select("label", "features").checkpoint()

    def total(part: Callable) -> tuple[np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [part(np.array(b["features"].flatten()).reshape(-1, len(FEATURES)), np.array(b["label"])) for b in batches if len(b)]
            if found:
                keys, values = _by_key(*(np.concatenate(v) for v in zip(*found)))
                yield pa.record_batch({"key": pa.array(keys, pa.int64()), "sums": pa.array(list(values), pa.list_(pa.float64()))})

        added = rows.mapInArrow(sums, "key long, sums array<double>").select("key", F.posexplode("sums").alias("place", "value"))
        found = added.groupBy("key", "place").agg(F.sum("value").alias("value")).toArrow().sort_by([("key", "ascending"), ("place", "ascending")])
        keys = np.unique(found["key"].to_numpy())
        return keys, found["value"].to_numpy().reshape(len(keys), -1) if len(keys) else np.zeros((0, 1))

    return _fit(total)


def _features_udf():
    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(text_features(column)), pa.list_(pa.float64()))

    return features


def quality_score(model: QualityModel, text: Column) -> Column:
    """The 0-1 score of a text; ``CUT`` or more means good."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(column)), pa.float64())

    return score(text)
