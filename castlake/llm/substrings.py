"""Removing every long passage that also occurs elsewhere, byte for byte.

1. Each window of ``LENGTH`` bytes is keyed by the smallest hash of the short
   grams in it.  Equal windows have equal keys, and neighbours mostly share one,
   so a text becomes a short list of stretches with a key and a content hash.
2. Keys that occur once are done: nothing in them repeats.  Stretches with equal
   content repeat as a whole.
3. What is left, mostly the ends of copied passages, is compared exactly: the
   different stretches of each key are joined into small texts, and the common
   prefixes of their suffixes are derived on the Burrows-Wheeler transform.
   Intervals of suffixes are extended backwards, breadth first, so prefixes
   come by increasing length; the search stops at ``LENGTH``, and suffixes not
   separated by then share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.scan import _BYTE, _mix, slices, text_bytes
from castlake.llm.staging import stored

LENGTH = 200
GRAM = 24
WIDTH = LENGTH - GRAM + 1  # grams in a window
PIECE_BYTES = 400_000
BLOCK_BYTES = 1_000_000
_R = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.full(n, np.uint64(pow(int(_R), -1, 1 << 64)))
    power = np.full(n, _R)
    power[0] = inverse[0] = 1
    return np.multiply.accumulate(power), np.multiply.accumulate(inverse)


_POWER, _INVERSE = _powers(PIECE_BYTES + 1)


def stretches(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, key and content hash of each stretch, and whether it may repeat itself.

    ``ends`` says for each byte where its text ends; windows stay within a text.
    """
    windows = len(raw) - LENGTH + 1
    if windows <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    one = _BYTE[raw]
    join = lambda a, b, step: a[:len(b) - step] * (_R + np.uint64(2 * step)) + b[step:]
    two = join(one, one, 1)
    four = join(two, two, 2)
    eight = join(four, four, 4)
    sixteen = join(eight, eight, 8)
    grams = _mix(join(sixteen, eight, 16))
    key = _sliding(np.minimum, grams)
    start = np.arange(windows)
    inside = start + LENGTH <= ends[:windows]
    new = np.ones(windows, bool)
    new[1:] = (key[1:] != key[:-1]) | (ends[1:windows] != ends[:windows - 1])
    first = np.flatnonzero(new & inside)
    last = np.minimum(np.append(np.flatnonzero(new), windows)[np.searchsorted(np.flatnonzero(new), first) + 1],
                      ends[first] - LENGTH + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(one * _POWER[:len(raw)], out=sums[1:])
    content = (sums[last + LENGTH - 1] - sums[first]) * _INVERSE[first]
    # A gram is the smallest of some window if it equals the largest key of all windows around it.
    full = np.concatenate([np.zeros(WIDTH - 1, np.uint64), key, np.zeros(WIDTH - 1, np.uint64)])
    least = np.flatnonzero(grams[:len(full) - WIDTH + 1] == _sliding(np.maximum, full)[:len(grams)])
    order = least[np.argsort(grams[least], kind="stable")]
    near = (grams[order[1:]] == grams[order[:-1]]) & (order[1:] - order[:-1] < 2 * LENGTH)
    loops = np.isin(key[first], grams[order[1:][near]])
    return first, last - first, key[first], _mix(content + (last - first).astype(np.uint64)), loops


def _sliding(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of every ``WIDTH`` neighbours."""
    span, size = 1, len(values) - WIDTH + 1
    while 2 * span <= WIDTH:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:size], values[WIDTH - span:WIDTH - span + size])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) batches to one line per stretch."""
    names = ["row", "start", "windows", "key", "content", "loops"]
    for batch in batches:
        raw, offsets = text_bytes(batch.column("text"))
        rows = batch.column("row").to_numpy()
        for a, b in slices(offsets, PIECE_BYTES // 2):
            low, high = offsets[a], offsets[b]
            # A text longer than a piece is cut into pieces that share LENGTH - 1 bytes.
            for at in range(low, max(high - LENGTH + 1, low + 1), PIECE_BYTES - LENGTH + 1):
                part = raw[at:min(high, at + PIECE_BYTES)]
                own = np.repeat(np.arange(a, b), np.diff(np.clip(offsets[a:b + 1], at, at + len(part))))
                first, windows, key, content, loops = stretches(part, np.minimum(offsets[own + 1] - at, len(part)))
                if len(first):
                    text = own[first]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(rows[text]), pa.array(at + first - offsets[text]), pa.array(windows.astype(np.int32)),
                        pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                        pa.array(loops)], names=names)


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``text`` (values below 512) and each suffix's place among them."""
    n = len(text)
    key = np.zeros(n, np.int64)
    for i in range(7):
        key <<= 9
        key[:n - i] += text[i:].astype(np.int64) + 1 if n > i else 0
    depth = 7
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if rank[order[-1]] == n - 1:
            return order, rank
        key = rank * (n + 1)
        key[:max(n - depth, 0)] += rank[depth:] + 1
        depth *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks each place of ``text`` whose next ``length`` values also start elsewhere.

    Breadth-first backward extension: an interval of suffixes that begin with w
    becomes, for each value c before them, the interval of those that begin with
    cw.  The first interval to end at a border gives the common prefix there;
    intervals that end at a known border are not followed.
    """
    n = len(text)
    order, rank = suffix_order(text)
    before = text[order - 1]
    back = rank[order - 1]  # where the suffix one place earlier stands
    by_value = np.argsort(before, kind="stable")
    following, previous = np.full(n, n), np.full(n, -1)
    # Nothing stands before the first suffix: it leads nowhere.
    following[rank[0]], previous[rank[0]] = -1, n
    by_value = by_value[by_value != rank[0]]
    same = before[by_value[1:]] == before[by_value[:-1]]
    following[by_value[:-1][same]] = by_value[1:][same]
    previous[by_value[1:][same]] = by_value[:-1][same]
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        begins = np.sort(back[rows[previous[rows] < np.repeat(low, sizes)]])
        stops = np.sort(back[rows[following[rows] >= np.repeat(high, sizes)]]) + 1
        fresh = ~known[stops]
        known[stops] = True
        low, high = begins[fresh], stops[fresh]
        if not len(low):
            break
    open_ = ~known
    repeated = np.zeros(n, bool)
    repeated[order] = open_[:-1] | open_[1:]
    return repeated


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches sorted by key to the byte spans that repeat among them."""

    def block(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        parts = []
        for _, _, content in held:
            parts += [np.frombuffer(content, np.uint8).astype(np.int16), np.array([256], np.int16)]
        repeated = repeated_starts(np.concatenate(parts), LENGTH)
        rows, low, high, at = [], [], [], 0
        for row, start, content in held:
            windows = len(content) - LENGTH + 1
            edge = np.diff(repeated[at:at + windows].astype(np.int8), prepend=0, append=0)
            for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
                rows.append(row)
                low.append(start + int(a))
                high.append(start + int(b) - 1 + LENGTH)
            at += len(content) + 1
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (rows, low, high)], ["row", "low", "high"])

    held, size, last = [], 0, None
    for batch in batches:
        for key, row, start, content in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "start", "bytes"))):
            if size > BLOCK_BYTES and key != last:  # a key's stretches stay together
                yield block(held)
                held, size = [], 0
            held.append((row, start, content))
            size, last = size + len(content), key
    if held:
        yield block(held)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The byte spans (row, low, high) covered by a passage of ``LENGTH`` bytes that also starts elsewhere.

    ``row`` is the hash of key and text.  Spans of one row may overlap.
    """
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    found = stored(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _scan, "row long, start long, windows int, key long, content long, loops boolean"), "stretches")
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops")).where(
        "n > 1 or loops").select("key")
    found = stored(found.join(shared, "key"), "shared-stretches")
    place = F.struct("row", "start", "windows")
    kinds = stored(found.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at"),
                                                         F.max("loops").alias("loops")), "stretch-kinds")
    whole = found.join(kinds.where("n > 1").select("key", "content"), ["key", "content"]).select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("windows") - 1 + LENGTH).alias("high"))
    # A lone stretch is compared with one of each other kind under its key, and with itself.
    several = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), F.max("loops").alias("loops"))
    several = several.where("least = 1").where("kinds > 1 or loops")
    lone = kinds.join(several.select("key"), "key").select("key", "at.*")
    by_text = lone.groupBy("row").agg(F.collect_list(F.struct("key", "start", "windows")).alias("parts"))
    # Rows that agree in key and text would bring each stretch twice; one of them is enough.
    parts = texts.join(by_text, "row").select("row", F.encode("text", "UTF-8").alias("raw"), F.explode("parts").alias("part"))
    bytes_ = F.substring("raw", (F.col("part.start") + 1).cast("int"), F.col("part.windows") + LENGTH - 1)
    cut = parts.select("part.key", "row", "part.start", bytes_.alias("bytes")).repartition("key").dropDuplicates(
        ["key", "row", "start"]).sortWithinPartitions("key")
    return whole.union(cut.mapInArrow(_compare, "row long, low long, high long"))


def _cut(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """What is left of each text without its spans."""
    out = []
    for text, low, high in zip(texts, lows, highs):
        if (raw := text.as_py()) is None:
            out.append(None)
            continue
        raw = raw.encode()
        edge = np.zeros(len(raw) + 1, np.int32)
        np.add.at(edge, np.array(low.as_py()), 1)
        np.add.at(edge, np.array(high.as_py()), -1)
        gone = np.cumsum(edge[:-1]) > 0
        runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
        out.append({"removed": int(gone.sum()), "spans": int(runs), "kept": np.frombuffer(raw, np.uint8)[~gone].tobytes()})
    return pa.array(out, pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]))


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    A byte goes if any ``LENGTH`` bytes around it also start at another place,
    in the same text or another; every copy goes, also the first.  Null texts
    are empty.  Cuts can fall inside a character, so ``kept`` is binary.
    """
    spans = repeated_spans(docs, key, text).distinct().groupBy("row").agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    rows = docs.select(F.col(key), F.xxhash64(key, text).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    cut = F.arrow_udf(_cut, "struct<removed:bigint,spans:bigint,kept:binary>")
    joined = rows.join(spans, "row", "left").withColumn(
        "_cut", cut(F.when(F.col("spans").isNotNull(), F.col("_text")), F.col("spans.low"), F.col("spans.high")))
    zero = F.lit(0).cast("long")
    return joined.select(
        key, F.octet_length("_text").cast("long").alias("n_bytes"), F.coalesce("_cut.removed", zero).alias("n_removed"),
        F.coalesce("_cut.spans", zero).alias("n_spans"), F.coalesce("_cut.kept", F.encode("_text", "UTF-8")).alias("kept"))
