"""Finding benchmark items in documents, also when a few characters differ.

Texts are compared as lower-case words with single spaces.  An item that may
differ in ``k`` characters is cut into ``k + 1`` pieces: at least one piece must
occur unchanged.  One automaton finds all pieces in one pass over a document;
around each hit the edit distance of the whole item is computed bit-parallel,
a machine word at a time, and compared with the budget.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
BLOCK_CHARS = 8_000_000
_NOT_WORDS = re.compile(r"[\W_]+")
MATCH_TYPE = "array<struct<item_id:bigint,distance:int,start:int,length:int>>"


def normalised(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return _NOT_WORDS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """``budget + 1`` parts of almost equal length, with their places."""
    n = budget + 1
    for i in range(n):
        start, end = i * len(item) // n, (i + 1) * len(item) // n
        yield start, item[start:end]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any substring of ``text``, and where that one ends."""
    last = 1 << (len(item) - 1)
    full = (last << 1) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best, at = distance, 0
    for i, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        raised, lowered = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(raised & last) - bool(lowered & last)
        raised, lowered = (raised << 1) & full, (lowered << 1) & full
        up, down = lowered | (full & ~(diagonal | raised)), raised & diagonal
        if distance < best:
            best, at = distance, i
    return best, at


class ItemFinder:
    """Finds a bounded block of items in texts; built once per Python worker.

    Items of fewer than ``fuzzy`` characters must occur unchanged, as whole words.
    """

    def __init__(self, items: list[tuple[int | None, str]], error_share: float, fuzzy: int):
        self.items, self.error_share, self.fuzzy, self.automaton = items, error_share, fuzzy, None

    def __getstate__(self):
        return self.items, self.error_share, self.fuzzy

    def __setstate__(self, state):
        self.__init__(*state)

    def _budget(self, item: str) -> int:
        return int(len(item) * self.error_share) if len(item) >= self.fuzzy else 0

    def _build(self):
        import ahocorasick

        self.automaton, found = ahocorasick.Automaton(), {}
        for k, (_, item) in enumerate(self.items):
            for start, piece in pieces(item, self._budget(item)):
                found.setdefault(piece, []).append((k, start))
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def _closest(self, item: str, text: str, begin: int, budget: int) -> tuple[int, int]:
        """The edit distance of ``item`` to the text around ``begin``, and where the closest part ends."""
        if text.startswith(item, max(0, begin)):
            return 0, max(0, begin) + len(item)
        low = max(0, begin - budget)
        distance, stop = closest_end(item, text[low:begin + len(item) + 2 * budget])
        return distance, low + stop

    def find(self, text: str | None) -> list[dict]:
        """The items in ``text``: per item and place the distance and the span in the normalised text."""
        if self.automaton is None:
            self._build()
        text, matches, failed, last = normalised(text), [], set(), {}
        for end, (length, places) in self.automaton.iter(text):
            for k, start in places:
                item_id, item = self.items[k]
                budget, begin = self._budget(item), end + 1 - length - start
                if len(item) < self.fuzzy and (text[begin - 1:begin] or " ") + (text[end + 1:end + 2] or " ") != "  ":
                    continue
                # The pieces of one occurrence hit within the budget on either side of its start.
                if (k, begin) in failed or abs(begin - last.get(k, -len(text) - len(item))) <= 2 * budget:
                    continue
                distance, stop = self._closest(item, text, begin, budget)
                if distance > budget:
                    failed.add((k, begin))
                    continue
                last[k] = begin
                first = max(0, stop - len(item))
                matches.append({"item_id": item_id, "distance": distance, "start": first, "length": stop - first})
        return matches


def item_blocks(items: DataFrame, item_id: str, text: str,
                block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int | None, str]]]:
    """The items that hold words, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("long"), F.col(text)).toLocalIterator():
        item = normalised(row[1])
        if not item:
            continue
        if block and size + len(item) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], item))
        size += len(item)
    if block:
        yield block


def _finder_udf(finder: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()),
                               ("start", pa.int32()), ("length", pa.int32())]))

    @F.arrow_udf(MATCH_TYPE)
    def matches(column: pa.Array) -> pa.Array:
        return pa.array([finder.value.find(x.as_py()) for x in column], kind)

    return matches


def benchmark_matches(spark: SparkSession, text: Column, items: DataFrame, item_id: str = "item_id",
                      item_text: str = "text", error_share: float = ERROR_SHARE, fuzzy: int = 40) -> Column:
    """A column with the benchmark items that each text contains.

    ``error_share`` is the share of an item's characters that may differ.
    Items shorter than ``fuzzy`` normalised characters must occur unchanged, as
    whole words.  Items without an id are found too (their id stays null), items
    without words are not.  Null and empty texts contain nothing.  The items are
    shipped to the executors in blocks of at most ``BLOCK_CHARS`` characters,
    each searched in a pass of its own.
    """
    found = [
        _finder_udf(spark.sparkContext.broadcast(ItemFinder(block, error_share, fuzzy)))(text)
        for block in item_blocks(items, item_id, item_text)
    ]
    return F.concat(*found) if found else F.array().cast(MATCH_TYPE)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = benchmark_matches(docs.sparkSession, F.col(text), items, **options)
    return docs.where(F.size(found) == 0)
