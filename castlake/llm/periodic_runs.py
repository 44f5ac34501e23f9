"""Finding stretches of text that repeat themselves at once, again and again.

A run is a stretch of words with a period: words one period apart are equal,
and no neighbouring word continues it.  Runs come from a suffix automaton of
the word sequence.  Its suffix links form a tree in which the path from the
root to a prefix holds all suffixes of that prefix, and a link-cut tree keeps
every path in pieces that share the place where they last ended.  Appending a
word recolours the pieces on its path; a piece that last ended ``p`` words ago
and is at least ``p`` words long is a square, and its first word is where a run
of period ``p`` starts.

Runs of four periods or more leave traces that are cheap to look for: nearly
every short word group in them comes back within one period.  Only stretches
with such traces, found for all texts of a batch at once, go to the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.llm.scan import _POWERS, _mix, slices, text_bytes, word_hashes

PERIODS, WORDS = 4, 6  # a run has at least so many periods and words
GROUP = 4  # words in the groups that stand for long periods


class SuffixPaths:
    """The suffix automaton of a word sequence, with link-cut access to the paths of its suffix links."""

    def __init__(self, words: Sequence[int]):
        steps, link, length, ends, last = [{}], [-1], [0], [], 0
        for word in words:
            new, at = len(link), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = link[at]
            if at >= 0:
                to = steps[at][word]
                if length[to] != length[at] + 1:
                    copy = len(link)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and steps[at].get(word) == to:
                        steps[at][word] = copy
                        at = link[at]
                    link[to] = to = copy
                link[new] = to
            ends.append(new)
            last = new
        self.length, self.ends = length, ends
        # Pieces of paths are splay trees ordered by depth; the top one's parent is the piece above.
        self.parent, self.up, self.down = link, [-1] * len(link), [-1] * len(link)
        self.ended = [-1] * len(link)  # known at the top of each piece

    def _lift(self, x: int) -> None:
        """Make ``x`` the top of its piece."""
        parent, up, down = self.parent, self.up, self.down
        while True:
            y = parent[x]
            if y < 0 or (up[y] != x and down[y] != x):
                return
            z = parent[y]
            inner = z >= 0 and (up[z] == y or down[z] == y)
            turns = (x,) if not inner else (y, x) if (up[z] == y) == (up[y] == x) else (x, x)
            for a in turns:
                b = parent[a]
                c = parent[b]
                if up[b] == a:
                    child = up[b] = down[a]
                    down[a] = b
                else:
                    child = down[b] = up[a]
                    up[a] = b
                if child >= 0:
                    parent[child] = b
                if c >= 0:
                    if up[c] == b:
                        up[c] = a
                    elif down[c] == b:
                        down[c] = a
                parent[a], parent[b] = c, a
                self.ended[a] = self.ended[b]

    def append(self, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the path of the prefix ending at word ``end``: where each piece last ended, and its longest string."""
        x, below = self.ends[end], -1
        while x >= 0:
            self._lift(x)
            if self.ended[x] >= 0:
                yield self.ended[x], self.length[x]
            if self.down[x] >= 0:
                self.ended[self.down[x]] = self.ended[x]
            self.down[x] = below
            below, x = x, self.parent[x]
        self.ended[below] = end


def runs_of(words: Sequence[int], periods: int = PERIODS, least: int = WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with ``periods`` periods (3 at least) and ``least`` words, by start, then period."""
    paths, found = SuffixPaths(words), {}
    for end in range(len(words)):
        for last, longest in paths.append(end):
            period = end - last
            if longest >= (periods - 1) * period:
                found[last - longest + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in found.items() if end - start + 1 >= least)


def _next_distance(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many places later each hash comes again in the same text (a very large number: never)."""
    distance = np.full(len(hashes), np.iinfo(np.int64).max)
    order = np.argsort(hashes, kind="stable")
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return distance


def suspicious_stretches(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start and end of disjoint stretches that together hold every run of four periods whole.

    ``text`` numbers the text that each word belongs to.  In a run of period
    ``q`` at least ``3 * q - size + 1`` word groups of ``size`` words in a row
    come again within ``q`` words.
    """
    total, changes = len(hashes), np.zeros(len(hashes) + 1, np.int64)
    if total < WORDS:
        return np.zeros((0, 2), np.int64)
    groups = np.zeros(total - GROUP + 1, np.uint64)
    for i in range(GROUP):
        groups += hashes[i:total - GROUP + 1 + i] * _POWERS[i]
    whole = text[GROUP - 1:] == text[:total - GROUP + 1]
    near_words, near_groups = _next_distance(hashes, text), _next_distance(_mix(groups), text[:total - GROUP + 1])
    near_groups[~whole] = np.iinfo(np.int64).max
    longest, low = int(np.bincount(text).max()), 1
    while PERIODS * low <= longest:
        high = low if low <= 4 else 2 * low - 1
        size, near = (1, near_words) if high <= 4 else (GROUP, near_groups)
        edge = np.diff((near <= high).view(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        enough = last - first >= max((PERIODS - 1) * low, WORDS - low) - size + 1
        np.add.at(changes, first[enough], 1)
        np.add.at(changes, np.minimum(last[enough] + high + size, total), -1)
        low = high + 1
    # A stretch ends with its text.
    inside = np.cumsum(changes[:-1]) > 0
    starts = inside & np.concatenate([[True], ~inside[:-1] | (text[1:] != text[:-1])])
    ends = inside & np.concatenate([~inside[1:] | (text[1:] != text[:-1]), [True]])
    return np.column_stack([np.flatnonzero(starts), np.flatnonzero(ends) + 1])


def text_runs(column: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of every text that has any, by row."""
    raw, offsets = text_bytes(column)
    found: dict[int, list] = {}
    for first, last in slices(offsets):
        base = offsets[first]
        gaps = offsets[first + 1:last] - base
        hashes, starts = word_hashes(np.insert(raw[base:offsets[last]], gaps, 32))
        text = np.searchsorted(gaps + np.arange(len(gaps)), starts, side="right")
        begins = np.searchsorted(text, np.arange(last - first))
        for start, end in suspicious_stretches(hashes, text):
            row, (_, words) = text[start], np.unique(hashes[start:end], return_inverse=True)
            shift = int(start - begins[row])
            if runs := runs_of(words.tolist()):
                found.setdefault(first + int(row), []).extend((s + shift, n, p) for s, n, p in runs)
    return found


def _without_repeats(text: str, runs: list[tuple[int, int, int]]) -> str:
    words = text.encode().split()  # at the six ASCII white-space characters
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
    return b" ".join(w for w, c in zip(words, np.cumsum(covered)) if not c).decode()


def periodic_runs(text: str | Column) -> Column:
    """``struct<runs array<struct<start,length,period>>, collapsed string>`` of each text.

    ``runs`` lists runs of at least four periods and six words by start, then
    period; ``start`` counts words from 0.  ``collapsed`` is the text with one
    space between words and only the first period of each run.  Null, empty and
    blank texts have no runs and an empty text.  Memory grows with the longest
    repetitive stretch of one text, by about a kilobyte a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def search(column: pa.Array) -> pa.Array:
        found, rows = text_runs(column), []
        for row, value in enumerate(column):
            value, runs = value.as_py() or "", found.get(row, [])
            collapsed = _without_repeats(value, runs) if runs else b" ".join(value.encode().split()).decode()
            rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": collapsed})
        return pa.array(rows, kind)

    return search(F.col(text) if isinstance(text, str) else text)
