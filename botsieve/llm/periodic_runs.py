"""Stretches of text that repeat one phrase over and over, found with an enhanced suffix array.

Texts are sorted by all their word suffixes, many texts at once.  Suffixes that share their first p words
form an interval of that order.  Two of them that lie p words apart, and part after those p words, are a
phrase of p words said twice that can't be moved right.  Moved left as far as it goes, it spans a whole
run.  In each interval only suffixes outside the largest child look for partners, so the search takes
n log n steps however often a phrase repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.llm.texts import by_id, map_texts

WORDS_AT_ONCE = 100_000
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Words:
    """Numbered words in suffix order; numbers compare like words, and no run of them may cross a text."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.append(words, -1)
        # levels[k][i] places the 2**k words from i on among all such; only places that several share are sorted again
        open_, rank, keys = np.arange(n), np.zeros(n, dtype=np.int64), words
        self.levels = []
        while len(open_) or not self.levels:
            order = np.argsort(keys, kind="stable")
            open_, keys = open_[order], keys[order]
            old, place = rank[open_], np.arange(len(open_))
            first = np.append(True, keys[1:] != keys[:-1])
            group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
            rank[open_] = old + np.maximum.accumulate(np.where(first, place, 0)) - group
            self.levels.append(rank.astype(np.int32))
            open_ = np.sort(open_[~(first & np.append(first[1:], True))])
            after = open_ + (1 << (len(self.levels) - 1))
            keys = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        self.rank = rank
        self.order = np.empty(n, dtype=np.int64)
        self.order[rank] = np.arange(n)

    def common(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words agree from each place of ``a`` and ``b`` on (way 1), or before it (way -1)."""
        a, b, n = a.copy(), b.copy(), len(self.rank)
        start = a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            back = (1 << k) if way < 0 else 0
            inside = (np.minimum(a, b) >= back) & (np.maximum(a, b) - back < n)
            same = np.flatnonzero(inside)
            same = same[self.levels[k][a[same] - back] == self.levels[k][b[same] - back]]
            a[same] += way << k
            b[same] += way << k
        return np.abs(a - start)

    def intervals(self) -> tuple[np.ndarray, ...]:
        """Depth, left and right end of the interval that each pair of neighbouring suffixes splits, and the place of the split."""
        n = len(self.order)
        shared = np.concatenate([[-1], self.common(self.order[:-1], self.order[1:], 1), [-1]])
        split = np.flatnonzero(shared > 0)
        depth, ends = shared[split], []
        for way in (-1, 1):
            lows = [shared]  # lows[k][i]: the least of the 2**k values from i on, in this direction
            while 1 << len(lows) <= n:
                step, low = 1 << (len(lows) - 1), lows[-1]
                moved = np.full_like(low, -1)
                if way > 0:
                    moved[:-step] = low[step:]
                else:
                    moved[step:] = low[:-step]
                lows.append(np.minimum(low, moved))
            at = split.copy()
            for k in range(len(lows) - 1, -1, -1):
                deep = lows[k][at] >= depth
                at[deep] += way << k
            ends.append(at)
        return depth, *ends, split

    def squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and half length of every phrase said twice in a row that can't be moved right."""
        depth, left, right, split = self.intervals()
        by_interval = np.lexsort((split, left, depth))
        depth, left, right, split = (x[by_interval] for x in (depth, left, right, split))
        first = np.append(True, (left[1:] != left[:-1]) | (depth[1:] != depth[:-1]))[:len(split)]
        last = np.append(first[1:], True)[:len(split)]
        # every split opens a child, and the first one of an interval closes the child before it
        opened = np.concatenate([split, left[first]])
        closed = np.concatenate([np.where(last, right, np.append(split[1:], 0)[:len(split)]), split[first]])
        interval = np.cumsum(first) - 1
        interval = np.concatenate([interval, interval[first]])
        by_size = np.lexsort((closed - opened, interval))
        largest = np.append(interval[by_size][1:] != interval[by_size][:-1], True)[:len(interval)]
        small = by_size[~largest]
        sizes = (closed - opened)[small]
        rows = np.repeat(small, sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + opened[rows]
        here, interval = self.order[place], interval[rows]
        p, low, high = depth[first][interval], left[first][interval], right[first][interval]
        starts, halves = [], []
        for start, other in ((here, here + p), (here - p, here - p)):
            inside = (other >= 0) & (other < len(self.rank))
            rank = self.rank[np.where(inside, other, 0)]
            inside &= (low <= rank) & (rank < high)
            start, half = start[inside], p[inside]
            ends = self.words[np.minimum(start + 2 * half, len(self.rank))]
            parts = self.words[start + half] != ends
            starts.append(start[parts]), halves.append(half[parts])
        return np.concatenate(starts), np.concatenate(halves)

    def runs(self, least: int, times: int) -> np.ndarray:
        """Rows (start, length, period) by start, then period, of runs of ``least`` words and ``times`` periods or more."""
        start, period = self.squares()
        end = start + 2 * period
        start = start - self.common(start, start + period, -1)
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # a phrase said twice is a phrase too: of squares that span the same words the shortest counts
        kept = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
        kept &= end - start >= np.maximum(least, times * period)
        found = np.column_stack([start, end - start, period])[kept]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(texts: list[list[bytes]], least: int = 6, times: int = 4) -> list[np.ndarray]:
    """The runs of every text, given as its words; places count from the text's first word."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    numbers: list[int] = []
    count = 0
    for words in texts:
        own = dict(zip(dict.fromkeys(words), range(count, count + len(words))))
        numbers.extend(map(own.__getitem__, words))
        count += len(own)
    if not numbers:
        return [np.zeros((0, 3), dtype=np.int64) for _ in texts]
    runs = Words(np.array(numbers)).runs(least, times)
    starts = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that only say a run's phrase again."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
    return b" ".join(words)


def _portions(texts: list[list[bytes]]) -> Iterable[list[list[bytes]]]:
    """Texts in portions of about ``WORDS_AT_ONCE`` words; a longer text is a portion of its own."""
    held, size = [], 0
    for words in texts:
        if held and size + len(words) > WORDS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield held


def find_periodic_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each whole text says one phrase over and over, and the text with every such phrase said once.

    Returns ``doc_id, runs, collapsed``.  A run is a longest possible stretch of words in which words a
    period apart are equal, of ``least`` words and ``times`` periods or more; ``runs`` holds its first word
    (from 0), its length and its smallest period, by start, then period.  ``collapsed`` joins by single
    blanks the words that no run holds after its first period.  Words are free of blanks, tabs and line
    breaks.  Null and empty texts have no runs and an empty ``collapsed``; every input row gives one row,
    repeated rows and null ids included.
    """
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        runs = [found for portion in _portions(texts) for found in find_runs(portion, least, times)]
        flat = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], names=["start", "length", "period"]))
        collapsed = pa.array([collapse(*pair).decode() for pair in zip(texts, runs)], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists, collapsed], names=["doc_id", "runs", "collapsed"])

    return map_texts(by_id(docs, id_col, text_col), find, FOUND)
