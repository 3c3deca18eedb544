"""Removal of long byte strings that occur more than once in a corpus.

Every string of the given length is filed under the smallest hashed gram inside it, which equal
strings share.  Strings with the same gram are laid side by side around it, and their contexts to the
right and to the left are sorted like suffixes: a merge sort whose comparison finds the common
extension by binary search on prefix hashes.  Common extensions show which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import _BYTE, by_id, map_batches, map_texts, powers, prefix_hashes, saved, span_hashes

GRAM = 64
ANCHORS = "key long, gram long, context long, low int, high int, at int, n long"
SLICES = "key long, gram long, low int, at int, slice binary"
SPANS = "key long, start int, end int"


def anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """For runs of neighbouring strings filed under one gram: gram and context hashes, first and last start, gram place."""
    n, width = len(data), size - GRAM + 1
    if n < size:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 3
    prefix = prefix_hashes(data)
    place = np.arange(n - GRAM + 1)
    grams = span_hashes(prefix, place, place + GRAM)
    order = grams >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
    blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - size + 1
    at = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    high = np.append(low[1:] - 1, starts - 1)
    at = at[low]
    context = span_hashes(prefix, low, high + size) ^ (at - low).astype(np.uint64)
    return grams[at], context, low, high, at


def _anchor_rows(size: int):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            gram, context, low, high, at = anchors(np.frombuffer((text or "").encode(), dtype=np.uint8), size)
            _, first, where, counts = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
            # contexts that this text repeats are settled here: one row tells others, merged rows hold the places
            again = np.flatnonzero(counts[where] > 1)
            joined = np.flatnonzero(np.diff(again, prepend=-9) != 1) if len(again) else again
            ends = np.append(joined[1:] - 1, len(again) - 1) if len(again) else again
            parts.append((np.full(len(first), key), gram[first], context[first], low[first], high[first], at[first], counts))
            zero = np.zeros(len(joined), dtype=np.int64)
            parts.append((zero + key, zero.astype(np.uint64), zero.astype(np.uint64), low[again[joined]], high[again[ends]], zero - 1, zero))
        columns = [np.concatenate(c) for c in zip(*parts)]
        types = [np.int64, None, None, np.int32, np.int32, np.int32, np.int64]
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if t is None else c.astype(t)) for c, t in zip(columns, types)],
                                          names=[c.split()[0] for c in ANCHORS.split(", ")])
    return rows


class Contexts:
    """Slices of text laid side by side, with one shared gram at the same place in each."""

    def __init__(self, slices: list[bytes], at: list[int], size: int):
        self.size, self.middle = size, size
        self.left, self.right = np.array(at), np.array([len(s) - a for s, a in zip(slices, at)])
        self.text = np.zeros((len(slices), 3 * size), dtype=np.uint8)
        for row, s, a in zip(self.text, slices, at):
            row[self.middle - a:self.middle - a + len(s)] = np.frombuffer(s, dtype=np.uint8)
        self.prefix = np.zeros((len(slices), 3 * size + 1), dtype=np.uint64)
        np.cumsum(_BYTE[self.text] * powers(3 * size)[0], axis=1, out=self.prefix[:, 1:])
        self.prefix -= self.prefix[:, self.middle:self.middle + 1].copy()

    def common(self, a: int, b: int, way: int) -> int:
        """Length of the common extension of two rows from the gram on (way 1) or before it (way -1)."""
        side = self.right if way > 0 else self.left
        low, high = 0, int(min(side[a], side[b]))
        one, other, middle = self.prefix[a], self.prefix[b], self.middle
        while low < high:
            half = (low + high + 1) // 2
            if one[middle + way * half] == other[middle + way * half]:
                low = half
            else:
                high = half - 1
        ends = sorted((middle, middle + way * low))
        same = self.text[a, slice(*ends)] == self.text[b, slice(*ends)]
        if not same.all():  # a hash collision: the first difference counts
            low = int((same if way > 0 else same[::-1]).argmin())
        return low

    def classes(self, way: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows sorted by their text in one direction, and the common extension of each with the one before."""
        step = 0 if way > 0 else -1

        def compare(a: int, b: int) -> int:
            n = way * self.common(a, b, way) + self.middle + step
            return int(self.text[a, n]) - int(self.text[b, n])

        order = sorted(range(len(self.text)), key=cmp_to_key(compare))
        return np.array(order), np.array([0, *(self.common(a, b, way) for a, b in zip(order, order[1:]))])

    def repeated(self) -> Iterator[tuple[int, int, int]]:
        """Row, first and last start, counted from its slice's start, of strings that another row has too."""
        (by_right, right), (by_left, left) = self.classes(1), self.classes(-1)
        # starts are counted from the gram: strings from o on are equal if -o bytes before it and o + size after it are
        lowest, highest = -self.left.max(), (self.right - self.size).max()
        cuts = np.unique(np.clip(np.concatenate([-left[1:], right[1:] - self.size + 1, [lowest, highest + 1]]), lowest, highest + 1))
        for start, end in zip(cuts.tolist(), (cuts[1:] - 1).tolist()):
            group = np.empty(len(by_left), dtype=np.int64)
            group[by_right] = np.cumsum(right < start + self.size) * len(group)
            group[by_left] += np.cumsum(left < -start)
            whole = (self.left >= -start) & (self.right >= end + self.size)
            _, where, counts = np.unique(group, return_inverse=True, return_counts=True)
            for row in np.flatnonzero((counts[where] > 1) & whole).tolist():
                yield row, start + int(self.left[row]), end + int(self.left[row])


def _compare(size: int):
    """Repeated spans among the slices of each gram; the input is sorted so that they are adjacent."""
    def spans(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        for i, start, end in Contexts([r[4] for r in rows], [r[3] for r in rows], size).repeated():
            yield rows[i][0], rows[i][2] + start, rows[i][2] + end + size

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][1] != row[1]:
                    found.extend(spans(held))
                    held = []
                held.append(row)
            yield _span_batch(found)
        yield _span_batch(list(spans(held)) if held else [])
    return each


def _span_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    keys, starts, ends = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["key", "start", "end"])


def _strings(size: int):
    """Every string of every slice by its hash, for grams with too many contexts to hold together."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, hashes, starts = [], [], []
        for key, low, text in zip(*(batch.column(c).to_pylist() for c in ("key", "low", "slice"))):
            at = np.arange(len(text) - size + 1)
            hashes.append(span_hashes(prefix_hashes(np.frombuffer(text, dtype=np.uint8)), at, at + size).view(np.int64))
            keys.append(np.full(len(at), key)), starts.append((at + low).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, hashes, starts)], names=["key", "string", "start"])
    return rows


def remove_repeated_strings(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text", most_contexts: int = 4000) -> DataFrame:
    """Texts without the bytes that lie in a string of ``size`` bytes that starts anywhere else too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``n_spans`` counts the maximal removed
    runs, ``kept`` holds the bytes left over (cuts may fall inside a character).  Texts are UTF-8
    bytes, a null text is empty, and every input row gives one row; all occurrences go, the first
    included.  Equal contexts are counted before any text moves.  Where a gram has over
    ``most_contexts`` different contexts, its strings are counted by hash, spread over all tasks.
    """
    docs = by_id(docs, id_col, text_col).withColumn("key", F.xxhash64("doc_id", "text"))
    found = saved(map_texts(docs.select("key", "text"), _anchor_rows(size), ANCHORS), "anchors")
    contexts = saved(found.where("at >= 0").groupBy("gram", "context")
                     .agg(F.sum("n").alias("n"), F.min(F.struct("key", "low", "high", "at")).alias("place")), "contexts")
    many = contexts.groupBy("gram").agg(F.count("*").alias("contexts")).where("contexts > 1")
    wanted = (contexts.join(many, "gram").groupBy("place.key")
              .agg(F.collect_list(F.struct("gram", "contexts", "place.low", "place.high", "place.at")).alias("wanted")))
    data = F.encode("text", "UTF-8")
    slices = (docs.join(wanted, "key").select("key", data.alias("data"), F.explode("wanted").alias("w"))
              .select("key", "w.gram", "w.low", (F.col("w.at") - F.col("w.low")).alias("at"),
                      F.substring("data", F.col("w.low") + 1, F.col("w.high") - F.col("w.low") + size).alias("slice"), "w.contexts"))
    slices = saved(slices, "slices")
    columns = [c.split()[0] for c in SLICES.split(", ")]
    compared = map_batches(slices.where(F.col("contexts") <= most_contexts).select(columns).repartition("gram").sortWithinPartitions("gram"), _compare(size), SPANS)
    strings = map_texts(slices.where(F.col("contexts") > most_contexts).select(columns), _strings(size), "key long, string long, start int")
    twice = strings.groupBy("string").count().where("count > 1")
    counted = strings.join(twice, "string").select("key", "start", (F.col("start") + size).alias("end"))
    whole = (found.where("at >= 0").join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"])
             .union(found.where("at < 0").select("gram", "context", "key", "low", "high", "at", "n"))
             .select("key", F.col("low").alias("start"), (F.col("high") + size).alias("end")))
    spans = whole.union(compared).union(counted).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if spans:
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["end"] for s in spans], -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
        sizes, removed, runs, kept = zip(*rows)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                          names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_texts(docs.join(spans, "key", "left").select("doc_id", "text", "spans"), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
