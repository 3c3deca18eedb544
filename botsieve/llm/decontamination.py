"""Benchmark passages inside documents, by counting shared q-grams along diagonals.

A passage within ``e`` edits of an item of ``m`` bytes shares at least ``m - q + 1 - e * q``
q-grams with it, and they lie within ``e`` diagonals of one another.  Hits are counted in bands
of diagonals that overlap by that width; bands with enough hits are verified by alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import by_id, filter_texts, map_texts, prefix_hashes, span_hashes

Q = 16
BLOCK_BYTES = 8_000_000
STRETCH = 400
_BITS = 22
LEAKS = "doc_id long, item_id long, start long, end long, edits long"


def plain(text: str | None) -> bytes:
    """Lower-case text with single spaces between words."""
    return " ".join((text or "").lower().split()).encode()


def _grams(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, dtype=np.uint8)
    at = np.arange(max(0, len(values) - Q + 1))
    return span_hashes(prefix_hashes(values), at, at + Q)


def edits_allowed(size: int, rate: float) -> int:
    """The edit budget for an item: ``rate`` of its bytes, as far as shared q-grams can prove it."""
    return max(0, min(int(rate * size), (size - Q) // Q))


def align(item: bytes, region: bytes, offset: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part starts and ends.

    Only diagonals from ``offset`` to ``offset + width`` count.  None when over ``budget``.
    """
    target = np.full(len(item) + width + 1, -1, dtype=np.int16)
    values = np.frombuffer(region, dtype=np.uint8)[offset:offset + len(target)] if offset >= 0 else np.frombuffer(region, dtype=np.uint8)[:len(target) + offset]
    target[max(0, -offset):max(0, -offset) + len(values)] = values
    steps = np.arange(width + 1)
    row, start = np.zeros(width + 1, dtype=np.int64), offset + steps
    for i, byte in enumerate(item):
        fresh = row + (target[i:i + width + 1] != byte)
        skipped = np.append(row[1:] + 1 < fresh[:-1], False)  # a byte of the item that the region lacks
        fresh[:-1] = np.minimum(fresh[:-1], row[1:] + 1)
        start = np.where(skipped, np.append(start[1:], 0), start)
        least = np.minimum.accumulate(fresh - steps)
        start = start[np.maximum.accumulate(np.where(fresh - steps == least, steps, 0))]
        row = least + steps
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), int(start[best]), offset + len(item) + best


def stretches(item: bytes, size: int = STRETCH) -> list[bytes]:
    """``item`` whole if it has at most ``size`` bytes, or else stretches of that size that overlap by half or more."""
    return [item[a:a + size] for a in [*range(0, len(item) - size, size // 2), max(0, len(item) - size)]]


@dataclass
class Items:
    """A block of benchmark items with an index of their q-grams; long items are searched for stretch by stretch."""

    ids: list[int]
    wholes: list[bytes]
    rate: float

    def __post_init__(self):
        parts = [stretches(t) for t in self.wholes]
        self.texts = [part for own in parts for part in own]
        self.owners = np.repeat(np.arange(len(parts)), [len(own) for own in parts]).tolist()
        grams = [_grams(t) for t in self.texts]
        sizes = [len(g) for g in grams]
        flat = np.concatenate([*grams, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), sizes)[order]
        self.at = np.concatenate([*map(np.arange, sizes), np.zeros(0, dtype=np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << _BITS, dtype=bool)
        self.seen[self.grams >> np.uint64(64 - _BITS)] = True
        self.budgets = np.array([edits_allowed(len(t), self.rate) for t in self.texts], dtype=np.int64)
        self.needed = np.array([len(t) for t in self.texts]) - Q + 1 - self.budgets * Q

    def found_in(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Item id, start, end and edits of the best match of every item that ``data`` holds."""
        grams = _grams(data)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - _BITS)])
        low, high = (np.searchsorted(self.grams, grams[hits], side) for side in ("left", "right"))
        counts = high - low
        if not counts.any():
            return
        entries = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        item = self.item[entries]
        diagonal = np.repeat(hits, counts) - self.at[entries] + len(data)
        budget = self.budgets[item]
        width = 2 * budget + 1  # bands are twice as wide and start at every multiple
        band = diagonal // width
        keys = np.concatenate([item << np.int64(40) | band, item << np.int64(40) | (band - 1)])
        keys, shared = np.unique(keys, return_counts=True)
        item, band = keys >> np.int64(40), keys & np.int64((1 << 40) - 1)
        best: dict[int, tuple[int, int, int]] = {}
        for i, b in zip(item[shared >= self.needed[item]].tolist(), band[shared >= self.needed[item]].tolist()):
            text, budget = self.texts[i], int(self.budgets[i])
            width = 2 * budget + 1
            result = align(text, data, b * width - len(data), 2 * width - 1, budget)
            if result and (self.owners[i] not in best or result < best[self.owners[i]]):
                best[self.owners[i]] = result
        for i, (edits, start, end) in best.items():
            yield self.ids[i], start, end, edits


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each document and each benchmark item inside it.

    Texts are compared in lower case with single spaces; places and edits count bytes of that
    form, of the match with the fewest edits, the first of equals.  An item of over 400 bytes is found
    by any of its overlapping stretches of that size, so a document that quotes 600 bytes of it
    in a row is found too; the place is then that of one stretch.  Short items get the smaller
    budget that shared q-grams can prove, and items under 16 bytes are not searched for.  Null texts hold nothing; a null document id is passed on.
    The benchmark is a query set of any size: each block of at most about 8 MB of items meets all documents.
    """
    found = None
    for items in _item_blocks(benchmark, edit_rate, item_col, text_col):
        leaks = _leaks(by_id(docs, id_col, text_col), items)
        found = leaks if found is None else found.union(leaks)
    return found


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, text_col: str = "text",
                         item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    for items in _item_blocks(benchmark, edit_rate, item_col, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        docs = filter_texts(docs, lambda texts, shared=shared: [next(shared.value.found_in(plain(t)), None) is None for t in texts], text_col)
    return docs


def _item_blocks(benchmark: DataFrame, edit_rate: float, item_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark's items in blocks that are small enough to send to every worker; one block at least."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("item_id is not null and text is not null")
    blocks = max(1, math.ceil(2 * (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        rows = [(r["item_id"], text) for r in rows if len(text := plain(r["text"])) >= Q]
        yield Items([i for i, _ in rows], [t for _, t in rows], edit_rate)


def _leaks(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, *leak) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for leak in shared.value.found_in(plain(text))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                          names=[c.split()[0] for c in LEAKS.split(", ")])
    return map_texts(docs, search, LEAKS)
