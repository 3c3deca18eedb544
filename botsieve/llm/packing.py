"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters for a good packing, so the plan is made from those
counts, whose number the sequence length bounds.  Sets of two or three pieces that provably serve at least
as well as any other choice are fixed first.  The pieces left over go, longest first, where they fit best.
The plan lists places for each length, and pieces are numbered within their length to take them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from botsieve.llm.texts import by_id, map_batches, map_texts, saved
from botsieve.llm.token_caches import packed, tokenizer, word_ids

PIECES = "doc_id long, piece int, start long, length long, ids binary"
LENGTH_BITS = 19
Layout = tuple[int, tuple[tuple[int, int], ...]]  # how many sequences, and (length, pieces of it) of each


class Stock:
    """Counts of pieces by length; lengths that run out vanish."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.counts)

    def others(self, used: tuple[int, ...], low: int = 0) -> Iterator[int]:
        """Lengths of the pieces longer than ``low`` beside those ``used``, shortest first, at most three of each."""
        for length in islice(self.lengths, bisect_right(self.lengths, low), None):
            yield from [length] * min(3, self.counts[length] - used.count(length))

    def longest(self, room: int, used: tuple[int, ...]) -> int:
        """The longest piece beside those ``used`` that fits into ``room``, 0 if none does."""
        at = bisect_right(self.lengths, room) - 1
        while at >= 0 and self.counts[self.lengths[at]] <= used.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def take(self, pieces: tuple[int, ...]) -> Layout:
        """Take this set out as often as it is there."""
        kinds = tuple((length, pieces.count(length)) for length in dict.fromkeys(pieces))
        n = min(self.counts[length] // times for length, times in kinds)
        for length, times in kinds:
            self.counts[length] -= n * times
            if not self.counts[length]:
                del self.counts[length]
                del self.lengths[bisect_left(self.lengths, length)]
        return n, kinds


def dominant(stock: Stock, piece: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``piece`` that some best packing holds, as it can stand in for every other set with it.

    A set can stand in for another if the other's pieces fit into the places of its own.
    """
    room = capacity - piece
    best = stock.longest(room, (piece,))
    if not best:
        return (piece,)
    least = list(islice(stock.others((piece,)), 3))
    if best == room or sum(least[:2]) > room or len(least) < 2:
        return piece, best
    if len(least) == 3 and sum(least) <= room:
        return None
    second = stock.longest(room - best, (piece, best))
    if second:
        longer = list(islice(stock.others((piece,), second), 2))
        return None if len(longer) == 2 and sum(longer) <= room else (piece, best, second)
    below = [n for n in stock.others((piece,)) if n < best]
    widest, high = 0, len(below) - 1
    for low in range(len(below)):
        while high > low and below[low] + below[high] > room:
            high -= 1
        if high <= low:
            break
        widest = max(widest, below[low] + below[high])
    return (piece, best) if widest <= best else None


def best_fit(stock: Stock, capacity: int) -> list[Layout]:
    """Pieces, longest first, each in the fullest sequence that still takes it."""
    rooms: list[list[Layout]] = [[] for _ in range(capacity + 1)]
    for length in reversed(stock.lengths):
        left = stock.counts[length]
        for room in range(length, capacity + 1):
            if not left:
                break
            if room == capacity:
                rooms[room] = [(left, ())]
            elif not rooms[room]:
                continue
            each, groups = room // length, rooms[room]
            rooms[room] = []
            for n, held in groups:
                full = min(n, left // each)
                some = left - full * each if full < n else 0
                left -= full * each + some
                for count, pieces in ((full, each), (1 if some else 0, some)):
                    if count:
                        rooms[room - pieces * length].append((count, (*held, (length, pieces))))
                if room < capacity and n > full + (some > 0):
                    rooms[room].append((n - full - (some > 0), held))
    return [layout for layouts in rooms for layout in layouts]


def plan(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Sequences for all pieces: those that are surely right first, then the best fit for the rest."""
    stock, layouts = Stock(counts), []
    for piece in reversed(list(stock.lengths)):
        while piece in stock.counts and (pieces := dominant(stock, piece, capacity)):
            layouts.append(stock.take(pieces))
    return layouts + best_fit(stock, capacity)


class Places:
    """The places of a plan by length and number, as sorted arrays."""

    def __init__(self, layouts: list[Layout]):
        rows, taken, sequence = [], {}, 0
        for n, kinds in layouts:
            offset = 0
            for length, each in kinds:
                first = taken.get(length, 0)
                rows.append((length << (63 - LENGTH_BITS) | first, each, sequence, offset))
                taken[length] = first + n * each
                offset += length * each
            sequence += n
        self.key, self.each, self.sequence, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their length."""
        key = length << (63 - LENGTH_BITS) | number
        at = np.searchsorted(self.key, key, side="right") - 1
        turn, within = np.divmod(key - self.key[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + within * length


def _numbered(column: str, capacity: int):
    """Pieces with the task that read them and their number among its pieces of the same length."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            if length.min(initial=1) < 1 or length.max(initial=1) > capacity:
                raise ValueError(f"pieces must have 1 to {capacity} tokens")
            order = np.argsort(length, kind="stable")
            place, ordered = np.arange(len(length)), length[order]
            first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1])[:len(length)], place, 0))
            number = np.empty_like(length)
            number[order] = place - first + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(length), part, dtype=np.int32)), pa.array(number)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "number"])
    return each


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes in sequences of ``capacity`` tokens.

    Sequences are numbered from 0 and filled without gaps.  Lengths must lie between 1 and ``capacity``,
    which may be up to 2**19 - 1.  All other columns pass through, with nulls and repeated rows; input
    columns named ``sequence_id`` or ``offset`` are replaced.  The driver sees one count for each length.
    """
    if not 0 < capacity < 1 << LENGTH_BITS:
        raise ValueError(f"a sequence must have 1 to {(1 << LENGTH_BITS) - 1} tokens")
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("length"))
    schema = StructType([*rows.schema.fields]).add("part", IntegerType()).add("number", LongType())
    rows = saved(map_batches(rows, _numbered("length", capacity), schema), "pieces")
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = rows.sparkSession.sparkContext.broadcast(Places(plan(counts, capacity)))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        return pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, places.value.find(length, number))], names=["row", "sequence_id", "offset"])

    numbered = rows.join(sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])
    numbered = numbered.select("row", "length", (F.col("number") + F.col("before")).alias("number"))
    placed = map_texts(numbered, place, StructType([rows.schema["row"]]).add("sequence_id", LongType()).add("offset", LongType()))
    return placed.select("row.*", "sequence_id", "offset")


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: pieces are numbered from 0, ``start`` counts the text's
    ids before the piece, and ``ids`` are little-endian 32-bit integers.  Null and empty texts are the end id
    alone; repeated rows and null ids stay.  The tokenizer must drop white space; its file is read on the
    driver only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    one, two, both = (tokenizer(definition).encode(t, add_special_tokens=False).ids for t in ("one", "two", "one \n two"))
    if one + two != both:
        raise ValueError("the tokenizer must drop white space")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = packed([end_id])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        cached = word_ids(shared.value)
        texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        cached.learn(set().union(*texts))
        rows = []
        for doc_id, words in zip(batch.column("doc_id").to_pylist(), texts):
            ids = b"".join(map(cached.__getitem__, words)) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append((doc_id, piece, start // 4, len(part) // 4, part))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in PIECES.split(", ")])

    return map_texts(by_id(docs, id_col, text_col), cut, PIECES)
