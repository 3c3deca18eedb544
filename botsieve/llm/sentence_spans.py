"""Removal of repeated passages by hashing runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import by_id, map_batches, map_texts, powers, prefix_hashes, saved, span_hashes, word_spans

_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?")] = True
# Stops of other scripts, with the quotes and brackets that they close; no space need follow them.
_OTHER_STOPS = re.compile("(?:。|！|？|｡|؟|۔|।|॥|።|။|។)+(?:」|』|”|’|）|\"|')*".encode())
# First and last characters of the blocks whose scripts put no spaces between words, as their first two UTF-8 bytes.
_UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0B3)]


def sentences(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers where sentences start, with the word count last; byte starts and ends of the words.

    A sentence ends with a word that ends in a stop, or at a line break.
    """
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(1, dtype=np.int64), starts, ends
    stops = np.zeros(0, dtype=np.int64)
    if data.max() >= 0xD8:
        stops = np.array([m.end() for m in _OTHER_STOPS.finditer(data.tobytes())], dtype=np.int64)
        inside = stops[stops < ends[np.searchsorted(starts, stops) - 1]]
        starts, ends = np.sort(np.append(starts, inside)), np.sort(np.append(ends, inside))
    lines = np.cumsum(data == 10)
    last = _STOPS[data[ends - 1]]
    last[np.searchsorted(ends, stops)] = True
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1] - 1]
    last[-1] = True
    return np.append(0, np.flatnonzero(last) + 1), starts, ends


def _sizes(data: np.ndarray, firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words before each sentence; two characters of a script without spaces count as one word."""
    words = np.ones(len(starts), dtype=np.int64)
    if len(starts) and data.max() >= 0xE0:
        at = np.flatnonzero(data[:-1] >= 0xE0)
        pairs = data[at].astype(np.int64) << 8 | data[at + 1]
        chars = np.zeros(len(data) + 1, dtype=np.int64)
        for low, high in _UNSPACED:
            chars[at[(pairs >= low) & (pairs <= high)] + 1] = 1
        chars = np.cumsum(chars)
        words = np.maximum(words, (chars[ends] - chars[starts]) // 2)
    return np.append(0, np.cumsum(words))[firsts]


def _runs(data: np.ndarray, k: int, min_words: int, enough_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of sentences to compare, and the numbers of their first sentences and of those after them.

    They are the runs of ``k`` sentences with ``min_words``, the shortest runs from and up to each
    sentence that reach ``enough_words``, and the whole text; without those that the first kind covers.
    """
    firsts, starts, ends = sentences(data)
    size, n = _sizes(data, firsts, starts, ends), len(firsts) - 1
    long = size[k:] - size[:-k] >= min_words
    a = np.flatnonzero(long)
    forth, back = np.searchsorted(size, size[:-1] + enough_words), np.searchsorted(size, size[1:] - enough_words, side="right") - 1
    whole = [0] if size[-1] >= min_words else []
    start = np.concatenate([np.flatnonzero(forth <= n), back[back >= 0], whole]).astype(np.int64)
    end = np.concatenate([forth[forth <= n], np.flatnonzero(back >= 0) + 1, [n for _ in whole]]).astype(np.int64)
    short = np.append(0, np.cumsum(~long))
    own = (end - start < k) | (short[np.maximum(end - k + 1, 0)] > short[np.minimum(start, len(short) - 1)])
    start, end = np.divmod(np.unique(np.append(a, start[own]) * (n + 1) + np.append(a + k, end[own])), n + 1)
    words = span_hashes(prefix_hashes(data), starts, ends)
    prefix = np.append(np.uint64(0), np.cumsum(words * powers(len(words))[0]))
    return span_hashes(prefix, firsts[start], firsts[end]).view(np.int64), start, end


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _common_runs(runs: DataFrame) -> list[int]:
    """The runs that fill more than about a two-thousandth of all rows, so 2,000 or so at most.

    They are told from a sample: which runs are here changes how the work is spread, not its result.
    """
    enough = max(20, runs.count() // 200_000)
    return [r["run"] for r in runs.sample(0.01, seed=1).groupBy("run").count().where(F.col("count") > enough).collect()]


class FirstPlaces:
    """The first document and place of some runs."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        self.run, self.doc, self.at = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T

    def later(self, doc_id: int, hashes: np.ndarray) -> np.ndarray:
        """Places in a document, which has the runs ``hashes``, where one of these runs comes again."""
        if not len(self.run):
            return np.zeros(0, dtype=np.int64)
        which = np.minimum(np.searchsorted(self.run, hashes), len(self.run) - 1)
        return np.flatnonzero((self.run[which] == hashes) & ((self.doc[which] != doc_id) | (self.at[which] != np.arange(len(hashes)))))


def remove_repeated_passages(docs: DataFrame, k: int = 3, min_words: int = 10, enough_words: int = 20,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages that an earlier document, or an earlier place, has too.

    Returns ``doc_id, n_sentences, n_removed, text``.  A passage is any run of whole sentences that has
    ``enough_words``, or ``min_words`` if it has ``k`` sentences or is the whole text.  The first by id and
    place stays, and sentences covered by any other are taken out.  Null texts stay null.  Rows
    with a null id come back whole.
    """
    docs = by_id(docs, id_col, text_col)

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_runs(_bytes(t), k, min_words, enough_words)[0] for t in batch.column("text").to_pylist()]
        ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), [len(h) for h in found])))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.concatenate([np.arange(len(h), dtype=np.int32) for h in found])), pa.array(np.concatenate(found))], names=["doc_id", "at", "run"])

    runs = saved(map_texts(docs.where("doc_id is not null"), spans, "doc_id long, at int, run long"), "runs")
    place = F.struct("doc_id", "at")

    def firsts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("run", "first")

    # the first places of common runs go to the texts, which are only marked here by a place of -1; all others meet by a shuffle
    common = F.col("run").isin(_common_runs(runs))
    many, few = runs.where(common), runs.where(~common)
    known = runs.sparkSession.sparkContext.broadcast(FirstPlaces([tuple(r) for r in firsts(many).select("run", "first.*").collect()]))
    repeated = few.join(firsts(few), "run").where(place != F.col("first")).select("doc_id", "at", "run")
    marked = many.select("doc_id", F.lit(-1).alias("at"), F.lit(0).cast("long").alias("run")).distinct()
    again = repeated.union(marked).groupBy("doc_id").agg(F.collect_set(F.struct("at", "run")).alias("again"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            again = batch.column("again")
            at, run = (c.to_numpy(zero_copy_only=False) for c in again.flatten().flatten())
            upto = np.cumsum(pc.fill_null(pc.list_value_length(again), 0).to_numpy(zero_copy_only=False))
            for doc_id, text, low, high in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), np.append(0, upto), upto):
                data = _bytes(text)
                firsts, starts, _ = sentences(data)
                gone = np.zeros(len(firsts), dtype=np.int64)
                if high > low:
                    hashes, start, end = _runs(data, k, min_words, enough_words)
                    # rows that share an id each look for their own runs only
                    there = (at[low:high] >= 0) & (at[low:high] < len(hashes))
                    own = at[low:high][there]
                    own = np.append(own[hashes[own] == run[low:high][there]], known.value.later(doc_id, hashes))
                    np.add.at(gone, start[own], 1), np.add.at(gone, end[own], -1)
                gone = np.cumsum(gone)[:-1] > 0
                if gone.any():
                    bounds = np.append(starts, len(data))[firsts]
                    text = b"".join(data[a:b].tobytes() for a, b, out in zip(bounds, bounds[1:], gone) if not out).decode()
                totals.append(len(gone)), removed.append(int(gone.sum())), texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], names=["doc_id", "n_sentences", "n_removed", "text"])

    return map_batches(docs.join(again, "doc_id", "left"), clean, "doc_id long, n_sentences long, n_removed long, text string")
