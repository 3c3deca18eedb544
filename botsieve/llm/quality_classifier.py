"""Document quality by gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and flattened into arrays, so that a
batch of documents walks all levels of a tree in a few numpy steps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import by_id, filter_texts, map_texts

N_STATISTICS = 16
_CLASSES = [b"#*$%&", b"|<>", b"!?", b".", b",;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n", b"()[]{}\"'=/\\_-+@"]


def statistics(text: str | None) -> list[float]:
    """Sizes, character mix and repetition of one text; all zero for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    n, chars = len(words), len(text)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    lines = [line for line in data.split(b"\n") if line.strip()]
    mixture = [counts[list(c)].sum() / chars for c in _CLASSES]
    return [math.log1p(n), lengths.mean(), lengths.std(), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), counts[128:].sum() / chars, *mixture]


@dataclass
class Trees:
    """Complete binary trees of one depth as arrays: tree by node, tree by leaf."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, penalty: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels by the logistic loss.  Without rows the score is 0.5."""
    inner = (1 << depth) - 1
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    limit, leaf = np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1))
    rate_one = (labels.sum() + 0.5) / (len(labels) + 1)
    start = math.log(rate_one / (1 - rate_one))
    if len(set(labels.tolist())) < 2:
        return Trees(feature, limit, leaf, start)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)])
    total = np.full(len(rows), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            cut_at = np.full(width, bins)
            for f, column in enumerate(binned):
                slot = (node - first) * bins + column
                g = np.bincount(slot, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(slot, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
                top = gain[:, :-1].argmax(axis=1)
                found = gain[np.arange(width), top]
                better = found > best
                best[better], cut_at[better] = found[better], top[better]
                feature[t, first:first + width][better] = f
                limit[t, first:first + width][better] = cuts[f][top[better]]
            node = 2 * node + 1 + (binned[feature[t, node], np.arange(len(rows))] > cut_at[node - first])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t][node - inner]
    return Trees(feature, limit, leaf, start)


def _statistics_table(docs: DataFrame) -> DataFrame:
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, pa.list_(pa.float64()))],
                                          names=["doc_id", "statistics"])
    return map_texts(docs, measure, "doc_id long, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> Trees:
    """Learn from the labelled documents; of more than ``max_rows`` labels, an even sample by hashed id."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = (known.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    chosen = by_id(docs, id_col, text_col).join(F.broadcast(known.select("doc_id").distinct()), "doc_id")
    found = _statistics_table(chosen).join(F.broadcast(known), "doc_id").orderBy("doc_id").toPandas()
    rows = np.array(found["statistics"].tolist(), dtype=float).reshape(-1, N_STATISTICS)
    return grow_trees(rows, found["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text is good, from the text alone.

    Null texts and texts without words get the score of a text whose statistics are all zero.
    """
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([statistics(t) for t in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(trees.score(rows))],
                                          names=["doc_id", "score"])
    return map_texts(by_id(docs, id_col, text_col), score, "doc_id long, score double")


def keep_good(docs: DataFrame, trees: Trees, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    return filter_texts(docs, lambda texts: (trees.score(np.array([statistics(t) for t in texts])) >= least).tolist(), text_col)
