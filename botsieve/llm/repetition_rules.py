"""Quality rules on the repetition inside each text, found with a suffix array over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.llm.texts import by_id, map_texts, run_hashes, word_hashes

SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_covered_words long, longest_repeat long")


def covered(spans: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """How many of ``n`` places lie in the union of spans starting at ``spans``."""
    change = np.bincount(spans, minlength=n + 1) - np.bincount(spans + lengths, minlength=n + 1)
    return int((np.cumsum(change)[:n] > 0).sum())


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that starts elsewhere too.

    Ranks of runs of 1, 2, 4, ... words sort the suffixes; the same ranks, from long runs to
    short, give the common prefix of neighbours in that order, whose larger side is the answer.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1 and (1 << len(ranks)) <= 2 * n:
        step, rank = 1 << (len(ranks) - 1), ranks[-1]
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = rank[step:] + 1
        ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size, rank = 1 << level, np.append(ranks[level], -1)
        ends = np.maximum(a, b) + size <= n
        same = ends & (rank[np.minimum(a, n)] == rank[np.minimum(b, n)])
        common[same] += size
        a[same] += size
        b[same] += size
    out = np.zeros(n, dtype=np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def measure(text: str | None, min_repeat: int) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated threes, covered words, longest repeat."""
    data = (text or "").encode()
    words = word_hashes(text)
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    threes = run_hashes(words, 3)
    _, where, counts = np.unique(threes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[where] > 1)
    repeats = longest_repeats(words)
    found = np.flatnonzero(repeats >= min_repeat)
    return (len(words), len(text or "") - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            covered(again, np.full(len(again), 3), len(words)),
            covered(found, repeats[found], len(words)), int(repeats.max(initial=0)))


def judge_repetition(docs: DataFrame, min_repeat: int = 10, covered_percent: int = 30, longest_percent: int = 20,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every whole text, and whether it is kept.

    A text fails the base rules with under 50 words, or with more than half of its words in
    three-word runs that it repeats.  Of the others, one is dropped when runs of at least
    ``min_repeat`` words that it repeats cover over ``covered_percent`` of its words, or when
    the longest of them has over ``longest_percent`` of its words.  Null texts have no words.
    """
    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = np.array([measure(t, min_repeat) for t in batch.column("text").to_pylist()], dtype=np.int64)
        n, _, _, _, repeated, inside, longest = table.T
        failed = (n < 50) | (100 * repeated > 50 * n)
        repetitive = (100 * inside > covered_percent * n) | ((longest >= min_repeat) & (100 * longest > longest_percent * n))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *map(pa.array, table.T[:5]), pa.array(failed),
             pa.array(~failed & ~repetitive), pa.array(inside), pa.array(longest)],
            names=[c.split()[0] for c in MEASURES.split(", ")])

    return map_texts(by_id(docs, id_col, text_col), judge, MEASURES)
