"""Which tokens of one tokenizer stand for which of another, document by document and corpus-wide.

Both token lists cover the same bytes, so they are compared by the bytes at which tokens end.  Long
stretches are one-to-one at a fixed shift between the two lists: the search doubles its step along that
diagonal while the ends agree.  Where they stop agreeing, tokens are taken from the list that lags behind
until both end together, and the new shift holds from there.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import by_id, map_texts, saved
from botsieve.llm.token_caches import BYTE_LETTERS

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
# how byte-level tokenizers part a text before they merge bytes
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_LINKS = 64


def shared_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list lie before every byte at which tokens of both end; the lists end at the same byte."""
    cuts_a: list[int] = []
    cuts_b: list[int] = []
    size, a, b = len(a), [*a, -1], [*b, -2]  # no stretch reaches past the lists
    i = j = 0
    while i < size:
        start, step = i, 4
        while a[i:i + step] == b[j:j + step]:
            i += step
            j += step
            step *= 2
        while step > 1:  # the difference lies within the last step
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i += step
                j += step
        if i > start:
            cuts_a.extend(range(start + 1, i + 1))
            cuts_b.extend(range(j - i + start + 1, j + 1))
            if i == size:
                break
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i += 1
        j += 1
        cuts_a.append(i)
        cuts_b.append(j)
    return cuts_a, cuts_b


def byte_level(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder of ordinary text for a byte-level tokenizer's JSON text, and the bytes of each of its ids.

    Its ids must be in merge order, as that is how the encoder ranks merges.
    """
    parts = json.loads(definition)
    vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("the first tokenizer must be byte-level, with ids in merge order")
    special = {t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(map(BYTE_LETTERS.__getitem__, token)): i for token, i in vocab.items() if i not in special}
    data = [b""] * (max(vocab.values()) + 1)
    for token, i in ranks.items():
        data[i] = token
    return tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), data


class Pair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.a, self.bytes_a = byte_level(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # what an id looks like in a printed group, followed by what comes after it there
        self.printed = [b"%d%s" % (i, mark) for marks, n in ((b",|", len(self.bytes_a)), (b",;", len(pieces))) for mark in (marks[:1], marks[1:]) for i in range(n)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a blank and the text; none for an empty text or one that either doesn't keep byte by byte."""
        if text:
            a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)  # the piece model adds the blank itself
            if b"".join(map(self.bytes_b.__getitem__, b)) == b"".join(map(self.bytes_a.__getitem__, a)) == f" {text}".encode():
                return np.array(a), np.array(b)
        return (np.zeros(0, dtype=np.int64),) * 2

    def align(self, text: str | None) -> tuple:
        """Tokens of each, groups, links, the groups in print, and packed id pairs with how often each is linked."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, 0, 0, "", [], []
        cuts_a, cuts_b = map(np.array, shared_ends(np.cumsum(self.sizes_a[a]).tolist(), np.cumsum(self.sizes_b[b]).tolist()))
        in_a, in_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        pairs, times = _linked(a, b, cuts_a - in_a, cuts_b - in_b, in_a, in_b)
        return len(a), len(b), len(in_a), int((in_a * in_b).sum()), self._print(a, b, cuts_a, cuts_b, in_a, in_b), pairs, times

    def _print(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
        shown = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        shown[np.arange(len(a)) + np.repeat(cuts_b - in_b, in_a)] = a + last_a * len(self.bytes_a)
        shown[np.arange(len(b)) + np.repeat(cuts_a, in_b)] = 2 * len(self.bytes_a) + b + last_b * len(self.bytes_b)
        return b"".join(map(self.printed.__getitem__, shown.tolist()))[:-1].decode()


def _linked(a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs that share a group, packed into one number, and how many token pairs have them."""
    links = in_a * in_b
    small = links <= MOST_LINKS
    group = np.repeat(np.flatnonzero(small), links[small])
    within = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    keys = [a[from_a[group] + within // in_b[group]] << 32 | b[from_b[group] + within % in_b[group]]]
    counts = [np.ones(len(group), dtype=np.int64)]
    for g in np.flatnonzero(~small):  # long runs of one character, which repeat few ids
        (one, n), (other, m) = (np.unique(ids[start:start + size], return_counts=True) for ids, start, size in ((a, from_a[g], in_a[g]), (b, from_b[g], in_b[g])))
        keys.append((one[:, None] << 32 | other).ravel())
        counts.append((n[:, None] * m).ravel())
    pairs, where = np.unique(np.concatenate(keys), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(counts)).astype(np.int32)


@lru_cache(maxsize=1)
def _pair(definition: str, model: bytes) -> Pair:
    return Pair(definition, model)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text, led by a blank, in tokens of a byte-level tokenizer (a) and a piece model (b), matched up.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times``.  The bytes at which tokens of both
    end part a text into groups, in print ``a1,a2|b1;a3|b2,b3``; all tokens of a group are linked across.
    ``pairs`` holds the distinct linked ids as ``a * 2**32 + b``, ``times`` the links of each.  Texts that are
    null or empty, or that either tokenizer changes, have no tokens, an empty ``groups`` and no pairs.  Every
    input row gives one row, repeated rows and null ids included.  Both files are read on the driver only.
    """
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        pair = _pair(*shared.value)
        columns = list(zip(*map(pair.align, batch.column("text").to_pylist())))
        types = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns, types)], names=[c.split()[0] for c in ALIGNED.split(", ")])

    return map_texts(by_id(docs, id_col, text_col), align, ALIGNED)


def count_links(aligned: DataFrame, most_frequent: int = 100_000) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    An id pair counts once for each row that links it.  ``count_sum`` adds up the counts of a row's links;
    ``n_best`` tells how many of them have the highest count of their a id, ties included.  Rows without
    links have zeros.  Pairs that hold over one in ``most_frequent`` of all entries are fewer than that
    number, so their counts go to every task; only the rare rest is dealt out by pair.
    """
    rows = saved(aligned.drop("n_best", "count_sum").select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "aligned")
    links = rows.select("id", F.explode(F.arrays_zip("row.pairs", "row.times")).alias("link")).select("id", "link.pairs", "link.times")
    counts = saved(links.groupBy("pairs").agg(F.count("*").alias("n")), "pair_counts")
    id_a = F.shiftright("pairs", 32).alias("id_a")
    best = counts.groupBy(id_a).agg(F.max("n").alias("most"))  # no longer than the vocabulary
    judged = counts.select("*", id_a).join(F.broadcast(best), "id_a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    often = (counts.agg(F.sum("n")).first()[0] or 0) // most_frequent
    frequent, rare = F.broadcast(judged.where(F.col("n") > often)), judged.where(F.col("n") <= often)
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    found = links.join(frequent, "pairs", "left")
    common = found.where("n is not null").groupBy("id").agg(*sums)
    others = found.where("n is null").select("pairs", "id", "times").join(rare, "pairs").groupBy("id").agg(*sums)
    totals = common.union(others).groupBy("id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(totals, "id", "left").select("row.*", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum")).drop("pairs", "times")
