"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Signatures keep the low four bits of 128 minima.  Documents that share a band of four whole
minima fall into one candidate group; inside a group the collision-corrected share of equal
bits picks the pairs worth checking, and full sets decide.  A pair at the similarity limit
misses all 32 bands about five times in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.components import connected_components
from botsieve.llm.texts import by_id, map_batches, map_texts, mix, run_hashes, saved, word_hashes

MINIMA, BITS, BAND = 128, 4, 4
_SLACK = 0.25  # six standard errors of the estimate from 128 minima
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_NIBBLES = np.uint64(0x1111111111111111)
_WEIGHTS = mix(np.arange(1001, 1001 + BAND, dtype=np.uint64)) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text, lower=True)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def minima(sets: np.ndarray) -> np.ndarray:
    """The smallest value of ``sets`` under each of the hash functions."""
    parts = [(sets[i:i + 512, None] * _FACTORS).min(axis=0) for i in range(0, len(sets), 512)]
    return np.min(parts, axis=0)


def signature(lows: np.ndarray) -> np.ndarray:
    """The low bits of the minima, sixteen to a 64-bit word."""
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    low = (lows & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << shifts, axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one signature to each of many, corrected for low bits that agree by chance."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _NIBBLES).sum(axis=1) / MINIMA
    chance = 1 / (1 << BITS)
    return (equal - chance) / (1 - chance)


def _sketches(words: int):
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, set_ids, signatures, bands = [], [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text, words)
            sizes.append(len(found))
            if not len(found):
                set_ids.append(None), signatures.append(None), bands.append(None)
                continue
            lows = minima(found)
            keys = mix((mix(lows).reshape(-1, BAND) * _WEIGHTS).sum(axis=1) + np.arange(MINIMA // BAND, dtype=np.uint64))
            set_ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            signatures.append(signature(lows).tobytes())
            bands.append(keys.view(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "signature", "bands"])
    return sketch


def _linked(sets: list[np.ndarray], signatures: np.ndarray, parts: np.ndarray, similarity: float) -> Iterator[list[int]]:
    """The rows' components of two rows or more, found without looking at every pair.

    Each row found is compared with the rows not reached yet, so a row that is close to many
    takes them all out of later comparisons.  Rows of one part (not -1) are known to be linked.
    """
    sizes = np.array([len(s) for s in sets])
    percent = round(100 * similarity)
    left = np.arange(len(sets))
    while len(left):
        found, left = [left[0]], left[1:]
        for at in found:
            near = 100 * np.minimum(sizes[at], sizes[left]) >= percent * np.maximum(sizes[at], sizes[left])
            near &= estimated_similarity(signatures[at], signatures[left]) >= similarity - _SLACK
            taken = (parts[left] == parts[at]) & (parts[at] >= 0)
            for i in np.flatnonzero(near & ~taken):
                shared = len(np.intersect1d(sets[at], sets[left[i]], assume_unique=True))
                taken[i] = 100 * shared >= percent * (sizes[at] + sizes[left[i]] - shared)
            found.extend(left[taken])
            left = left[~taken]
        if len(found) > 1:
            yield found


def _confirm(words: int, similarity: float):
    """Links within each (group, block); the input is sorted so that a block's rows are adjacent."""
    def links(rows: list[dict]) -> pa.RecordBatch:
        sets = [shingles(r["text"], words) for r in rows]
        signatures = np.frombuffer(b"".join(r["signature"] for r in rows), dtype=np.uint64).reshape(len(rows), -1)
        parts = np.array([-1 if r["part"] is None else r["part"] for r in rows])
        ids = np.array([r["doc_id"] for r in rows])
        found = [ids[c] for c in _linked(sets, signatures, parts, similarity)]
        return pa.RecordBatch.from_arrays(
            [pa.array([c.min() for c in found for _ in c], pa.int64()), pa.array([i for c in found for i in c], pa.int64())], names=["a", "b"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["grp"], row["block"]) != key:
                    if len(rows) > 1:
                        yield links(rows)
                    key, rows = (row["grp"], row["block"]), []
                rows.append(row)
        if len(rows) > 1:
            yield links(rows)
    return each


def _links_in_blocks(rows: DataFrame, words: int, similarity: float) -> DataFrame:
    blocks = rows.repartition("grp", "block").sortWithinPartitions("grp", "block")
    return map_batches(blocks.select("doc_id", "text", "signature", "grp", "block", "part"), _confirm(words, similarity), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75, id_col: str = "doc_id",
                    text_col: str = "text", block_shingles: int = 2_000_000) -> DataFrame:
    """The group of near copies that every document belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``: two documents are linked when their
    sets of distinct ``words``-word runs (A-Z in lower case) have at least ``similarity`` in
    common, ``component_id`` is the smallest id reached over links, and ``kept`` marks its
    owner.  Texts that are null or have no word are linked with nothing.  A row with a null id
    is kept and linked with nothing.  Rows that repeat an id give one row each.

    Equal sets are joined by their digest first, so copies cost one comparison.  A candidate
    group of over ``block_shingles`` shingles is checked in blocks that share some of its rows;
    what the blocks leave apart is then compared with every block, so no link is lost.
    """
    docs = by_id(docs, id_col, text_col)
    sketches = saved(map_texts(docs, _sketches(words), SKETCH), "sketches")
    leads = saved(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc_id"),
                       F.min_by(F.struct("n_shingles", "signature", "bands"), "doc_id").alias("sketch"))
                  .select("set_id", "doc_id", "sketch.*"), "leads")

    bands = leads.select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last")
    candidates = saved(bands.join(hubs, "band").where("doc_id <> hub")
                       .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "candidates")
    groups = saved(connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("grp")), "groups")
    sizes = (groups.join(leads.select("doc_id", "n_shingles"), "doc_id").groupBy("grp")
             .agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks")))
    members = (groups.join(sizes, "grp").join(leads.select("doc_id", "signature"), "doc_id")
               .join(docs, "doc_id").withColumn("part", F.lit(None).cast("long")))

    own = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # some rows of a large group go to all its blocks and tie them together
    shared = (members.where("blocks > 1 and pmod(xxhash64(doc_id, 1), blocks * 16) = 0 ")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where(F.col("block") != F.pmod(F.xxhash64("doc_id"), F.col("blocks")))).select(own.columns)
    links = saved(_links_in_blocks(own.union(shared), words, similarity), "confirmed")
    large = sizes.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_links_across_blocks(members.where("blocks > 1"), links, words, similarity))
    found = connected_components(links).toDF("doc_id", "component_id")

    of_set = leads.join(found, "doc_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _links_across_blocks(members: DataFrame, links: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between rows of large groups that their own blocks could not show.

    Rows outside the largest part of their group meet every block of the group; of any two
    rows in different parts, one is such a row.
    """
    parts = connected_components(links).toDF("doc_id", "found")
    members = saved(members.drop("part").join(parts, "doc_id", "left")
                    .select("doc_id", "text", "signature", "grp", "blocks", F.coalesce("found", "doc_id").alias("part")), "parts")
    counts = members.groupBy("grp", "part").count()
    largest = counts.groupBy("grp").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    members = members.join(largest, "grp")
    rest = members.where("part <> largest")
    cells = rest.groupBy("grp").agg(F.max("blocks").alias("blocks"), F.sum(F.length("text")).alias("bytes"))
    cells = cells.select("grp", F.greatest(F.lit(1), F.least("blocks", F.ceil(F.col("bytes") / 10_000_000))).cast("int").alias("cells"))
    members, rest = members.join(cells, "grp"), rest.join(cells, "grp")
    row, cell = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("cells"))
    wide = members.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: row * F.col("cells") + c)))
    tall = rest.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("cells") + cell)))
    both = wide.select("doc_id", "text", "signature", "grp", "block", "part").union(
        tall.where((F.col("block") / F.col("cells")).cast("long") != row).select("doc_id", "text", "signature", "grp", "block", "part"))
    return _links_in_blocks(both, words, similarity)
