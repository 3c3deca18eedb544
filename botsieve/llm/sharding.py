"""Stable placement of rows on shards by a permutation-filled lookup table.

Every shard walks its own permutation of the slots of a prime-sized table, and the shards
take turns claiming the next free slot.  Each ends up with the same number of slots to within
one, and adding or removing a shard moves few rows besides those that must move.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) that owns each slot; ``slots`` is a prime above the shard count."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must have distinct names, and there must be one at least")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    at = [crc32(f"offset {s}".encode()) % slots for s in shards]
    step = [crc32(f"skip {s}".encode()) % (slots - 1) + 1 for s in shards]
    owners, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owners[at[shard]] = shard
            free -= 1
    return owners


def assign_shards(df: DataFrame, shards: list[str], key: str | Column = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` added; columns of those names are replaced.

    A row's slot is the hash of its key, so equal keys share a shard.  Rows without a key
    are dealt out by the hash of all their columns instead of meeting on one shard.  The
    slot table has ``slots`` rows, which bounds what is broadcast.
    """
    key = F.col(key) if isinstance(key, str) else key
    names = [c for c in df.columns if c not in ("slot", "shard")]
    placed = df.withColumn("slot", F.pmod(F.when(key.isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key)), F.lit(slots)))
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    table = df.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    table = table.select(F.col("slot").cast("long"), F.element_at(F.lit(shards), F.col("owner").cast("int") + 1).alias("shard"))
    return placed.select(*names, "slot").join(F.broadcast(table), "slot").select(*names, "slot", "shard")
