"""Shared helpers: Arrow batches of texts, hashed words, tables cut from their lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import botsieve
from botsieve.session import run_dir

BATCH_BYTES = 8 << 20
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with batches bounded by bytes, so that long texts fit.

    Workers on this machine look for the package where it was imported from.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(botsieve.__file__).parents[1]))
    return df.mapInArrow(fn, schema)


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``fn`` applied to every Arrow batch of ``df``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return map_batches(df, each, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[str | None]], list[bool]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, for which ``keep`` says so; it is called with one batch of texts."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch.column(batch.schema.get_field_index(text_col)).to_pylist()), pa.bool_()))

    return map_batches(docs, each, docs.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: its lineage ends there."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns (doc_id, text) alone, whatever else ``docs`` holds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            full = np.full(size, base, dtype=np.uint64)
            full[0] = 1
            _powers[i] = np.multiply.accumulate(full)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Polynomial hashes of every prefix of ``data`` (uint8), the empty one first."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` from the prefix hashes; equal bytes give equal hashes."""
    inverse = powers(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words: runs free of space, tab and line-break bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash for each word of ``text``; ``lower`` ignores the case of A-Z."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(prefix_hashes(data, _BYTE_LOWER if lower else _BYTE), starts, ends)


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` consecutive values; empty when there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, k):
        out = out * _BASE + hashes[i:i + n]
    return mix(out + np.uint64(k))
