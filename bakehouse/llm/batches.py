"""Helpers shared by the text operators: bounded slices of Arrow batches, words as arrays, names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.sources.tables import table_path

# Text handled at once inside a task. A single longer document forms a slice of its own.
SLICE_BYTES = 1 << 20

# An odd constant and its inverse modulo 2^64, for hashes by powers.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold of its id's checksum (a null id never does)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, compared without case as Spark does."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with a higher count ``n`` than some bound, at most ``most`` of them, found without sorting.

    Counts are told apart to about a percent, so the rows left out are little rarer than those kept.
    """
    step = F.floor(F.log2("n") * 64)
    least, total = 0, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            least = row["step"] + 1
            break
    return counts.filter(step >= least)


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, with the texts as UTF-8.

    A null text is an empty one.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1])
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(column):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(begin, end - begin), [x or b"" for x in column.slice(begin, end - begin).to_pylist()]
            begin = end


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, a zero byte after each, and where each text begins."""
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    starts = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=starts[1:])
    return data, starts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """64-bit hashes of ranges of some bytes, from running sums of the bytes times powers of a constant."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        powers, self.inverse = np.full(n, HASH_BASE), np.full(n, _BASE_INVERSE)
        powers[0] = self.inverse[0] = 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=self.sums[1:])
        self.inverse = np.cumprod(self.inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, size: int) -> np.ndarray:
        """The hashes of all ranges of ``size`` bytes."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[:-size])


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of the bytes."""
    return RangeHashes(data).of(start, end)
