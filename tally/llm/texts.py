"""Split and hash the words of a whole Arrow batch of texts at once.

Spark hands Python tasks their rows in Arrow batches, in which all texts lie back to back in one
UTF-8 buffer. ``word_slices`` works on that buffer with numpy, in slices of about a megabyte, so
its memory depends on the slice (or the longest single text), not on the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
#: Odd, so that it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

#: Lower-cases A-Z and leaves every other byte alone.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

#: Bytes of words: digits, letters and every character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = WORD_BYTES[ord("a") : ord("z") + 1] = WORD_BYTES[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... n - 1, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """The words of consecutive texts of a batch."""

    first: int  # place in the batch of the first text
    texts: int  # how many texts
    data: np.ndarray  # their bytes, A-Z lower-cased
    offsets: np.ndarray  # where each text starts in ``data``, and the end
    start: np.ndarray  # of each word in ``data``
    end: np.ndarray
    row: np.ndarray  # text of each word, from 0
    powers: tuple[np.ndarray, np.ndarray]  # of the hash base and of its inverse

    @property
    def bounds(self) -> np.ndarray:
        """Number of the first word of each text, and the end."""
        return np.searchsorted(self.row, np.arange(self.texts + 1))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``longest`` bytes."""
        up, down = self.powers
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((sums[end] - sums[self.start]) * down[self.start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return places, np.frombuffer(data or b"", dtype=np.uint8)


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, min(j, n)
        i = j


def word_slices(column: pa.Array, inside: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """The runs of ``inside`` bytes in every text of ``column``."""
    offsets, data = text_buffer(column)
    parts = list(slices(offsets))
    longest = max((offsets[j] - offsets[i] for i, j in parts), default=0) + 1
    up_down = powers(HASH_BASE, longest), powers(pow(HASH_BASE, -1, 1 << 64), longest)
    for i, j in parts:
        own = offsets[i : j + 1] - offsets[i]
        raw = FOLD[data[offsets[i] : offsets[j]]]
        border = np.zeros(len(raw) + 1, dtype=bool)
        border[own] = True
        held = np.zeros(len(raw) + 2, dtype=bool)
        held[1:-1] = inside[raw]
        now = held[1:-1]
        start = np.flatnonzero(now & (~held[:-2] | border[:-1]))
        end = np.flatnonzero(now & (~held[2:] | border[1:])) + 1
        yield Words(i, j - i, raw, own, start, end, np.searchsorted(own, start, side="right") - 1, up_down)


def runs_of(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` consecutive words of one text."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(HASH_BASE) + hashes[k : k + count]
    whole = np.flatnonzero(row[:count] == row[n - 1 : n - 1 + count])
    return whole, mix(total[whole])


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))


def bounded_sample(rows: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their ids.

    Rows are thinned to a few times ``most`` before the last ones are chosen, so that what tasks
    hand over does not grow with their number.
    """
    one_in = max(1, rows.count() // (4 * most))
    thin = rows.where(F.pmod(F.xxhash64(id_col), F.lit(one_in)) == 0)
    return thin.orderBy(F.xxhash64(id_col, F.lit(1)), id_col).limit(most)


#: Column that ``rows_with_ids`` adds: the id, with a stand-in for null.
ROW_KEY = "_row_key"


def rows_with_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in the one column of ``ids``; null meets null."""
    key = lambda column: F.coalesce(column.cast("long"), F.lit(-(2**63)))
    wanted = ids.select(key(F.col(f"`{ids.columns[0]}`")).alias(ROW_KEY))
    return docs.withColumn(ROW_KEY, key(F.col(f"`{id_col}`"))).join(
        wanted, ROW_KEY, "left_semi"
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
