"""Words, shingles and counts of texts as 64-bit hashes, and bounded key filters.

Hashes travel packed: a task deals its hashes to buckets and sends each bucket
as one binary column of little-endian numbers, which costs a few bytes for each
hash where a row would cost dozens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

FILTER_BITS = 1 << 27
BITMAP_BITS = 1 << 15  # of the bitmaps that Spark's bitmap functions build


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text: A-Z in lower case, parted by blanks, tabs and line breaks."""
    found = text.encode().lower().split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter numbers over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of a shorter text, of all its words."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    out = mix(hashes[:last] + np.uint64(size))
    for i in range(1, size):
        out = mix(out + hashes[i : i + last])
    return out


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def dealt(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Keys and columns beside them, packed by bucket (key modulo ``buckets``)."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [c[order] for c in (keys, *columns)]
    for b in np.flatnonzero(np.diff(bounds)):
        yield int(b), [c[bounds[b] : bounds[b + 1]].tobytes() for c in columns]


def unpacked(column, dtype) -> np.ndarray:
    """All numbers of a packed Arrow column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slices(batch: pa.RecordBatch, text_col: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``size`` bytes at most; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class KeyFilter:
    """Which 64-bit keys a set may hold: no false misses. It has 8 to 16 bits for each
    of ``size`` keys, so at most one of eight other keys passes; 16 MB where the
    size isn't given."""

    def __init__(self, keys: DataFrame, column: str, size: int | None = None):
        self.places = FILTER_BITS if size is None else max(BITMAP_BITS, 1 << (8 * size).bit_length())
        place = F.pmod(F.col(column), F.lit(self.places))
        rows = (
            keys.select(F.floor(place / BITMAP_BITS).cast("int").alias("part"), (place % BITMAP_BITS).alias("bit"))
            .groupBy("part")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
            .collect()
        )
        self.bits = np.zeros((self.places // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
        for row in rows:
            self.bits[row.part] = np.frombuffer(row.bits, np.uint8)
        self.bits = self.bits.ravel()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.int64) % self.places
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
