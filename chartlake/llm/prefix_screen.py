"""A count-min sketch that tells which digests can occur more than once.

Each digest has one counter in each of four rows. Since counters are never too low, a digest with a
counter of one is unique. Counters stop at two, so a row is a pair of bitmaps: met, and met again. Tasks
send their bitmaps in slices, which are merged apart from one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 4

#: Counters of a row at most. With more digests than this more of them stay suspect, which changes no result.
MOST_COUNTERS = 1 << 23

#: Counters of a slice, at most.
SLICE = 1 << 16


def counters_for(digests: int) -> int:
    """Counters of a row for so many digests: a power of two, twice as many where the bound allows it."""
    return min(MOST_COUNTERS, 1 << max(10, (2 * digests).bit_length()))


def counters_of(digests: np.ndarray, width: int) -> np.ndarray:
    """The numbers of the counters of each digest, given as two 64-bit integers; one column a row."""
    row = np.arange(ROWS, dtype=np.uint64)
    place = (digests[:, :1] + row * (digests[:, 1:] | np.uint64(1))) & np.uint64(width - 1)
    return (place + row * np.uint64(width)).astype(np.int64)


def flat_digests(lists: pa.Array) -> np.ndarray:
    """All 16-byte digests of an Arrow column of lists, as pairs of 64-bit integers."""
    values = lists.flatten().cast(pa.binary(16)) if len(lists) else pa.array([], pa.binary(16))
    return np.frombuffer(values.buffers()[1] or b"", np.uint64, 2 * len(values), 16 * values.offset).reshape(-1, 2)


def repeated_counters(table: DataFrame, column: str, digests: int) -> np.ndarray:
    """A bit for each counter: whether the digests in a column of lists met it more than once."""
    width = counters_for(digests)
    part = min(SLICE, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, again = np.zeros(ROWS * width, bool), np.zeros(ROWS * width, bool)
        for batch in batches:
            for row in counters_of(flat_digests(batch.column(0)), width).T:
                used, times = np.unique(row, return_counts=True)
                again[used] |= met[used] | (times > 1)
                met[used] = True
        met, again = np.packbits(met).reshape(-1, part // 8), np.packbits(again).reshape(-1, part // 8)
        (used,) = np.nonzero(met.any(axis=1))
        for number in used.tolist():
            yield pa.RecordBatch.from_pydict({"slice": [number], "met": [met[number].tobytes()], "again": [again[number].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for number, met, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                met, again = int.from_bytes(met), int.from_bytes(again)
                old, more = merged.get(number, (0, 0))
                merged[number] = old | met, more | again | old & met
        for number, (_, again) in merged.items():
            yield pa.RecordBatch.from_pydict({"slice": [number], "again": [again.to_bytes(part // 8)]})

    slices = table.select(column).mapInArrow(count, "slice long, met binary, again binary").repartition("slice")
    out = np.zeros((ROWS * width // part, part // 8), np.uint8)
    for row in slices.mapInArrow(merge, "slice long, again binary").collect():  # as many bits as there are counters
        out[row["slice"]] = np.frombuffer(row["again"], np.uint8)
    return out.reshape(-1)


def may_repeat(digests: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Whether each digest can have been counted more than once."""
    counters = counters_of(digests, len(again) * 8 // ROWS)
    return (again[counters >> 3] >> (7 - (counters & 7)) & 1).all(axis=1)
