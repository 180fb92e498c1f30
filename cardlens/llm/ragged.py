"""Lists of different lengths as one flat numpy array and the offsets where each list starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each list and, last, the end of all."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``rows``, one after the other, with their own offsets."""
    lengths = np.diff(offsets)[rows]
    out = offsets_of(lengths)
    index = np.arange(out[-1]) + np.repeat(offsets[rows] - out[:-1], lengths)
    return values[index], out


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of one column hold about ``most_bytes`` at most (a longer row stands alone)."""
    import pyarrow.compute as pc

    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
