"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """UTF-8 bytes of a text column; a null text counts as empty."""
    return values(batch.column(name))


def values(column: pa.Array) -> Iterator[bytes]:
    """Bytes of a text or binary array; a null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def whole(column: pa.Array) -> np.ndarray:
    """A 64-bit integer column without nulls as numpy values."""
    return column.cast(pa.int64()).to_numpy(zero_copy_only=False)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
