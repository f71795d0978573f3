"""Conversions between Arrow binary arrays and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def unpack_binary(
    values: pa.Array, dtype: object = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy view of a binary array's data and each value's offset into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``items`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``target_weight``. An oversized row ends its chunk."""
    chunk_ids = (np.cumsum(weights) - weights) // target_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )
