"""Helpers to read words out of whole texts, and to keep many small arrays in one numpy array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def words_of(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text between white space, a chunk at a time, so that a very long text needs little memory."""
    start = 0
    while start < len(data):
        end = len(data)
        if end - start > CHUNK_BYTES:
            cut = data.rfind(b" ", start, start + CHUNK_BYTES)
            end = cut if cut > start else data.find(b" ", start + CHUNK_BYTES)
            end = end if end > 0 else len(data)
        yield data[start:end].split()
        start = end


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of some neighbouring runs begins, and where the last one ends."""
    return np.append(0, np.cumsum(sizes))


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """An Arrow array of lists of these sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(sizes), pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def packed(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Lists of numbers of these sizes as binary values, which Spark passes on without looking into them."""
    offsets = (offsets_of(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of packed lists, and all their numbers."""
    if not len(column):
        return np.zeros(0, np.int64), np.zeros(0, dtype)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return np.diff(offsets) // values.itemsize, values
