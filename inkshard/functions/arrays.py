"""Conversions between Arrow columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def binary_matrix(arr: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of equal-length binary values as a (rows, width) uint8 matrix,
    without copying the bytes."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width or 0), dtype=np.uint8)
    offset_type = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=offset_type)[arr.offset:arr.offset + n + 1]
    lengths = np.diff(offsets)
    size = int(lengths[0])
    if not np.all(lengths == size):
        raise ValueError("rows of one batch must have equal byte length")
    data = np.frombuffer(bufs[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.reshape(n, size)


def list_matrix(arr: pa.Array) -> np.ndarray:
    """Rows of equal-length numeric lists as a (rows, width) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(n, -1)


def features_of(batch: pa.RecordBatch, divisor: float = 255.0) -> np.ndarray:
    """Model input of a batch: ``features`` as given, or ``pixels`` bytes / 255."""
    names = batch.schema.names
    if "features" in names:
        return list_matrix(batch.column("features"))
    return binary_matrix(batch.column("pixels")).astype(np.float64) / divisor


def list_array(matrix: np.ndarray) -> pa.Array:
    """A (rows, width) matrix as an Arrow list<double> column."""
    n, d = matrix.shape
    offsets = pa.array(np.arange(0, n * d + 1, d, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel().astype(np.float64)))
