"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    numbers = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return numbers.astype(np.float64, copy=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list for each row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
