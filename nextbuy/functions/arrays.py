"""Conversions between Arrow list columns and NumPy arrays, for use in executor tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list column; nulls count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `dimension`."""
    offsets, values = unpack_lists(vectors)
    lengths = np.diff(offsets)
    if (lengths == dimension).all():
        return values.reshape(-1, dimension)
    matrix = np.zeros((len(lengths), max(dimension, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return as_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
