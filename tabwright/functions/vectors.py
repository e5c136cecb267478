"""Vectorized conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix; null elements become NaN."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return to_ragged_list_array(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel())
    )


def to_ragged_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths, as an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def group_indices_by_key(
    keys: pa.Array | pa.ChunkedArray | np.ndarray,
) -> Iterator[tuple[object, np.ndarray]]:
    """Iterate over the distinct keys of a batch, each paired with its row indices in ascending order."""
    unique_keys = pc.unique(keys)
    codes = np.asarray(pc.index_in(keys, unique_keys))
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(unique_keys.to_pylist(), row_indices)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices of an array of small non-negative integers."""
    is_present = np.zeros(values.max() + 1, bool)
    is_present[values.ravel()] = True
    unique_values = np.flatnonzero(is_present)
    index_by_value = np.empty(len(is_present), np.int32)
    index_by_value[unique_values] = np.arange(len(unique_values))
    return unique_values, index_by_value.take(values).astype(int)


def iter_row_slices(
    n_rows: int, cells_per_row: int, max_cells: int = 1 << 20
) -> Iterator[slice]:
    """Iterate over row slices sized to keep a temporary matrix within ``max_cells``."""
    step = max(1, max_cells // max(cells_per_row, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices with one matrix product."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return np.maximum(distances, 0, out=distances)
