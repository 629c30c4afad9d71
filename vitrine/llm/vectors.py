"""Arrow lists of numbers as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def usable_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per vector length: positions of the vectors without a null or non-finite component, and these vectors as a matrix.

    Null and empty vectors are in none.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[first[rows][:, None] + np.arange(size)]
        good = np.isfinite(matrix).all(axis=1)
        yield rows[good], matrix[good]


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row at length 1; rows of zeros stay."""
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(largest > 0, largest, 1)
    length = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return scaled / np.where(length > 0, length, 1)
