"""Shared helpers for embedding operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.arrays import unpack_list_array


def is_valid_vector(vector_col: str) -> Column:
    """Check that the vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return (is_finite & F.exists(vector_col, lambda x: x != 0)).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return unpack_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_matrix(vectors.take(indices))


def random_projection(vectors: pa.Array, num_projections: int, seed: int) -> np.ndarray:
    """Project vectors onto random Gaussian directions determined by the seed and the vector's dimension."""
    projected = np.empty((len(vectors), num_projections))
    for indices, matrix in group_by_dimension(vectors):
        projected[indices] = matrix @ np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_projections)
        )
    return projected
