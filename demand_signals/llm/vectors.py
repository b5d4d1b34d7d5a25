"""Shared vector utilities for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. Never returns null."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first to avoid overflow when computing the norm.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
