"""Validate embedding columns and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # Spark orders NaN above infinity, so checking the maximum magnitude catches both.
    max_abs = F.greatest(F.abs(F.array_max(column)), F.abs(F.array_min(column)))
    has_no_nulls = F.size(F.array_compact(column)) == F.size(column)
    return F.coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, F.lit(False)
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix, zero-padding shorter ones to ``width``."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, scaling by its maximum magnitude first to avoid overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
