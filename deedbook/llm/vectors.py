"""Helpers for validating and quantizing vector columns and converting them to and from NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements. The result is never null."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each element ``x`` of a finite vector to ``floor(scale * x)``, clamped to the range of a long."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def finite_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or -1 if it does not satisfy ``is_finite``."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy().copy()
    non_finite_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    lengths[np.searchsorted(lengths.clip(0).cumsum(), non_finite_indices, "right")] = -1
    return lengths


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert equal-length vectors without nulls to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter ``values`` in order to the positions where ``is_present`` is true, filling the rest with nulls."""
    return values.take(pa.array(is_present.cumsum() - 1, mask=~is_present))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * dimension, matrix.ravel())
