"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

The covariance is computed in two passes. The first computes the mean; in the second, each task centres its vectors and
emits one partial scatter matrix. Only aggregates are collected, so driver memory is quadratic in the dimension and
independent of the number of vectors. The components are then broadcast and applied without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from deedbook.functions.sql import to_columns
from deedbook.llm.eigenpairs import leading_eigenpairs
from deedbook.llm.vectors import (
    as_matrix,
    as_vectors,
    finite_lengths,
    scatter_with_nulls,
)

# Variance below this fraction of the total is rounding noise, which scaling would amplify.
_MIN_VARIANCE_RATIO = 1e-12


class Moments(NamedTuple):
    """The count, per-dimension sums (exact for integers) and covariance matrix of a set of vectors."""

    count: int
    sums: list[int | float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])


class WhiteningModel(NamedTuple):
    """Unit-length ``components`` as columns, sorted by descending ``variances``, and the moments used to fit them."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the count, sums and population covariance of a numeric array column.

    Vectors that are null, empty, or contain a null or non-finite element are skipped. Only vectors of the most common
    length are used, with ties going to the longest. Duplicate vectors are each counted. If there are no valid vectors,
    the result has a count of 0 and no dimensions.
    """
    df = df.select(col(column).alias("vector"))
    count, sums = _sum_vectors(df)
    if not count:
        return Moments(0, [], np.zeros((0, 0)))
    return Moments(
        count,
        sums,
        _compute_scatter_matrix(df, np.array([total / count for total in sums]))
        / count,
    )


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components to the vectors that ``compute_moments`` accepts.

    Zero-variance directions cannot be scaled to unit variance, so the model has fewer than ``components`` components if
    the vectors span fewer dimensions, and none for empty input. Components with equal variance form an arbitrary basis
    of their shared eigenspace.
    """
    moments = compute_moments(df, column)
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    is_signal = variances > _MIN_VARIANCE_RATIO * (
        np.trace(moments.covariance) or np.inf
    )
    return WhiteningModel(moments, variances[is_signal], eigenvectors[:, is_signal])


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add or replace ``output_column`` with the whitened coordinates of each vector.

    All rows and other columns are preserved, regardless of column names. The output is null if the vector is null,
    contains a null or non-finite element, or does not match the model's dimension.
    """
    dimension = len(model.components)
    # The broadcast size depends only on the model: dimension * (number of components + 1) values.
    projection = model.moments.mean, model.components / np.sqrt(model.variances)
    broadcast_projection = df.sparkSession.sparkContext.broadcast(projection)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean, scaled_components = broadcast_projection.value
        for batch in batches:
            is_valid = finite_lengths(batch) == dimension
            centred = as_matrix(batch.filter(is_valid), dimension) - mean
            yield scatter_with_nulls(as_vectors(centred @ scaled_components), is_valid)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    return df.withColumn(
        output_column, arrow_udf(project, "array<double>").asNondeterministic()(column)
    )


def scaled_squared_distance(moments: Moments, column: str = "embedding") -> Column:
    """Return each integer vector's squared distance from the mean, scaled by ``count**2`` to give an exact integer.

    The result is null where ``whiten`` would return null, or if the value overflows a long.
    """
    count = moments.count
    sums = moments.sums
    max_long = 2**63 - 1

    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            is_valid = finite_lengths(batch) == len(sums)
            matrix = as_matrix(batch.filter(is_valid), len(sums))
            deviation_bound = count * max(
                int(matrix.max(initial=0)), -int(matrix.min(initial=0))
            ) + max(map(abs, [0, *sums]))
            dtype = np.int64 if len(sums) * deviation_bound**2 <= max_long else object
            distances = np.square(
                count * matrix.astype(dtype) - np.array(sums, dtype)
            ).sum(axis=1)
            yield scatter_with_nulls(
                pa.array(
                    np.minimum(distances, max_long), pa.int64(), distances > max_long
                ),
                is_valid,
            )

    return arrow_udf(compute_distances, "long")(column)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix, or 0 with no vectors."""
    covariance = compute_moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_vectors(df: DataFrame) -> tuple[int, list[int | float]]:
    """Return the count and sums of the finite vectors of the most common length. Each task emits one row per length."""
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    arrow_type, python_type = (
        (pa.decimal128(28), int) if is_integral else (pa.float64(), float)
    )
    schema = pa.schema({"count": pa.int64(), "sums": pa.list_(arrow_type)})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = defaultdict(int), defaultdict(int)
        for batch in batches:
            lengths = finite_lengths(batch["vector"])
            for length in np.unique(lengths[lengths > 0]):
                matrix = as_matrix(batch["vector"].filter(lengths == length), length)
                counts[length] += len(matrix)
                sums[length] += (
                    _exact_column_sums(matrix)
                    if is_integral
                    else matrix.sum(axis=0, dtype=float)
                )
        yield pa.record_batch(
            [list(counts.values()), [total.tolist() for total in sums.values()]], schema
        )

    partial_sums = df.mapInArrow(sum_partition, from_arrow_schema(schema))
    exploded = partial_sums.selectExpr(
        "size(sums) AS length", "count", "posexplode(sums) AS (place, part)"
    )
    totals = exploded.groupBy("length", "place").agg(
        *to_columns("sum(count) AS count", "sum(part) AS total")
    )
    by_length = totals.groupBy("count", "length").agg(
        expr("sort_array(collect_list(struct(place, total))).total")
    )
    count, _, sums = by_length.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
        [],
    )
    return count, list(map(python_type, sums))


def _exact_column_sums(matrix: np.ndarray) -> np.ndarray:
    """Return column sums as Python integers. The high and low 32 bits are summed separately to avoid overflow."""
    longs = matrix.astype(np.int64, copy=False)
    return ((longs >> 32).sum(axis=0).astype(object) << 32) + (longs & 0xFFFFFFFF).sum(
        axis=0
    ).astype(object)


def _compute_scatter_matrix(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Only the upper triangle is shuffled."""
    dimension = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimension, dimension))
        for batch in batches:
            valid_vectors = batch["vector"].filter(
                finite_lengths(batch["vector"]) == dimension
            )
            centred = as_matrix(valid_vectors, dimension) - mean
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            [flat_indices, products.flat[flat_indices]], ["cell", "product"]
        )

    partial_sums = df.mapInArrow(sum_outer_products, "cell long, product double")
    flat_indices, products = (
        partial_sums.groupBy("cell").sum("product").toArrow().columns
    )
    upper = np.zeros((dimension, dimension))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy()
    return upper + np.triu(upper, 1).T
