"""k-means on integer vectors with incrementally updated dot products.

The squared distance from ``x`` to a centroid ``c`` is ``x.x - 2 x.c + c.c``. Each vector is stored with its dot
product with every centroid. When a centroid moves, the product changes by the dot product of the vector and the
centroid's delta, so only nonzero delta components need work, and these get sparser as the clusters converge. Cluster
sums are also updated incrementally, using only the reassigned vectors. All arithmetic is on integers, so no rounding
error accumulates and the result is independent of partitioning.

Vectors are never shuffled. Between iterations, vectors and dot products are packed as bytes using the narrowest integer
type that fits. The driver holds the centroids and one sum per cluster and dimension.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2

from deedbook.llm.vectors import as_matrix
from deedbook.operators.lineage import IterationCheckpoint

_STATE_SCHEMA = "vec_id long, vector binary, products binary, cluster int, former_cluster int, distance long"


class ClusteringResult(NamedTuple):
    """Assignments (``vec_id``, ``cluster``, squared ``distance``) and a centroid matrix with one row per cluster."""

    assignments: DataFrame
    centroids: np.ndarray


def max_safe_magnitude(dimension: int) -> int:
    """Return the largest component magnitude for which squared distances cannot overflow a long."""
    return math.isqrt((2**63 - 1) // (4 * dimension))


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    column: str = "vector",
) -> ClusteringResult:
    """Run k-means on the integer arrays in ``column``, keyed by ``vec_id``. Other columns are ignored.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest cluster index, and updates the centroid of
    each non-empty cluster to the floor of its mean. The returned assignments use the final centroids.

    A vector is dropped if it is null, has the wrong dimension, or has a component that is null or exceeds
    ``max_safe_magnitude``. Duplicate rows are counted separately. During initialization, equal ids are ordered by
    vector and null ids sort last. The number of clusters is capped at the number of valid vectors, and if there are
    none the result is empty.
    """
    if min(dimension, clusters) < 1 or rounds < 0:
        raise ValueError(
            "The dimension and the number of clusters must be positive, and the rounds not negative."
        )
    bound = max_safe_magnitude(dimension)
    valid_df = vectors.select(
        col("vec_id").cast("long"), col(column).cast("array<long>").alias("vector")
    )
    valid_df = valid_df.filter(
        f"size(vector) = {dimension} AND forall(vector, x -> x BETWEEN -{bound} AND {bound})"
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        valid_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(clusters)
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimension
    )
    if not initial_rows:
        return ClusteringResult(
            valid_df.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"),
            centroids,
        )

    state = IterationCheckpoint(valid_df.selectExpr("*", "int(NULL) AS cluster"))
    state.advance(
        state.rows.mapInArrow(partial(_assign_clusters, centroids), _STATE_SCHEMA)
    )
    totals = np.zeros((len(centroids), dimension + 1), np.int64)
    for _ in range(rounds):
        totals += _compute_cluster_deltas(state.rows, *centroids.shape)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        moves = np.where(sizes > 0, sums // np.maximum(sizes, 1) - centroids, 0)
        if not moves.any():
            break
        centroids = centroids + moves
        previous_df = state.rows.drop("former_cluster", "distance")
        state.advance(
            previous_df.mapInArrow(
                partial(_reassign_clusters, centroids, moves), _STATE_SCHEMA
            )
        )
    return ClusteringResult(
        state.rows.select("vec_id", "cluster", "distance"), centroids
    )


def update_dot_products(
    products: np.ndarray, vectors: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return the vector-centroid dot products after applying the centroid deltas in ``moves``, skipping zeros."""
    by_centroid = products.T.copy()
    by_component = vectors.T.copy()
    for centroid, component in zip(*np.nonzero(moves)):
        by_centroid[centroid] += moves[centroid, component] * by_component[component]
    return by_centroid.T


def packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row of an integer matrix as bytes, using the narrowest signed type that fits the whole matrix."""
    width = np.min_scalar_type(
        min(matrix.min(initial=0), ~matrix.max(initial=0))
    ).itemsize
    buffer = pa.py_buffer(matrix.astype(f"<i{width}").tobytes())
    return pa.Array.from_buffers(
        pa.binary(width * matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


def unpack_matrix(rows: pa.Array, length: int) -> np.ndarray:
    """Unpack rows of ``length`` integers into an int64 matrix, inferring each row's type from its size in bytes."""
    widths = pc.binary_length(rows).to_numpy() // length
    matrix = np.empty((len(rows), length), np.int64)
    for width in np.unique(widths):
        buffer = b"".join(rows.filter(widths == width).to_numpy(zero_copy_only=False))
        matrix[widths == width] = np.frombuffer(buffer, f"<i{width}").reshape(
            -1, length
        )
    return matrix


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest centroid. This is the only pass that computes dot products from scratch."""
    for batch in batches:
        vectors = as_matrix(batch["vector"], centroids.shape[1])
        yield _build_assignment_batch(batch, vectors, vectors @ centroids.T, centroids)


def _reassign_clusters(
    centroids: np.ndarray, moves: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the centroid deltas to the stored dot products and reassign each vector to its nearest centroid."""
    num_clusters, dimension = centroids.shape
    for batch in batches:
        vectors = unpack_matrix(batch["vector"], dimension)
        products = update_dot_products(
            unpack_matrix(batch["products"], num_clusters), vectors, moves
        )
        yield _build_assignment_batch(batch, vectors, products, centroids)


def _build_assignment_batch(
    batch: pa.RecordBatch,
    vectors: np.ndarray,
    products: np.ndarray,
    centroids: np.ndarray,
) -> pa.RecordBatch:
    distances = (
        np.square(vectors).sum(axis=1, keepdims=True)
        - 2 * products
        + np.square(centroids).sum(axis=1)
    )
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"],
            "vector": packed(vectors),
            "products": packed(products),
            "cluster": distances.argmin(axis=1).astype(np.int32),
            "former_cluster": batch["cluster"],
            "distance": distances.min(axis=1),
        }
    )


def _compute_cluster_deltas(
    state: DataFrame, num_clusters: int, dimension: int
) -> np.ndarray:
    """Return the change in each cluster's component sums and size (last column) caused by reassigned vectors."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros((num_clusters, dimension + 1), np.int64)
        for batch in batches:
            vectors_with_count = np.pad(
                unpack_matrix(batch["vector"], dimension),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            prev_clusters = batch["former_cluster"].fill_null(-1).to_numpy()
            np.add.at(deltas, batch["cluster"].to_numpy(), vectors_with_count)
            np.subtract.at(
                deltas,
                prev_clusters[prev_clusters >= 0],
                vectors_with_count[prev_clusters >= 0],
            )
        flat_indices = np.flatnonzero(deltas)
        yield pa.record_batch(
            [flat_indices, deltas.flat[flat_indices]], ["cell", "change"]
        )

    reassigned_df = state.filter("NOT cluster <=> former_cluster").select(
        "vector", "cluster", "former_cluster"
    )
    flat_indices, sums = (
        reassigned_df.mapInArrow(aggregate_partition, "cell long, change long")
        .groupBy("cell")
        .sum("change")
        .toArrow()
        .columns
    )
    total_deltas = np.zeros((num_clusters, dimension + 1), np.int64)
    total_deltas.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return total_deltas
