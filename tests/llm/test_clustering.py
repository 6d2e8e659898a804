"""Tests for incremental k-means, checked against a reference that recomputes all distances in every iteration."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import jobs
from deedbook.llm.clustering import (
    cluster_vectors,
    max_safe_magnitude,
    packed,
    unpack_matrix,
    update_dot_products,
)
from tests.llm import corpora
from tests.llm.corpora import INVALID_VECTORS, to_multiset, create_df


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, num_clusters, rounds, seed):
    """Return each row's ID, cluster and squared distance, plus the centroids, using arbitrary-precision integers."""
    shuffled_rows = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [list(vector) for _, vector in shuffled_rows[:num_clusters]]

    def find_nearest_centroid(vector):
        distances = (
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        )
        return min(enumerate(distances), key=lambda candidate: candidate[1])

    for _ in range(rounds):
        vectors_by_cluster = {}
        for _, vector in rows:
            vectors_by_cluster.setdefault(find_nearest_centroid(vector)[0], []).append(
                vector
            )
        for cluster, vectors in vectors_by_cluster.items():
            centroids[cluster] = [
                sum(values) // len(vectors) for values in zip(*vectors)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ], centroids


def assert_matches_reference_k_means(result_df, rows, dimension=64, num_clusters=40):
    valid_rows = [
        row for row in corpora.quantize_rows(rows) if len(row[1]) == dimension
    ]
    assignments, centroids = reference_k_means(
        valid_rows, num_clusters, rounds=5, seed=2
    )
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    checksums = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = [
        (*row, inertias[row[1]], inertias.total(), checksums[row[1]])
        for row in assignments
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_dot_product_update_matches_recomputation_and_skips_unchanged_dimensions():
    rng = np.random.default_rng(0)
    vectors, centroids, deltas = (
        rng.integers(-99, 99, (num_rows, 8)) for num_rows in (30, 5, 5)
    )
    deltas[:, 3], deltas[2] = 0, 0
    vectors_with_nulls = np.where(np.arange(8) == 3, None, vectors)
    updated = update_dot_products(
        (vectors @ centroids.T).astype(object), vectors_with_nulls, deltas
    )
    assert (updated == vectors @ (centroids + deltas).T).all()


def test_packing_uses_narrowest_dtype_and_round_trips_mixed_dtypes():
    byte_widths = {
        0: 1,
        127: 1,
        -128: 1,
        128: 2,
        -129: 2,
        2**15: 4,
        -(2**31): 4,
        2**31: 8,
        2**63 - 1: 8,
        -(2**63): 8,
    }
    matrices = [np.array([[value, 1], [-1, 0], [5, value]]).T for value in byte_widths]
    packed_arrays = [packed(matrix) for matrix in matrices]
    assert [len(array[0].as_py()) for array in packed_arrays] == [
        3 * width for width in byte_widths.values()
    ]
    assert (
        unpack_matrix(pa.concat_arrays(packed_arrays)[1:], 3)
        == np.concatenate(matrices)[1:]
    ).all()
    assert unpack_matrix(packed(np.zeros((0, 3), np.int64)), 3).shape == (0, 3)


@pytest.mark.scenario
def test_job_matches_reference_on_sample_data(spark):
    rows = corpora.read_sample_rows("embeddings", "vec_id", "embedding")
    assert_matches_reference_k_means(
        jobs.embedding_clusters(spark, corpora.get_sample_folder()), rows
    )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[0.5, -0.001], [], [1.0], [0.0, 2.0], *INVALID_VECTORS]],
    ids=len,
)
def test_job_handles_fewer_valid_vectors_than_clusters(spark, tmp_path, vectors):
    folder = corpora.write_embeddings(spark, tmp_path, enumerate(vectors))
    assert_matches_reference_k_means(
        jobs.embedding_clusters(spark, folder, dimension=2),
        enumerate(vectors),
        dimension=2,
    )


@pytest.mark.scenario
@pytest.mark.parametrize("rounds", [0, 2, 50])
def test_handles_ties_duplicates_empty_clusters_and_null_or_repeated_ids(
    strained, rounds
):
    points = np.random.default_rng(1).integers(-6, 7, (150, 2)).tolist() + [[1, 1]] * 90
    rows = [*enumerate(points), (None, [5, 5]), (7, [-5, 0]), (8, points[8])]
    invalid_rows = [(900, None), (901, [1, None]), (902, [1, 2, 3])]
    vectors_df = corpora.with_clashing_columns(
        create_df(strained, rows + invalid_rows, "vec_id long, point array<int>")
    )
    assignments_df, centroids = cluster_vectors(
        vectors_df, 2, 12, rounds, seed=5, column="point"
    )
    expected, expected_centroids = reference_k_means(rows, 12, rounds, seed=5)
    assert (
        to_multiset(assignments_df.collect()) == to_multiset(expected)
        and centroids.tolist() == expected_centroids
    )


@pytest.mark.scenario
def test_distances_are_exact_up_to_max_safe_magnitude(spark):
    max_value = max_safe_magnitude(2)
    rows = list(
        enumerate(
            [
                [max_value, max_value],
                [-max_value, -max_value],
                [max_value - 1, -max_value],
                [1, 0],
            ]
        )
    )
    vectors_df = create_df(
        spark, [*rows, (9, [max_value + 1, 0])], "vec_id long, vector array<long>"
    )
    for rounds in (0, 1):
        actual = cluster_vectors(vectors_df, 2, 1, rounds).assignments.collect()
        assert to_multiset(actual) == to_multiset(
            reference_k_means(rows, 1, rounds, seed=0)[0]
        )


@pytest.mark.scenario
def test_job_matches_reference_sql(spark):
    actual = jobs.embedding_clusters(spark, corpora.get_sample_folder()).collect()
    assert to_multiset(actual) == to_multiset(
        corpora.run_reference_sql("embedding_clusters", "embeddings")
    )
