"""Compare the eigenvalue solver with NumPy and distributed whitening with a local reference computation."""

import math

import numpy as np
import pytest

from deedbook.llm import jobs
from deedbook.llm.eigenpairs import leading_eigenpairs, sturm_counts, tridiagonalize
from deedbook.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    scaled_squared_distance,
    whiten,
)
from tests.llm import corpora
from tests.llm.corpora import INVALID_VECTORS, create_df


def make_matrix_with_eigenvalues(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(size):
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "distinct": make_matrix_with_eigenvalues(np.arange(64.0)),
    "threefold": make_matrix_with_eigenvalues([5, 5, 5, 2, 2, 1, 0, 0]),
    "nearly equal": make_matrix_with_eigenvalues(1 + np.arange(30) * 1e-14),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(12)),
    "indefinite": make_matrix_with_eigenvalues([-9, -1, 0, 3]),
    "huge": make_matrix_with_eigenvalues([3e200, 2e200, 1e200]),
    "pairs that agree in all digits": np.kron(np.eye(3), make_wilkinson_matrix(21)),
    "identity": np.eye(6),
    "diagonal": np.diag([1.0, 4, 4, 2]),
    "zero": np.zeros((3, 3)),
    "one entry": np.array([[7.0]]),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
@pytest.mark.parametrize("count", [1, 4, 100])
def test_eigenpairs_are_accurate_within_rounding_error(matrix, count):
    values, vectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * (np.abs(matrix).max() or 1)
    assert values == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:count], abs=tolerance
    )
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert (vectors.max(axis=0) >= -vectors.min(axis=0)).all()


def test_sturm_counts_return_number_of_eigenvalues_below_each_shift():
    counts = sturm_counts(
        tridiagonalize(MATRICES["threefold"]), np.array([-1, 0.5, 1.5, 3, 6])
    )
    assert counts.tolist() == [0, 2, 3, 5, 8]


def assert_whitening_matches_numpy(result_df, rows, components=4):
    vectors = corpora.quantize_rows(rows)
    distinct = np.array(sorted({vector for _, vector in vectors}))
    count, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    variances, eigenvectors = (
        part[..., ::-1][..., :components] for part in np.linalg.eigh(covariance)
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(components)]
    )
    expected = [
        (
            vec_id,
            index + 1,
            count,
            int(np.square(count * np.array(vector) - sums).sum()),
            value,
            variance_ratio,
        )
        for vec_id, vector in vectors
        for index, (value, variance_ratio) in enumerate(
            zip(
                (vector - sums / count) @ eigenvectors / np.sqrt(variances),
                variances / np.trace(covariance),
            )
        )
    ]
    actual = sorted(result_df.collect(), key=lambda row: repr(row[:4]))
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        actual, sorted(expected, key=lambda row: repr(row[:4]))
    ):
        assert row[:4] == expected_row[:4] and row[4:6] == pytest.approx(
            expected_row[4:], abs=1e-9
        )
    (error,) = {row.identity_error for row in actual}
    assert error < 1e-12


@pytest.mark.scenario
def test_job_matches_numpy_on_sample_data(spark):
    result_df = jobs.whitened_embeddings(spark, corpora.get_sample_folder())
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_whitening_matches_numpy(
        result_df, corpora.read_sample_rows("embeddings", "vec_id", "embedding")
    )


@pytest.mark.scenario
def test_job_fits_on_deduplicated_vectors_and_drops_invalid_vectors(strained, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(40, 6)).astype(np.float32).tolist()
    rows = [
        *enumerate([*vectors, *[vectors[0]] * 30, *INVALID_VECTORS]),
        (3, vectors[3]),
        (None, vectors[4]),
    ]
    folder = corpora.write_embeddings(strained, tmp_path, rows)
    assert_whitening_matches_numpy(jobs.whitened_embeddings(strained, folder), rows)


@pytest.mark.scenario
@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[1.0, 2.0]] * 3],
    ids=["no rows", "all broken", "all equal"],
)
def test_input_without_variance_yields_no_components(spark, tmp_path, vectors):
    assert (
        jobs.whitened_embeddings(
            spark, corpora.write_embeddings(spark, tmp_path, enumerate(vectors))
        ).count()
        == 0
    )


@pytest.mark.scenario
def test_two_vectors_yield_one_component_and_overflowing_distance_is_null(
    spark, tmp_path
):
    folder = corpora.write_embeddings(
        spark, tmp_path, enumerate([[0.0, 0.0, 0.0], [3e38, 1.0, 0.0]])
    )
    actual = sorted(jobs.whitened_embeddings(spark, folder).collect())
    assert [row[:4] for row in actual] == [(0, 1, 2, None), (1, 1, 2, None)]
    assert [row.whitened for row in actual] == pytest.approx([-1, 1])


@pytest.mark.scenario
def test_moments_are_numerically_stable_with_large_mean(spark):
    base_vectors = np.random.default_rng(2).integers(-50, 50, (300, 5))
    shifted_df = create_df(
        spark,
        [(vector,) for vector in (base_vectors + 10**12).tolist()],
        "embedding array<long>",
    )
    moments = compute_moments(shifted_df)
    assert moments.sums == (base_vectors + 10**12).sum(axis=0).tolist()
    assert moments.covariance == pytest.approx(
        np.cov(base_vectors.T, bias=True), abs=1e-6
    )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "centre, step", [(0, 1), (0, 10**8), (2**63 - 50, 1), (50 - 2**63, 1)]
)
def test_sums_and_distances_are_exact_up_to_int64_limits(spark, centre, step):
    valid = [
        [centre + step * a, centre - step * b]
        for a, b in [(0, 0), (1, 2), (-9, 4), (1, 2), (7, -9)]
    ]
    rows = list(enumerate([None, [1, None], *valid, [], [1, 2, 3]]))
    vectors_df = create_df(spark, rows, "vec_id long, embedding array<long>").coalesce(
        1
    )
    moments = compute_moments(vectors_df)
    sums = [sum(entries) for entries in zip(*valid)]
    assert (moments.count, moments.sums) == (5, sums)
    expected = [
        sum((5 * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in valid
    ]
    actual = [
        value
        for _, value in sorted(
            vectors_df.select("vec_id", scaled_squared_distance(moments)).collect()
        )
    ]
    assert actual == [
        None,
        None,
        *(value if value < 2**63 else None for value in expected),
        None,
        None,
    ]


@pytest.mark.scenario
def test_most_common_dimension_tie_breaks_on_largest(spark):
    vectors = [
        [1.0],
        [2.0],
        [1.0, 2.0],
        [3.0, 6.0],
        [1.0] * 3,
        [math.inf] * 3,
        [],
        [],
        [],
    ]
    moments = compute_moments(
        create_df(spark, [(vector,) for vector in vectors], "embedding array<float>")
    )
    assert (moments.count, moments.sums) == (2, [4.0, 8.0])


@pytest.mark.scenario
def test_whiten_preserves_rows_and_columns_and_returns_null_for_invalid_vectors(spark):
    valid = (np.random.default_rng(3).normal(size=(50, 3)) * [100, 1, 0.01]).tolist()
    invalid = [None, [], [1.0], [1.0] * 9, [1.0, None, 2.0], [math.nan, 0.0, 0.0]]
    rows = list(enumerate([*invalid[:3], *valid, *invalid[3:]]))
    vectors_df = corpora.with_clashing_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, components=9))
    assert whitened_df.dtypes == [*vectors_df.dtypes, ("whitened", "array<double>")]
    lengths = [
        row.whitened and len(row.whitened)
        for row in whitened_df.orderBy("vec_id").collect()
    ]
    assert lengths == [None] * 3 + [3] * 50 + [None] * 3
    assert identity_error(whitened_df) < 1e-6 < identity_error(vectors_df, "embedding")
