import math
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    stored_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import sort_rows, rows_of
from tillhouse.llm.jacobi_davidson import largest_eigenpairs, minres
from tillhouse.llm.queries import whitened_embeddings
from tillhouse.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from tillhouse.sources.readers import literal_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1, None, 2],
    [1, math.nan, 2],
    [1, 2, -math.inf],
    [1, 2],
    [1, 2, 3, 4],
]
SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "flat": np.linspace(1.1, 1, 300),
    "tied": np.repeat([5.0, 4.0, 1.0], [3, 7, 290]),
    "steep": 0.05 ** np.arange(300.0).clip(max=20),
    "low rank": np.r_[3.0, 2.0, np.zeros(298)],
    "zero": np.zeros(300),
}


def make_symmetric_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )
    return (eigenvectors * eigenvalues) @ eigenvectors.T


def write_embeddings(folder, rows) -> str:
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    return write_table(folder, "embeddings", rows, **column_types)


def assert_equals_dense_solver(
    result_df, rows: list[tuple], num_components: int
) -> None:
    quantized = (
        np.floor(64 * np.array([row[1] for row in rows], float)).astype(np.int64)
        + 1_000_000
    )
    n = len(quantized)
    scaled = n * quantized - quantized.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh((scaled / n).T @ (scaled / n) / n)
    result_rows = result_df.collect()
    assert len(result_rows) == n * num_components
    assert (
        len({row.identity_error for row in result_rows}) == 1
        and result_rows[0].identity_error < 1e-12
    )
    for component in range(1, num_components + 1):
        actual_rows = (row for row in result_rows if row.component == component)
        actual_rows = sort_rows(
            (row.vec_id, row.deviation, row.whitened) for row in actual_rows
        )
        projection = (
            scaled / n @ eigenvectors[:, -component] / np.sqrt(eigenvalues[-component])
        )
        expected_rows = sort_rows(
            zip((row[0] for row in rows), (scaled**2).sum(axis=1).tolist(), projection)
        )
        assert [row[:2] for row in actual_rows] == [row[:2] for row in expected_rows]
        actual, expected = (
            np.array([row[2] for row in side]) for side in (actual_rows, expected_rows)
        )
        assert actual == pytest.approx(expected * np.sign(actual @ expected), abs=1e-10)
    explained = {(row.component, row.n): row.explained for row in result_rows}
    assert explained == pytest.approx(
        {(c, n): eigenvalues[-c] / eigenvalues.sum() for c, _ in explained}
    )


def test_query_matches_dense_solver(spark, medium_dir):
    result_df = whitened_embeddings(spark, medium_dir)
    column_types = " ".join(dtype for _, dtype in result_df.dtypes)
    assert column_types == "bigint int bigint bigint double double double"
    rows = stored_rows(medium_dir, "embeddings", ["vec_id", "embedding"])
    assert_equals_dense_solver(result_df, rows, 32)


def test_drops_invalid_vectors_and_zero_variance_components(at_scale, in_dir):
    valid_rows = [
        (1, [0.5, 7, -3]),
        (1, [0.5, 7, -3]),
        (None, [-0.25, 7, 0]),
        (2, [4, 7, 1]),
    ]
    invalid_rows = [(9, vector) for vector in [*INVALID_VECTORS, [1, 2, 1e30]]]
    folder = write_embeddings(in_dir, valid_rows + invalid_rows)
    assert_equals_dense_solver(whitened_embeddings(at_scale, folder), valid_rows, 2)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1, 2]), (2, [1, 2])]], ids=["empty", "constant"]
)
def test_zero_variance_input_returns_no_components(spark, in_dir, rows):
    assert whitened_embeddings(spark, write_embeddings(in_dir, rows)).collect() == []


def test_deviation_is_null_on_int64_overflow(spark, in_dir):
    folder = write_embeddings(in_dir, [(1, [-(2.0**30)]), (2, [0]), (3, [2.0**30])])
    deviations_df = whitened_embeddings(spark, folder).select("vec_id", "deviation")
    assert rows_of(deviations_df) == [(1, None), (2, 0), (3, None)]


def test_high_dimensional_vectors_with_large_mean_converge_without_full_basis(spark):
    samples = np.random.default_rng(0).normal(size=(150, 100)) * 0.5 ** np.arange(100)
    df = literal_rows(
        spark, enumerate((samples + 1e9).tolist()), EMBEDDINGS_SCHEMA
    ).coalesce(2)
    model = fit_whitening(df, components=2)
    expected_variances = np.linalg.eigvalsh(np.cov((samples + 1e9 - 1e9).T, bias=True))
    assert model.variances == pytest.approx(expected_variances[:-3:-1], rel=1e-13)
    assert identity_error(df, model) < 1e-13
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(2), abs=1e-13)


def test_identity_error_is_computed_from_input_rows_not_fit_statistics(spark):
    samples = np.random.default_rng(0).normal(size=(60, 3))
    df = literal_rows(spark, enumerate(samples.tolist()), EMBEDDINGS_SCHEMA).coalesce(2)
    model = fit_whitening(df.where("vec_id < 20"))
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    expected = abs(np.cov(whitened.T, bias=True) - np.eye(3)).max()
    assert identity_error(df, model) == pytest.approx(expected) and expected > 0.1


def test_deviations_are_exact_when_dimension_sum_overflows_int64(spark, in_dir):
    rows = [(n, [2.0**45, -(2.0**45), n % 2]) for n in range(5_000)]
    result_df = whitened_embeddings(spark, write_embeddings(in_dir, rows))
    assert rows_of(result_df.select("deviation").distinct()) == [((5_000 * 32) ** 2,)]


def test_whiten_handles_tied_variances_extra_columns_and_invalid_vectors(spark):
    cube = [[x, y, z] for x in (0, 2) for y in (0, 2) for z in (0, 2)]
    df = with_conflicting_columns(
        literal_rows(spark, enumerate(cube + INVALID_VECTORS), EMBEDDINGS_SCHEMA)
    )
    whitened = (
        whiten(df, fit_whitening(filter_valid_vectors(df))).orderBy("vec_id").collect()
    )
    assert [np.square(row.whitened).sum() for row in whitened[:8]] == pytest.approx(
        [3] * 8
    )
    assert [row.whitened for row in whitened[8:]] == [None] * len(INVALID_VECTORS)
    assert {row[2:-1] for row in whitened} == {tuple(CONFLICTING_COLUMN_NAMES)}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    matrix = make_symmetric_matrix(SPECTRA[name])
    block_sizes = []

    def matmul(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors = largest_eigenpairs(matmul, 300, 6)
    tolerance = 1e-14 * SPECTRA[name][0]
    assert eigenvalues == pytest.approx(SPECTRA[name][:6], abs=tolerance)
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(6), abs=1e-14)
    assert max(block_sizes) == 6


@pytest.mark.parametrize(
    "spectrum, most_products",
    [(np.linspace(1.1, 1, 768), 150), (np.ones(768), 10), (1 / np.arange(1, 769), 45)],
    ids=["nearly even", "white already", "falling"],
)
def test_large_matrices_converge_at_size_dependent_tolerance(spectrum, most_products):
    matrix = make_symmetric_matrix(spectrum)
    call_counter = count()

    def matmul(block):
        assert next(call_counter) < most_products
        return matrix @ block

    eigenvalues, eigenvectors = largest_eigenpairs(matmul, 768, 32)
    assert eigenvalues == pytest.approx(spectrum[:32], abs=2e-14)
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= 2e-14
    )


def test_eigensolver_tolerates_rounding_noise_but_raises_on_larger_errors():
    matrix = make_symmetric_matrix(SPECTRA["falling"])
    rng = np.random.default_rng(0)

    def make_noisy_matmul(noise_scale):
        return lambda block: matrix @ block + noise_scale * rng.normal(size=block.shape)

    eigenvalues, _ = largest_eigenpairs(make_noisy_matmul(1e-14), 300, 6, max_rounds=40)
    assert eigenvalues == pytest.approx(SPECTRA["falling"][:6], abs=1e-13)
    with pytest.raises(ArithmeticError):
        largest_eigenpairs(make_noisy_matmul(1e-9), 300, 6, max_rounds=40)


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="0 of 6"):
        largest_eigenpairs(
            make_symmetric_matrix(SPECTRA["flat"]).__matmul__, 300, 6, max_rounds=2
        )


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_minres_minimizes_residual_over_krylov_subspace(steps):
    matrix = make_symmetric_matrix(np.linspace(-1, 2, 12))
    rhs = np.random.default_rng(0).normal(size=12)
    krylov_basis = np.column_stack(
        [np.linalg.matrix_power(matrix, n) @ rhs for n in range(steps)]
    )
    expected = krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0]
    solution = minres(
        matrix.__matmul__, np.column_stack([rhs, 0 * rhs]), steps, tolerance=0
    )
    assert solution.T == pytest.approx(np.array([expected, 0 * expected]))
