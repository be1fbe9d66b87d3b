import math

import numpy as np
import pytest

from tastemill.llm import queries
from tastemill.llm.jacobi_davidson import largest_eigenpairs, minres
from tastemill.llm.whitening import Whitening, scaled_squared_deviation
from tastemill.sources.tables import literal_table
from tests.llm.support import runs_on_corpus
from tests.support import collect_rows, write_tables

_SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": np.linspace(1, 0.9, 200),
    "repeated": np.repeat([5.0, 3.0, 2.0, 1.0], [3, 4, 20, 100]),
    "clustered": np.concatenate([1 + 1e-9 * np.arange(12), np.linspace(0.9, 0.1, 100)]),
    "steep": 10.0 ** -np.arange(0, 40, 0.5),
    "low rank": np.append([2.0, 1.0], np.zeros(60)),
    "tiny": np.array([2.0, 1.0]),
}


def _make_symmetric_matrix(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return rotation * eigenvalues @ rotation.T


def _embeddings_table(spark, vectors):
    return literal_table(
        spark, "vec_id bigint, embedding array<double>", list(enumerate(vectors))
    ).repartition(3)


def _assert_equals_dense_whitening(rows, embeddings):
    quantized = {
        key: [math.floor(64 * entry) + 1_000_000 for entry in vector]
        for key, vector in embeddings.items()
    }
    n = len(quantized)
    sums = [sum(entries) for entries in zip(*quantized.values())]
    deviations = {
        key: [n * entry - total for entry, total in zip(vector, sums)]
        for key, vector in quantized.items()
    }
    centred = np.array([deviations[key] for key in sorted(deviations)]) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    k = min(32, np.linalg.matrix_rank(centred))
    expected = centred @ eigenvectors[:, ::-1][:, :k] / np.sqrt(eigenvalues[::-1][:k])

    rows = sorted(rows, key=lambda row: (row["vec_id"], row["component"]))
    expected_exact = [
        (key, c + 1, n, sum(d * d for d in deviations[key]))
        for key in sorted(deviations)
        for c in range(k)
    ]
    assert [tuple(row.values())[:4] for row in rows] == expected_exact
    whitened = np.array([row["whitened"] for row in rows]).reshape(n, k)
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-9
    )
    assert [row["explained"] for row in rows] == pytest.approx(
        np.tile(eigenvalues[::-1][:k] / eigenvalues.sum(), n), rel=1e-12
    )
    (error,) = {row["identity_error"] for row in rows}
    assert (
        error < 1e-12 and np.abs(np.cov(whitened.T, ddof=0) - np.eye(k)).max() < 1e-12
    )


def test_minres_solves_separate_indefinite_system_per_column():
    matrix = _make_symmetric_matrix(np.linspace(-3, 4, 30))
    shifts = np.array([0.05, 1.0, 9.0, 0.0])
    rhs = np.random.default_rng(1).normal(size=(30, 4)) * [1, 1, 1, 0]
    solution = minres(lambda block: matrix @ block - shifts * block, rhs, 1e-12, 200)
    assert np.allclose(matrix @ solution - shifts * solution, rhs, atol=1e-9)


@pytest.mark.parametrize("spectrum", _SPECTRA)
def test_eigenpairs_converge_to_double_precision_with_bounded_block_width(spectrum):
    eigenvalues = np.sort(_SPECTRA[spectrum])[::-1]
    block_widths = []
    matrix = _make_symmetric_matrix(eigenvalues)

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    result = largest_eigenpairs(multiply, len(eigenvalues), 8)
    assert np.abs(result.values - eigenvalues[:8]).max() < 1e-13 * eigenvalues[0]
    assert (
        np.abs(result.vectors.T @ result.vectors - np.eye(len(result.values))).max()
        < 1e-14
    )
    assert (
        np.linalg.norm(
            matrix @ result.vectors - result.vectors * result.values, axis=0
        ).max()
        < 1e-13 * eigenvalues[0]
    )
    assert max(block_widths) <= 48 and len(block_widths) < 400


@runs_on_corpus(queries.whitened_embeddings)
def test_whitened_embeddings_match_dense_covariance_reference(tables, outcome):
    assert outcome.columns == [
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    ]
    _assert_equals_dense_whitening(
        outcome.rows,
        {row["vec_id"]: row["embedding"] for row in tables.rows("embeddings")},
    )


def test_drops_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    valid = {
        1: [0.5, -0.25, 7, 1],
        2: [0.5, -0.25, 7, 1],
        3: [-1, 2, 7, 0],
        4: [0, 0.125, 7, 3],
    }
    invalid = [
        None,
        [],
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [0.0, 0.0, 0.0, -math.inf],
        [1.0, 2.0],
    ]
    inputs = write_tables(
        tmp_path, embeddings=[*valid.items(), *enumerate(invalid, start=10)]
    )
    rows = collect_rows(queries.whitened_embeddings(spark, inputs.folder))
    assert len(rows) == 4 * 2
    _assert_equals_dense_whitening(rows, valid)


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 7], ids=["empty", "null", "equal"]
)
def test_returns_no_rows_when_input_has_no_variance(spark, tmp_path, vectors):
    inputs = write_tables(tmp_path, embeddings=list(enumerate(vectors)))
    assert queries.whitened_embeddings(spark, inputs.folder).collect() == []


def test_handles_equal_variances_large_offset_and_column_name_collisions(spark):
    vectors = np.vstack([np.eye(3), -np.eye(3)]) / 8 + 1e12
    df = _embeddings_table(spark, vectors.tolist()).selectExpr(
        "*", "'x' AS whitened", "1 AS length", "2 AS count", "3 AS block"
    )
    model = Whitening.fit(df.unionByName(df), components=2)
    assert model.count == 12 and model.explained == pytest.approx(
        [1 / 3, 1 / 3], rel=1e-14
    )
    result_df = model.apply(df, keep=("vec_id", "embedding", "whitened", "count"))
    assert result_df.columns == ["vec_id", "embedding", "count", "whitened"]
    whitened = np.array([row.whitened for row in result_df.collect()])
    assert np.abs(whitened.T @ whitened / 6 - np.eye(2)).max() < 1e-14


def test_deviation_is_exact_or_null_on_overflow(spark):
    def compute_deviations(*vectors):
        df = _embeddings_table(spark, vectors)
        return [
            row[1]
            for row in sorted(
                df.select("vec_id", scaled_squared_deviation(df, "embedding")).collect()
            )
        ]

    assert (
        compute_deviations([2.0**62, 0.0], [2.0**62, 3e9 + 1])
        == [(3 * 10**9 + 1) ** 2] * 2
    )
    assert (
        compute_deviations([0.0], [4e9])
        == compute_deviations([0.0], [1e40])
        == [None, None]
    )


def test_whitens_high_dimensional_embeddings_with_distributed_iterative_solver(spark):
    matrix = (
        np.random.default_rng(0).normal(size=(400, 120))
        @ _make_symmetric_matrix(0.8 ** np.arange(120))
        + 1000
    )
    model = Whitening.fit(_embeddings_table(spark, matrix.tolist()), components=3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T, ddof=0))
    assert (
        model.variances == pytest.approx(eigenvalues[:-4:-1], rel=1e-12)
        and model.residuals.max() < 1e-13
    )
    assert (
        np.abs(np.abs(model.directions.T @ eigenvectors[:, :-4:-1]) - np.eye(3)).max()
        < 1e-11
    )
