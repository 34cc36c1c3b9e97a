"""Tests that non-negative matrix factorization (NMF) approaches the truncated SVD error."""

import itertools

import numpy as np
import pytest

from halfwave.learning import factors as factorization
from halfwave.learning.factor_starts import search_initial_components
from halfwave.learning.factors import fit_factors
from halfwave.plans import models
from tests.support import (
    FLOAT32_MAX,
    is_valid_vector,
    make_df,
    read_records,
    to_sorted_rows,
)


def best_nonnegative_error(data, components):
    """Return the minimum relative squared error by trying every component subset for each row."""
    errors = np.square(data).sum(axis=1)
    for size in range(1, len(components) + 1):
        for subset in map(np.array, itertools.combinations(components, size)):
            coeffs = np.maximum(data @ np.linalg.pinv(subset), 0)
            errors = np.minimum(errors, np.square(data - coeffs @ subset).sum(axis=1))
    return errors.sum() / np.square(data).sum()


def assert_near_optimal_factors(data, components, relative_error):
    sigma_squared = np.linalg.svd(data, compute_uv=False) ** 2
    assert components.shape == (8, 64) and components.min() >= 0
    np.testing.assert_allclose(np.linalg.norm(components, axis=1), 1)
    assert relative_error == pytest.approx(
        best_nonnegative_error(data, components), abs=1e-4
    )
    assert (
        relative_error <= 0.001 + 1.05 * sigma_squared[8:].sum() / sigma_squared.sum()
    )


def make_edge_case_matrices():
    rng = np.random.default_rng(5)

    def make_sparse(density, *shape):
        return rng.random(shape) * (rng.random(shape) < density)

    return {
        "one row": rng.standard_normal((1, 64)),
        "one element": np.eye(3, 64) * [[1], [0], [-1]],
        "eight rows": rng.standard_normal((8, 64)),
        "sparse mixes": make_sparse(0.4, 300, 8) @ make_sparse(0.4, 8, 64),
        "dense mixes": rng.random((300, 8)) @ rng.random((8, 64)),
        "clusters": rng.standard_normal((8, 64)).repeat(40, 0)
        + rng.normal(0, 0.1, (320, 64)),
        "one enormous row": np.vstack(
            [rng.standard_normal((50, 64)), rng.random(64) * FLOAT32_MAX]
        ),
        "unequal copies": rng.standard_normal((8, 64)).repeat(
            3 ** np.arange(8), axis=0
        ),
        "disjoint blocks": np.eye(8)
        .repeat(8, axis=1)
        .repeat(rng.integers(1, 60, 8), axis=0),
        "equal blocks": np.eye(8).repeat(8, axis=1).repeat(28, axis=0),
        "axes": np.eye(8, 64).repeat(rng.integers(1, 300, 8), axis=0),
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_factorization_of_stored_vectors_is_near_optimal(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    embeddings = [row["embedding"] for row in read_records(sf_dir, "embeddings")]
    data = np.maximum(
        [vector for vector in embeddings if is_valid_vector(vector, 64)], 0
    )
    actual = sorted(to_sorted_rows(models.rectified_nonnegative_factors(spark, sf_dir)))
    (relative_error,) = {row[3] for row in actual}
    assert [row[:2] for row in actual] == list(itertools.product(range(8), range(64)))
    assert_near_optimal_factors(
        data, np.reshape([row[2] for row in actual], (8, 64)), relative_error
    )


@pytest.mark.parametrize("name", make_edge_case_matrices())
def test_fit_and_predict_on_edge_case_matrices(spark, name):
    matrix = make_edge_case_matrices()[name].astype(np.float32).astype(np.float64)
    vectors = make_df(
        spark, "embeddings", [*enumerate(matrix.tolist()), (-1, None), (-2, [1.0])]
    )
    factors = fit_factors(vectors.coalesce(2), 64)
    data = np.maximum(matrix, 0)
    assert_near_optimal_factors(data, factors.components, factors.relative_error)
    assert factors.meets_bound

    coeffs = np.array(
        [row[-1] for row in sorted(to_sorted_rows(factors.predict(vectors)))]
    )
    reconstruction_error = (
        np.square(data - coeffs @ factors.components).sum() / np.square(data).sum()
    )
    assert coeffs.min() >= 0 and reconstruction_error == pytest.approx(
        factors.relative_error, abs=1e-6
    )


def test_eight_vectors_factorize_with_near_zero_error(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_records(sample_dir, "embeddings")
    ]
    factors = fit_factors(make_df(spark, "embeddings", rows[24:32]).coalesce(1), 64)
    assert factors.relative_error <= 0.001


@pytest.mark.parametrize("density", [0.15, 0.3, 0.6, 1])
def test_search_fits_low_rank_matrices_from_degenerate_initialization(density):
    for rng in map(np.random.default_rng, range(5)):
        coeffs, basis = (
            rng.random(shape) * (rng.random(shape) < density)
            for shape in ((90, 8), (8, 64))
        )
        data = coeffs @ basis
        components = search_initial_components(
            data, np.full((8, 64), 1 / 8), target=1e-4
        )
        assert best_nonnegative_error(data, components) < 5e-4


@pytest.mark.parametrize(
    "rows", [[], [(1, [-1.0] * 64), (2, None)]], ids=["empty", "all cut"]
)
def test_input_without_positive_values_returns_no_components(spark, rows):
    vectors = make_df(spark, "embeddings", rows)
    factors = fit_factors(vectors, 64)
    assert factors.loadings(spark).count() == 0
    assert [row.mix for row in factors.predict(vectors).collect()] == [[]] * len(
        rows[:1]
    )


def test_empty_table_returns_no_loadings(spark, empty_dir):
    assert models.rectified_nonnegative_factors(spark, empty_dir).count() == 0


def test_unreachable_error_bound_is_reported_within_scan_limit(spark, monkeypatch):
    scans = []
    original_scan = factorization.sum_over_batches
    monkeypatch.setattr(
        factorization,
        "sum_over_batches",
        lambda *a: scans.append(a) or original_scan(*a),
    )
    matrix = np.random.default_rng(0).standard_normal((20, 64))
    factors = fit_factors(
        make_df(spark, "embeddings", enumerate(matrix.tolist())).coalesce(1), 64
    )
    assert not factors.meets_bound and len(scans) <= 25
