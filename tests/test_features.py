"""Tests for Gaussian random projections, random features, stacked ReLU layers and kernels."""

import math
from collections import defaultdict

import numpy as np
import pytest

from halfwave.functions.batches import multiply_rows, row_slices
from halfwave.operators.projection import random_projection, random_relu_features
from halfwave.plans import features
from halfwave.reports.kernel import class_similarity
from tests.support import (
    assert_rows_equal,
    is_valid_vector,
    make_df,
    hashed_matrix,
    read_records,
    to_sorted_rows,
)


def evaluate_column(spark, vectors, column):
    df = make_df(spark, "embeddings", enumerate(vectors)).repartition(3)
    return [
        np.array(result)
        for _, result in sorted(to_sorted_rows(df.select("vec_id", column)))
    ]


def exact_kernel_mean(a, b):
    norm_products = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    angles = np.arccos(
        np.clip(np.inner(a, b) / np.where(norm_products > 0, norm_products, 1), -1, 1)
    )
    return (
        norm_products * (np.sin(angles) + (math.pi - angles) * np.cos(angles))
    ).mean() / (2 * math.pi)


def assert_similarities(result, classes):
    actual = to_sorted_rows(result)
    pairs = [
        (a, b, len(classes[a]), len(classes[b]))
        for a in classes
        for b in classes
        if a <= b
    ]
    assert_rows_equal([row[:4] for row in actual], pairs)
    self_similarity = {
        label: exact_kernel_mean(vectors, vectors) for label, vectors in classes.items()
    }
    for a, b, _, _, similarity in actual:
        error = abs(similarity - exact_kernel_mean(classes[a], classes[b]))
        assert error <= 0.05 * math.sqrt(self_similarity[a] * self_similarity[b])


def test_projection_ignores_zero_padding_and_preserves_negation(spark):
    x = np.random.default_rng(0).standard_normal(45)
    vectors = [x.tolist(), x.tolist() + [0.0] * 9000, (-x).tolist(), [1.0], x.tolist()]
    column = random_projection("embedding", 16, 42)
    baseline, padded, negated, _, repeated = evaluate_column(spark, vectors, column)
    assert (
        (baseline == padded).all()
        and (baseline == -negated).all()
        and (baseline == repeated).all()
    )


def test_projection_uses_last_element_of_long_vector(spark):
    (actual,) = evaluate_column(
        spark, [[0.0] * 8999 + [4.0]], random_projection("embedding", 16, 42)
    )
    assert (actual == hashed_matrix(42, 16, 9000)[:, -1]).all()


def test_projection_preserves_squared_norms_on_average(spark):
    vectors = np.random.default_rng(0).standard_normal((300, 200))
    projected = evaluate_column(
        spark, vectors.tolist(), random_projection("embedding", 16, 42)
    )
    assert np.square(projected).sum() == pytest.approx(
        np.square(vectors).sum(), rel=0.1
    )


def test_doubling_a_vector_doubles_its_features_exactly(spark):
    x = np.random.default_rng(0).standard_normal(64)
    column = random_relu_features("embedding", 64, 128, 42)
    baseline, doubled = evaluate_column(spark, [x.tolist(), (2 * x).tolist()], column)
    assert baseline.any() and (2 * baseline == doubled).all()


def test_stacked_relu_signal_matches_numpy(spark, sf_dir):
    embeddings = [row["embedding"] for row in read_records(sf_dir, "embeddings")]
    x = np.array([vector for vector in embeddings if is_valid_vector(vector, 64)])
    expected = []
    for depth in range(1, 9) if len(x) else []:
        x = np.maximum(math.sqrt(2 / 64) * (x @ hashed_matrix(depth, 64, 64).T), 0)
        stats = float((x == 0).mean()), float((x * x).mean())
        expected.append((depth, len(x), *stats, int((x == 0).all(axis=0).sum())))
    assert_rows_equal(
        features.stacked_relu_signal(spark, sf_dir), expected, tolerance=1e-9
    )


def test_class_similarity_matches_pairwise_kernel_mean(spark, sf_dir):
    classes = defaultdict(list)
    for row in read_records(sf_dir, "labeled_vectors"):
        if row["label"] is not None and is_valid_vector(row["embedding"], 16):
            classes[row["label"]].append(row["embedding"])
    assert_similarities(features.relu_kernel_class_means(spark, sf_dir), classes)


def test_class_similarity_handles_single_opposite_and_zero_vectors(spark):
    base_vectors = np.random.default_rng(1).standard_normal((20, 16)).astype(np.float32)
    vectors = np.vstack(
        [base_vectors, -base_vectors * 2**100, np.eye(16), np.zeros((1, 16))]
    ).tolist()
    examples = make_df(
        spark, "labeled_vectors", [(i, x, i) for i, x in enumerate(vectors)]
    )
    assert_similarities(
        class_similarity(examples, 16), {i: [x] for i, x in enumerate(vectors)}
    )


@pytest.mark.parametrize("shape", [(16, 128), (32, 16), (64, 128), (128, 1), (256, 5)])
def test_multiply_rows_is_batch_invariant(shape):
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((130, shape[0]))
    weights = rng.standard_normal(shape)
    unbatched = np.vstack([multiply_rows(row[None], weights) for row in rows])
    assert (multiply_rows(rows, weights) == unbatched).all()
    np.testing.assert_allclose(unbatched, rows @ weights, atol=1e-12)


def test_row_slices_cover_every_row_once():
    slices = list(row_slices(np.array([0, 3, 2, 9, 0, 1, 5, 0]), 5))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 8)]
