"""Tests for jobs that fit per-layer parameters and apply them to each layer's vectors."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from halfwave.jobs import unusual
from halfwave.jobs.prune import prune
from halfwave.jobs.quantize import store_quantized
from halfwave.jobs.standardize import standardize, store_standardized
from halfwave.jobs.unusual import detect_outliers
from halfwave.learning import layer_shards
from halfwave.operators import layers as layer_lookups
from halfwave.plans import loads
from tests.support import (
    FLOAT32_MAX,
    assert_rows_equal,
    timestamp_at,
    is_valid_vector,
    make_df,
    read_records,
    reference_relu,
)


def make_layers_df(spark, widths):
    return make_df(
        spark, "layers", [(layer_id, None, width) for layer_id, width in widths.items()]
    )


def make_layer_vectors_df(spark, matrices):
    layer_vector_pairs = [
        (layer_id, list(row)) for layer_id, matrix in matrices.items() for row in matrix
    ]
    rows = [
        (vec_id, 1, *pair, None, timestamp_at(1))
        for vec_id, pair in enumerate(layer_vector_pairs)
    ]
    return make_df(spark, "layer_vectors", rows)


def squared_mahalanobis_distances(vectors, query_vectors=None):
    rectified = np.maximum(np.array(vectors, np.float32), 0).astype(np.float64)
    deviations = (
        rectified if query_vectors is None else np.maximum(query_vectors, 0)
    ) - rectified.mean(axis=0)
    if (rectified == rectified[0]).all():
        return np.zeros(len(deviations))
    covariance = np.atleast_2d(np.cov(rectified, rowvar=False, bias=True))
    regularized = covariance + 0.01 * covariance.diagonal().mean() * np.eye(
        len(covariance)
    )
    return (deviations * np.linalg.lstsq(regularized, deviations.T)[0].T).sum(axis=1)


def test_outlier_scores_match_numpy(spark, sf_dir):
    widths = {row["layer_id"]: row["width"] for row in read_records(sf_dir, "layers")}
    valid_by_layer = defaultdict(dict)
    for row in read_records(sf_dir, "layer_vectors"):
        if is_valid_vector(row["embedding"], widths.get(row["layer_id"])):
            valid_by_layer[row["layer_id"]][row["vec_id"], row["revision"]] = row[
                "embedding"
            ]
    expected = [
        (
            *key,
            layer_id,
            score,
            score > widths[layer_id] + 6 * (2 * widths[layer_id]) ** 0.5,
        )
        for layer_id, vectors in valid_by_layer.items()
        for key, score in zip(
            vectors, squared_mahalanobis_distances(list(vectors.values())).tolist()
        )
    ]
    assert_rows_equal(
        loads.unusual_activations(spark, sf_dir), expected, tolerance=1e-9
    )


def test_correlation_outlier_is_flagged_and_stored_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layer_shards, "_MAX_VALUES_PER_SHARD", 2000)
    monkeypatch.setattr(unusual, "_MERGE_FAN_IN", 2)
    correlated = 10**6 + np.random.default_rng(0).integers(
        100, size=(20_000, 2)
    ).repeat(2, axis=1)
    correlated = np.column_stack([correlated, -np.ones(len(correlated))])
    correlated[0, :2] = 10**6 + 10, 10**6 + 90
    matrices = {1: correlated.tolist(), 2: [[FLOAT32_MAX, -1.0]] * 3, 3: [[]] * 2}
    vectors = make_layer_vectors_df(spark, matrices)
    layers = make_layers_df(spark, {1: 5, 2: 2, 3: 0})

    result = detect_outliers(vectors, layers, f"{tmp_path}/old")
    scores = squared_mahalanobis_distances(correlated).tolist()
    assert_rows_equal(
        result.scores().select("vec_id", "score"), enumerate(scores + [0.0] * 5), 1e-8
    )
    assert_rows_equal(
        result.unusual,
        [(0, 1, 1, matrices[1][0], None, timestamp_at(1), scores[0], True)],
        1e-8,
    )

    new_vectors = make_layer_vectors_df(spark, {1: [[0.0] * 5]})
    new_result = detect_outliers(
        new_vectors, layers, f"{tmp_path}/new", profiles=result.profiles
    )
    assert new_result.unusual.first().score == pytest.approx(
        squared_mahalanobis_distances(correlated, [[0.0] * 5])[0]
    )


def test_units_are_standardized_by_stored_statistics(spark, tmp_path):
    matrices = {
        1: [[1.0, FLOAT32_MAX, FLOAT32_MAX], [5.0, FLOAT32_MAX, -FLOAT32_MAX]] * 3,
        2: [[7.0]],
        3: [[]],
    }
    vectors = make_layer_vectors_df(spark, matrices)
    layers = make_layers_df(spark, {1: 3, 2: 1, 3: 0})
    stored = store_standardized(
        vectors.union(vectors.filter("vec_id = 0")), layers, str(tmp_path)
    )
    unit_stats = [
        (1, 0, 6, 3.0, 4.0),
        (1, 1, 6, FLOAT32_MAX, 0.0),
        (1, 2, 6, 0.0, FLOAT32_MAX**2),
    ]
    assert_rows_equal(
        stored.statistics, [*unit_stats, (2, 0, 1, 7.0, 0.0)], tolerance=1e-12
    )
    expected = [*[[0.0, 0.0, 1.0], [2 / 4.00001**0.5, 0.0, 0.0]] * 3, [0.0], []]
    assert_rows_equal(
        stored.vectors.select("vec_id", "embedding"),
        enumerate(expected),
        tolerance=1e-7,
    )

    standardized = standardize(
        make_layer_vectors_df(spark, {2: [[8.0, 1.0]], 9: [[1.0]]}), stored.statistics
    )
    assert_rows_equal(
        standardized.select("embedding"),
        [([10**2.5, None],), ([None],)],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("store", [store_quantized, store_standardized])
def test_rerun_returns_existing_output_without_reading_input(spark, tmp_path, store):
    vectors = make_layer_vectors_df(spark, {1: [[1.0], [3.0], []]})
    layers = make_layers_df(spark, {1: 1})
    first_result = store(vectors, layers, str(tmp_path))
    failing_inputs = (
        df.filter(raise_error("read again").isNull()) for df in (vectors, layers)
    )
    for actual, expected in zip(store(*failing_inputs, str(tmp_path)), first_result):
        assert_rows_equal(actual, expected)


def test_pruning_avoids_partition_skew_above_broadcast_limit(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(layer_lookups, "_MAX_BROADCAST_VALUES", 5)
    configure("spark.sql.adaptive.enabled", "false")
    rng = np.random.default_rng(0)
    sizes = {0: 1500, 1: 1400, 2: 30, 3: 30, 4: 30, None: 10}
    matrices = {
        layer: rng.integers(-9, 9, (n, 5)).astype(float) for layer, n in sizes.items()
    }
    vectors = make_layer_vectors_df(spark, matrices).repartition(8)
    positions = spark.range(4).selectExpr(
        "id AS layer_id", "array(int(id), 4) AS positions"
    )
    pruned = prune(vectors, positions)

    def reference_prune(layer_id, vector):
        return reference_relu(
            [vector[layer_id], vector[4]] if layer_id in range(4) else vector
        )

    assert_rows_equal(
        pruned, [(*row[:3], reference_prune(*row[2:4])) for row in vectors.collect()]
    )
    partition_sizes = pruned.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_sizes) > 8 and max(row["count"] for row in partition_sizes) < 500
    )
