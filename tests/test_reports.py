"""Tests that approximate reports stay within their error bounds of a brute-force computation."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from halfwave import gaussian_vectors
from halfwave.functions import batches
from halfwave.operators import layers as layer_lookup
from halfwave.plans import activations
from halfwave.reports import layers, strongest, units
from halfwave.sources.tables import read_table
from tests.support import (
    FLOAT32_MAX,
    INF,
    NAN,
    FLOAT32_MIN_SUBNORMAL,
    assert_rows_equal,
    finite_values,
    make_df,
    normal_probability,
    read_records,
    to_sorted_rows,
)


def finite_values_by_layer(sf_dir):
    values = defaultdict(list)
    for row in read_records(sf_dir, "layer_vectors"):
        values[row["layer_id"]] += finite_values(row["embedding"])
    return {
        key: np.sort(samples)
        for key, samples in values.items()
        if samples and key is not None
    }


def assert_quantiles(result, values_by_layer):
    active = {
        key: values[values > 0]
        for key, values in values_by_layer.items()
        if values[-1] > 0
    }
    actual = sorted(to_sorted_rows(result))
    keys = [
        (key, pct, len(active[key]))
        for key in sorted(active)
        for pct in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in actual] == keys
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for layer_id, pct, n, value in actual:
        low_rank, high_rank = (
            np.searchsorted(active[layer_id], value, s) for s in ("left", "right")
        )
        assert low_rank < high_rank
        assert (
            low_rank <= (pct / 100 + 0.001) * n and high_rank >= (pct / 100 - 0.001) * n
        )


def exact_ks_distance(values):
    points, counts = np.unique(np.append(np.maximum(values, 0), 0), return_counts=True)
    ecdf = (counts.cumsum() - 1) / len(values)
    normal_cdf = normal_probability(points)
    return max(
        np.abs(ecdf - normal_cdf).max(),
        np.abs(ecdf[:-1] - normal_cdf[1:]).max(initial=0),
    )


def make_large_layer(spark, n_rows, dim):
    vectors = gaussian_vectors(spark, n_rows, dim, seed=3, num_partitions=12)
    values = vectors.toArrow()["embedding"].combine_chunks().flatten().to_numpy()
    return vectors.withColumn("layer_id", lit(1).cast("long")), values.reshape(
        n_rows, dim
    )


def test_quantiles(spark, sf_dir):
    result = activations.activation_quantiles(spark, sf_dir)
    assert_quantiles(result, finite_values_by_layer(sf_dir))


def test_quantiles_when_layer_exceeds_sketch_size(spark):
    vectors, matrix = make_large_layer(spark, 50_000, 64)
    assert_quantiles(layers.quantiles(vectors), {1: np.sort(matrix, axis=None)})


def test_ks_distance_from_rectified_normal(spark, sf_dir):
    values = finite_values_by_layer(sf_dir)
    actual = to_sorted_rows(activations.rectified_normal_fit(spark, sf_dir))
    assert_rows_equal(
        [row[:2] for row in actual], [(key, len(values[key])) for key in values]
    )
    for layer_id, _, distance in actual:
        assert distance == pytest.approx(
            exact_ks_distance(values[layer_id]), abs=0.0008
        )


def test_ks_distance_of_constant_layers(spark):
    constants = [-1.0, FLOAT32_MIN_SUBNORMAL, 0.3, 6.0, FLOAT32_MAX]
    vectors = make_df(
        spark, "layer_vectors", [(i, 1, i, [x] * 3) for i, x in enumerate(constants)]
    )
    distances = [row[2] for row in to_sorted_rows(layers.normal_fit(vectors))]
    assert distances == pytest.approx([0.5, 0.5, 0.61791, 1, 1], abs=0.0008)
    assert max(distances) <= 1


def test_firing_patterns(spark, sf_dir):
    widths = {row["layer_id"]: row["width"] for row in read_records(sf_dir, "layers")}
    patterns = defaultdict(list)
    for row in read_records(sf_dir, "layer_vectors"):
        vector = row["embedding"]
        if vector is not None and len(vector) == widths.get(row["layer_id"]):
            patterns[row["layer_id"]].append(tuple(0 < (x or 0) < INF for x in vector))

    actual = to_sorted_rows(activations.distinct_firing_patterns(spark, sf_dir))
    assert_rows_equal(
        [row[:2] for row in actual], [(key, len(patterns[key])) for key in patterns]
    )
    for layer_id, n_vectors, n_patterns in actual:
        assert 1 <= n_patterns <= n_vectors
        assert n_patterns == pytest.approx(
            len(set(patterns[layer_id])), rel=0.05, abs=2
        )


def test_non_finite_elements_count_as_inactive(spark):
    rows = [(1, 1, 7, [1.0, x]) for x in (0.0, -1.0, None, NAN, INF, -INF)]
    tables = make_df(spark, "layer_vectors", rows), make_df(
        spark, "layers", [(7, "stem", 2)]
    )
    assert_rows_equal(layers.firing_patterns(*tables), [(7, 6, 1)])


def test_firing_patterns_when_layer_exceeds_sketch_size(spark):
    vectors, matrix = make_large_layer(spark, 200_000, 18)
    actual = layers.firing_patterns(
        vectors, make_df(spark, "layers", [(1, "stem", 18)])
    ).first()
    exact_count = len(np.unique((matrix > 0) @ 2 ** np.arange(18)))
    assert math.isclose(actual.n_patterns, exact_count, rel_tol=0.05)


def test_top_k_breaks_ties_by_lowest_id_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rows = [(vec_id, 1, 7, [1.0, -1.0]) for vec_id in range(50, 0, -1)]
    superseded_by_wrong_width = [(0, 1, 7, [9.0, 9.0]), (0, 2, 7, [9.0])]
    vectors = make_df(spark, "layer_vectors", rows + superseded_by_wrong_width)
    actual = strongest.top_k_activations(
        vectors, make_df(spark, "layers", [(7, "stem", 2)]), k=3
    )
    assert_rows_equal(actual, [(7, 0, rank, rank, 1.0) for rank in (1, 2, 3)])


def test_superseded_revisions_do_not_displace_top_k_results(spark):
    superseded = [(vec_id, 1, 7, [9.0]) for vec_id in range(10, 110)]
    rows = [
        (2, 1, 7, [0.5]),
        *superseded,
        *((vec_id, 2, 7, None) for vec_id, *_ in superseded),
    ]
    tables = make_df(spark, "layer_vectors", rows), make_df(
        spark, "layers", [(7, "stem", 1)]
    )
    assert_rows_equal(strongest.top_k_activations(*tables), [(7, 0, 1, 2, 0.5)])


@pytest.mark.parametrize(
    "query", [activations.top_activations, activations.unit_coactivation]
)
def test_batch_and_buffer_sizes_do_not_affect_results(
    spark, configure, monkeypatch, awkward_dir, query
):
    expected = to_sorted_rows(query(spark, awkward_dir))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    monkeypatch.setattr(batches, "_BUFFER_BYTES", 2000)
    monkeypatch.setattr(units, "_TASKS_PER_GROUP", 1)
    monkeypatch.setattr(units, "_BLOCK_UNITS", 32)
    monkeypatch.setattr(units, "_BLOCK_ROWS", 5)
    assert_rows_equal(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("n_busy", [1, 4, 100])
def test_exceeding_broadcast_limit_does_not_affect_results(
    spark, monkeypatch, awkward_dir, n_busy
):
    tables = [
        read_table(spark, awkward_dir, name) for name in ("layer_vectors", "layers")
    ]
    expected = to_sorted_rows(
        layer_lookup.with_layer_scalars(*tables, "width", "noise_std")
    )
    monkeypatch.setattr(layer_lookup, "MAX_BROADCAST_LAYERS", 2)
    monkeypatch.setattr(layer_lookup, "_N_BUSY_LAYERS", n_busy)
    assert_rows_equal(
        layer_lookup.with_layer_scalars(*tables, "width", "noise_std"), expected
    )
