"""Tests for random-feature regression and the random-feature and ReLU network classifiers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from halfwave.learning import network
from halfwave.learning.network import ReluNetwork, fit_network
from halfwave.learning.random_features import fit_classifier, fit_regression
from halfwave.learning.store import load_model, save_model
from halfwave.plans import models
from halfwave.sources.tables import read_table
from tests.support import (
    FLOAT32_MAX,
    assert_rows_equal,
    is_valid_vector,
    finite_values,
    make_df,
    hashed_matrix,
    read_records,
)

parametrize_classifiers = pytest.mark.parametrize("fit", [fit_classifier, fit_network])
parametrize_models = pytest.mark.parametrize(
    "fit", [fit_regression, fit_classifier, fit_network]
)


@pytest.fixture
def examples(spark, sample_dir):
    return read_table(spark, sample_dir, "labeled_vectors")


def held_out_mean(scored, column):
    return (
        scored.filter("held_out AND usable AND label IS NOT NULL")
        .agg(avg(column))
        .first()[0]
    )


def held_out_accuracy(scored):
    return held_out_mean(scored, (col("predicted") == col("label")).cast("int"))


def test_regression_matches_direct_least_squares_solution(spark, sf_dir):
    rows = read_records(sf_dir, "labeled_vectors")
    weights = hashed_matrix(42, 128, 16)
    design = {
        row["example_id"]: np.append(np.maximum(weights @ row["embedding"] / 8, 0), 1)
        for row in rows
        if is_valid_vector(row["embedding"], 16)
    }
    train_targets = {
        row["example_id"]: row["response"]
        for row in rows
        if row["example_id"] in design
        and not row["held_out"]
        and finite_values([row["response"]])
    }
    penalty = math.sqrt(0.001 * len(train_targets)) * np.eye(128, 129)
    system = np.vstack([*map(design.get, train_targets), penalty])
    solution = np.linalg.lstsq(system, [*train_targets.values(), *[0.0] * 128])[0]

    predicted = {key: float(features @ solution) for key, features in design.items()}
    expected = [
        (r["example_id"], r["held_out"], predicted.get(r["example_id"])) for r in rows
    ]
    assert_rows_equal(
        models.random_feature_regression(spark, sf_dir), expected, tolerance=1e-9
    )


@pytest.mark.parametrize(
    "query", [models.random_feature_classifier, models.relu_network_classifier]
)
def test_predicts_known_labels_for_valid_rows_and_null_otherwise(spark, sf_dir, query):
    rows = read_records(sf_dir, "labeled_vectors")
    valid_rows = [row for row in rows if is_valid_vector(row["embedding"], 16)]
    train_labels = {row["label"] for row in valid_rows if not row["held_out"]} - {None}
    actual = query(spark, sf_dir).collect()
    expected = [
        (r["example_id"], r["held_out"], is_valid_vector(r["embedding"], 16))
        for r in rows
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert all(
        row.predicted in train_labels if row.usable else set(row[3:]) == {None}
        for row in actual
    )


@parametrize_classifiers
def test_held_out_accuracy(examples, fit):
    assert held_out_accuracy(fit(examples, 16).predict(examples)) >= 0.9


def test_network_confidence_is_calibrated(examples):
    scored = fit_network(examples, 16).predict(examples)
    assert held_out_mean(scored, "confidence") == pytest.approx(
        held_out_accuracy(scored), abs=0.05
    )


def test_arrow_batch_size_does_not_affect_weights(configure, examples, monkeypatch):
    monkeypatch.setattr(network, "_ROWS_PER_SHARD", 300)
    baseline = fit_network(examples, 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert all(map(np.array_equal, fit_network(examples, 16), baseline))
    assert held_out_accuracy(baseline.predict(examples)) >= 0.9


@parametrize_classifiers
@pytest.mark.parametrize("scale", [1e-6, 1e6])
def test_classifier_is_robust_to_feature_scale_and_outliers(spark, fit, scale):
    inputs = np.random.default_rng(0).standard_normal((3000, 4))
    labels = (inputs[:, 0] * inputs[:, 1] > 0) * 10 - 3
    rows = [
        (i, (x * scale).tolist(), int(labels[i]), None, i < 500)
        for i, x in enumerate(inputs)
    ]
    df = make_df(
        spark, "labeled_vectors", [*rows, (-1, [FLOAT32_MAX] * 4, -3, None, False)]
    )
    assert held_out_accuracy(fit(df.orderBy("label"), 4).predict(df)) >= 0.9


@parametrize_classifiers
def test_classifier_is_robust_to_heavily_duplicated_outlier(spark, examples, fit):
    outliers = [(-i, [1e6] * 16, 0, None, False) for i in range(1, 550)]
    model = fit(examples.union(make_df(spark, "labeled_vectors", outliers)), 16)
    assert held_out_accuracy(model.predict(examples)) >= 0.9


@parametrize_models
def test_held_out_targets_and_partitioning_do_not_affect_predictions(examples, fit):
    def corrupt_held_out(column, value):
        return when(col("held_out"), value).otherwise(col(column))

    overrides = {
        "label": corrupt_held_out("label", 99),
        "response": corrupt_held_out("response", -1e9),
    }
    corrupted = examples.withColumns(overrides).repartition(5)
    assert_rows_equal(
        fit(corrupted, 16).predict(examples), fit(examples, 16).predict(examples), 1e-9
    )


@parametrize_models
def test_save_load_round_trip_preserves_predictions(
    spark, configure, examples, tmp_path, fit
):
    model = fit(examples, 16)
    expected = model.predict(examples).toArrow()
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, type(model), f"{tmp_path}/model")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert_rows_equal(loaded.predict(examples.repartition(3)), expected)


@parametrize_models
def test_empty_training_set_produces_null_predictions(spark, examples, tmp_path, fit):
    model = fit(examples.filter("held_out"), 16)
    save_model(spark, model, f"{tmp_path}/model")
    scored = load_model(spark, type(model), f"{tmp_path}/model").predict(examples)
    assert_rows_equal(
        scored.agg(count("*"), count("predicted")), [(examples.count(), 0)]
    )


@parametrize_classifiers
def test_classifier_trains_on_single_zero_vector(spark, fit):
    rows = [
        (1, [0.0, 0.0], 4, None, False),
        (2, [FLOAT32_MAX, -FLOAT32_MAX], 5, None, True),
    ]
    df = make_df(spark, "labeled_vectors", rows)
    assert_rows_equal(fit(df, 2).predict(df).select("predicted"), [(4,), (4,)])


def test_regression_is_robust_to_single_outlier(spark, examples):
    def compute_held_out_mae(train_df):
        scored = fit_regression(train_df, 16).predict(examples.filter("held_out"))
        return (
            scored.dropna()
            .agg(avg(F.abs(col("predicted") - col("response"))))
            .first()[0]
        )

    outlier = make_df(
        spark, "labeled_vectors", [(-1, [1e9] + [1.0] * 15, None, 20.0, False)]
    )
    assert compute_held_out_mae(examples.union(outlier)) < 1.1 * compute_held_out_mae(
        examples
    )


@pytest.mark.parametrize(
    ("size", "n_copies"), [(1e20, 1), (FLOAT32_MAX, 1), (FLOAT32_MAX, 40)]
)
def test_regression_is_numerically_stable_with_extreme_outliers(
    spark, examples, size, n_copies
):
    """In the limit, an outlier only forces the coefficients to be orthogonal to its features."""
    outliers = [(-1, [size] + [1.0] * 15, None, 20.0, False)] * n_copies
    model = fit_regression(
        examples.union(make_df(spark, "labeled_vectors", outliers)), 16
    )

    rows = [
        row
        for row in examples.filter("NOT held_out").collect()
        if finite_values([row.response])
    ]
    rows = [row for row in rows if is_valid_vector(row.embedding, 16)]
    features = np.maximum(np.array([row.embedding for row in rows]) @ model.weights, 0)
    design = np.column_stack([features, np.ones(len(rows))])
    null_space = np.linalg.svd([np.append(np.maximum(model.weights[0], 0), 0)]).Vh[1:].T
    system = np.vstack(
        [design, math.sqrt(0.001 * (len(rows) + n_copies)) * np.eye(128, 129)]
    )
    targets = [row.response for row in rows] + [0.0] * 128
    expected = design @ null_space @ np.linalg.lstsq(system @ null_space, targets)[0]
    actual = features @ model.coefficients + model.intercept
    np.testing.assert_allclose(actual[:, 0], expected, rtol=1e-8)


def test_network_separates_classes_by_vector_norm(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 10_000, p=[0.54, 0.23, 0.23])
    inputs = rng.standard_normal((10_000, 16))
    inputs *= (np.array([1, 15, 60])[labels] / np.linalg.norm(inputs, axis=1))[:, None]
    rows = [
        (i, x, int(labels[i]), None, i < 2000) for i, x in enumerate(inputs.tolist())
    ]
    df = make_df(spark, "labeled_vectors", rows)
    scored = fit_network(df, 16).predict(df)
    accuracy = held_out_accuracy(scored)
    assert (
        accuracy >= 0.9 and abs(held_out_mean(scored, "confidence") - accuracy) <= 0.1
    )


@parametrize_classifiers
def test_classifier_supports_high_cardinality_labels(spark, fit):
    inputs = np.random.default_rng(0).standard_normal((1500, 16)).tolist()
    df = make_df(
        spark, "labeled_vectors", [(i, x, i, None, False) for i, x in enumerate(inputs)]
    )
    predicted = [row.predicted for row in fit(df, 16).predict(df).collect()]
    assert (
        len(predicted) == 1500
        and set(predicted) <= set(range(1500))
        and max(predicted) > 1000
    )


def test_load_model_rejects_wrong_model_type(spark, examples, tmp_path):
    save_model(spark, fit_regression(examples, 16), f"{tmp_path}/model")
    with pytest.raises(ValueError, match="holds no ReluNetwork"):
        load_model(spark, ReluNetwork, f"{tmp_path}/model")
