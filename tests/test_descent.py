"""Test analytic gradients, Adam convergence, minibatch row coverage and model averaging."""

import numpy as np
import pytest

from halfwave.learning import dictionary, network
from halfwave.learning.descent import Adam, EpochSchedule


def numerical_gradient(loss_fn, weights):
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    partials = [
        (loss_fn(weights + delta) - loss_fn(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    return np.reshape(partials, weights.shape)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((9, 3))
    labels = rng.integers(2, size=9)
    weights = rng.standard_normal(4 * 5 + 6 * 2)

    def unflatten(flat_weights):
        return flat_weights[:20].reshape(4, 5), flat_weights[20:].reshape(6, 2)

    def loss(flat_weights):
        hidden, output = unflatten(flat_weights)
        logits = (
            np.maximum(inputs @ hidden[:-1] + hidden[-1], 0) @ output[:-1] + output[-1]
        )
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(9), labels]
        )

    model = network.ReluNetwork(*unflatten(weights), np.arange(2), np.array(1.0))
    actual = network._gradient(model, inputs, labels)
    np.testing.assert_allclose(actual, numerical_gradient(loss, weights), atol=1e-7)


def test_dictionary_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((9, 3))
    weights = rng.standard_normal((8, 4))

    def loss(params):
        scores = inputs @ params[:, :-1].T + params[:, -1]
        activations = np.maximum(scores, 0) * (scores >= np.sort(scores)[:, [-2]])
        return np.square(activations @ params[:, :-1] - inputs).sum() / 2

    actual = dictionary._gradient(weights, inputs, k=2)
    np.testing.assert_allclose(actual, numerical_gradient(loss, weights), atol=1e-5)


def test_adam_converges_on_ill_conditioned_quadratic():
    optimum = np.array([1.0, -2.0])
    curvature = np.array([1000, 0.001])
    adam = Adam(np.zeros(2), rate=0.05)
    for _ in range(300):
        adam.step(curvature * (adam.weights - optimum))
    np.testing.assert_allclose(adam.weights, optimum, atol=0.01)


@pytest.mark.parametrize("n_rows", [1, 20, 3000, 200_000])
def test_schedule_caps_steps_per_epoch_and_samples_rows_equally(n_rows):
    batches = list(EpochSchedule(3, 20).minibatches(n_rows, np.random.default_rng(0)))
    assert len(batches) == 3 * min(n_rows, 20)
    assert np.bincount(np.concatenate(batches)).tolist() == [3] * n_rows


def test_model_averaging_does_not_degrade_with_large_shards():
    rng = np.random.default_rng(0)

    def sample_vectors(n_rows):
        return rng.standard_normal((n_rows, 3))

    initial_model = dictionary.Dictionary.drawn(sample_vectors(1000), 12, 1, seed=0)
    held_out = sample_vectors(5000)

    def error_after_epoch(shard_size):
        validation_mask = np.arange(shard_size) % 10 == 0
        shard_weights = [
            initial_model.improved(
                sample_vectors(shard_size), validation_mask, 0.1, rng
            ).weights
            for _ in range(8)
        ]
        return (
            initial_model._replace(weights=np.mean(shard_weights, axis=0))
            .encode(held_out)[1]
            .mean()
        )

    assert error_after_epoch(1_000_000) < 1.1 * error_after_epoch(2000)
