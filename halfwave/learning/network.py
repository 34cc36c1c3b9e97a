"""A classifier with one hidden ReLU layer, trained by iterative parameter mixing.

The training rows are sharded once. In each epoch, every shard trains the current weights on its
own rows and Spark averages the results (McDonald et al., 2010). This takes only a few scans,
whereas one full-batch gradient step per scan would take hundreds.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from halfwave.functions.batches import (
    map_complete_vectors,
    multiply_rows,
    to_matrix,
    regroup_by_key,
)
from halfwave.functions.elements import is_complete
from halfwave.functions.portable import portable_weights
from halfwave.learning.descent import Adam, EpochSchedule, is_validation_row
from halfwave.learning.examples import (
    labeled_training_rows,
    row_weights,
    split_for_scoring,
    summarize_classes,
)
from halfwave.learning.totals import reduce_over_tasks
from halfwave.session import task_count

_log = logging.getLogger(__name__)

# Sharding depends only on the data, not on the cluster size or file layout.
_ROWS_PER_SHARD = 1 << 12

_EPOCH_SCHEDULE = EpochSchedule(n_sweeps=8, steps_per_sweep=16)
_INITIAL_LEARNING_RATE = 0.03
_LEARNING_RATE_DECAY = 0.6
_WEIGHT_DECAY = 0.001

_PREDICTION_TYPE = pa.struct([("predicted", pa.int32()), ("confidence", pa.float64())])


class ReluNetwork(NamedTuple):
    """The weights of a network. The last row of ``hidden`` and of ``output`` holds the biases."""

    hidden: np.ndarray
    output: np.ndarray
    labels: np.ndarray
    input_scale: np.ndarray

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``usable``, the most probable label ``predicted`` and its ``confidence``.

        The last two are null unless ``embedding`` is complete and the model had training rows.
        """
        dim = len(self.hidden) - 1
        prediction = map_complete_vectors(
            "embedding",
            dim,
            partial(_classify, self),
            "predicted int, confidence double",
        )
        scored = vectors.withColumns(
            {"usable": is_complete("embedding", dim), "_top": prediction}
        )
        return scored.select("*", "_top.*").drop("_top")


def fit_network(
    examples: DataFrame,
    dim: int,
    n_hidden: int = 64,
    min_gain: float = 0.005,
    seed: int = 42,
    max_influence: float = 10.0,
) -> ReluNetwork:
    """Fit the ``label`` of the training rows, starting from normally distributed hidden weights.

    Input vectors are not clipped. Only their gradients are bounded, to about ``max_influence``
    times that of a vector of median norm, so that outliers can't dominate training.

    Every tenth id is initially held out for validation. Once an epoch raises the mean probability
    of those rows' labels by no more than ``min_gain``, a final epoch trains on all rows.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive, or training might never end")
    rows = labeled_training_rows(examples, dim)
    labels, n_rows, typical_norm = summarize_classes(rows)
    initial_weights = portable_weights(seed, range(dim), n_hidden) * math.sqrt(2 / dim)
    network = ReluNetwork(
        hidden=np.vstack([initial_weights, np.zeros(n_hidden)]),
        output=np.zeros((n_hidden + 1, len(labels))),
        labels=labels,
        input_scale=np.array(math.sqrt(dim) / typical_norm),
    )
    if not n_rows:
        _log.warning("there are no usable training rows; the model will predict null")
        return network

    id_hash = xxhash64("example_id")
    shard = pmod(id_hash, lit(math.ceil(n_rows / _ROWS_PER_SHARD)))
    shards = (
        rows.withColumns({"shard": shard, "validates": is_validation_row("example_id")})
        .repartition(task_count(examples.sparkSession, n_rows * dim), "shard")
        .sortWithinPartitions("shard", id_hash)
        .select("shard", "validates", "embedding", "label")
        .persist()
    )

    def run_epoch(
        start: ReluNetwork, epoch: int, validate: bool
    ) -> tuple[ReluNetwork, float]:
        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            local_shards = regroup_by_key(batches, "shard")
            return sum(
                _train_shard(shard, start, epoch, max_influence, validate)
                for shard in local_shards
            )

        total = reduce_over_tasks(
            shards, train_partition, (start.hidden.size + start.output.size + 2,)
        )
        trained = _with_weights(start, (total[:-2] / n_rows).astype(np.float32))
        return trained, total[-2] / max(total[-1], 1)

    try:
        scores = []
        while len(scores) < 2 or scores[-1] - scores[-2] > min_gain:
            network, score = run_epoch(network, len(scores), validate=True)
            scores.append(score)
        _log.info("validation scores before each epoch: %s", np.round(scores, 4))
        return run_epoch(network, len(scores), validate=False)[0]
    finally:
        shards.unpersist()


def _train_shard(
    shard: pa.RecordBatch,
    start: ReluNetwork,
    epoch: int,
    max_influence: float,
    validate: bool,
) -> np.ndarray:
    """Train on a shard for one epoch and return the weights multiplied by its row count.

    Two values are appended: the sum of the probabilities that ``start`` assigns to the true labels
    of the validation rows, and the count of those rows.
    """
    dim = len(start.hidden) - 1
    inputs = to_matrix(shard["embedding"], dim) * start.input_scale
    weights = row_weights(inputs, max_influence * math.sqrt(dim))
    classes = np.searchsorted(start.labels, shard["label"].to_numpy())
    is_held_out = shard["validates"].to_numpy(zero_copy_only=False) & validate
    validation_totals = np.zeros(2)
    for block in split_for_scoring(np.flatnonzero(is_held_out), len(start.labels)):
        _, probabilities = _forward(start, inputs[block])
        validation_totals += probabilities[
            np.arange(len(block)), classes[block]
        ].sum(), len(block)

    adam = Adam(
        np.append(start.hidden, start.output),
        _INITIAL_LEARNING_RATE * _LEARNING_RATE_DECAY**epoch,
    )
    train_indices = np.flatnonzero(~is_held_out)
    rng = np.random.default_rng(epoch)
    for minibatch in map(
        train_indices.take, _EPOCH_SCHEDULE.minibatches(len(train_indices), rng)
    ):
        current = _with_weights(start, adam.weights)
        gradient = _gradient(
            current, inputs[minibatch], classes[minibatch], weights[minibatch]
        )
        adam.step(gradient + _WEIGHT_DECAY * adam.weights)
    return np.append(len(shard) * adam.weights.astype(np.float64), validation_totals)


def _with_weights(network: ReluNetwork, weights: np.ndarray) -> ReluNetwork:
    hidden = weights[: network.hidden.size]
    output = weights[network.hidden.size :]
    return network._replace(
        hidden=hidden.reshape(network.hidden.shape),
        output=output.reshape(network.output.shape),
    )


def _gradient(
    network: ReluNetwork,
    inputs: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the gradient of the weighted mean cross-entropy, in ``_with_weights`` order."""
    activations, errors = _forward(network, inputs)
    errors[np.arange(len(inputs)), classes] -= 1
    errors *= weights / len(inputs)
    hidden_errors = (errors @ network.output[:-1].T) * (activations > 0)
    gradients = (
        inputs.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        activations.T @ errors,
        errors.sum(axis=0),
    )
    return np.concatenate(gradients, axis=None)


def _forward(network: ReluNetwork, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the probability of each label."""
    activations = np.maximum(inputs @ network.hidden[:-1] + network.hidden[-1], 0)
    return activations, _softmax(activations @ network.output[:-1] + network.output[-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _classify(network: ReluNetwork, inputs: np.ndarray) -> pa.Array:
    if not network.labels.size:
        return pa.nulls(len(inputs), _PREDICTION_TYPE)
    blocks = split_for_scoring(inputs, len(network.labels))
    return pa.concat_arrays([_classify_block(network, block) for block in blocks])


def _classify_block(network: ReluNetwork, inputs: np.ndarray) -> pa.Array:
    hidden, output = network.hidden, network.output
    activations = np.maximum(
        multiply_rows(inputs * network.input_scale, hidden[:-1]) + hidden[-1], 0
    )
    probabilities = _softmax(multiply_rows(activations, output[:-1]) + output[-1])
    columns = [network.labels[probabilities.argmax(axis=1)], probabilities.max(axis=1)]
    return pa.StructArray.from_arrays(columns, fields=_PREDICTION_TYPE)
