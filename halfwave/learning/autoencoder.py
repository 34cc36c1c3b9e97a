"""Train a sparse autoencoder per layer, learning an overcomplete dictionary of ReLU features.

All layers train in parallel. In each epoch, every shard trains a copy of its layer's dictionary.
The copies are averaged within each partition (``lane``) and then by tree aggregation. Dictionaries
stay in DataFrames throughout, so neither a hot layer nor a large number of layers has to fit on one
node. See ``halfwave.learning.dictionary`` for the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from halfwave.functions.batches import from_ragged, to_matrix
from halfwave.learning.descent import is_validation_row
from halfwave.learning.dictionary import FEATURE_SCHEMA, Dictionary
from halfwave.learning.layer_shards import PARTITION_KEY, LayerShards, shard_by_layer
from halfwave.sinks.publish import materialize, publish_once

_DICTIONARIES_SCHEMA = f"layer_id long, {FEATURE_SCHEMA}"
_PARTITION_RESULT_SCHEMA = (
    f"layer_id long, lane long, say double, gain double, {FEATURE_SCHEMA}"
)
_CODES_SCHEMA = (
    "layer_id long, vec_id long, revision int, features array<int>, strengths array<double>,"
    " error double, center_error double"
)
_INITIAL_LEARNING_RATE = 0.1
_LEARNING_RATE_DECAY = 0.5
_MERGE_FAN_IN = 32
_MERGE_BLOCK_VALUES = 1 << 18
# A shard with no training vectors affects the average only if all of its layer's shards have none.
_EMPTY_PARTITION_WEIGHT = 1e-12
_ENCODE_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for dictionary learning.

    Each layer learns ``expansion`` features per unit. A vector may activate one feature per four
    units, with that limit clamped between 1 and ``max_active``. A ``held_out_share`` of the ids is
    encoded but excluded from training, to measure generalization. A layer stops training once an
    epoch reduces its validation error by less than ``min_gain``, relative to the center-only error.
    """

    expansion: int = 4
    max_active: int = 32
    min_gain: float = 0.02
    held_out_share: float = 0.1
    seed: int = 42


class DictionaryTables(NamedTuple):
    """Output tables written by ``learn_dictionaries``."""

    dictionaries: DataFrame
    codes: DataFrame


def learn_dictionaries(
    vectors: DataFrame, layers: DataFrame, output: str, settings: Settings = Settings()
) -> DictionaryTables:
    """Train a dictionary on each layer's complete vectors, then encode them all.

    Writes ``(layer_id, feature, max_active, atom, bias)`` to ``output/dictionaries``, where feature
    0 is the layer's center, and the columns of ``encode`` plus ``held_out`` to ``output/codes``.
    Rerunning after an interruption reuses any completed tables.
    """
    if settings.min_gain <= 0:
        raise ValueError("min_gain must be positive, or training might never end")
    spark = vectors.sparkSession
    get_shards = cache(lambda: _shard_vectors(vectors, layers))
    dictionaries_df = publish_once(
        spark,
        f"{output}/dictionaries",
        _DICTIONARIES_SCHEMA,
        lambda: _train(get_shards(), settings),
    )

    def encode_all() -> DataFrame:
        encoded_df = get_shards().apply(
            _collect_layer_models(dictionaries_df), _encode_partition, _CODES_SCHEMA
        )
        return encoded_df.withColumn("held_out", _is_held_out(settings))

    codes_df = publish_once(
        spark, f"{output}/codes", f"{_CODES_SCHEMA}, held_out boolean", encode_all
    )
    return DictionaryTables(dictionaries_df, codes_df)


def encode(vectors: DataFrame, layers: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Encode the complete vectors of each layer that has a dictionary.

    Returns ``(layer_id, vec_id, revision, features, strengths, error, center_error)``. Summing the
    atoms of ``features`` weighted by ``strengths`` reconstructs the vector at its original scale.
    ``error`` is the squared reconstruction error divided by the vector's squared norm, and
    ``center_error`` is the same metric for a center-only reconstruction.
    """
    return _shard_vectors(vectors, layers).apply(
        _collect_layer_models(dictionaries), _encode_partition, _CODES_SCHEMA
    )


def summarize(tables: DictionaryTables) -> DataFrame:
    """Return one row per layer with its feature counts, feature usage and mean errors.

    ``n_dead`` counts features that no vector activates. The further ``held_out_error`` is below
    the ``center_error`` baseline, the more useful the dictionary.
    """
    sizes_df = tables.dictionaries.groupBy("layer_id").agg(
        F.max(array_size("atom")).alias("width"), F.max("feature").alias("n_features")
    )
    codes_df = tables.codes.withColumn("features", array_remove("features", 0))
    metrics_df = codes_df.groupBy("layer_id").agg(
        count("*").alias("n_vectors"),
        count_if("held_out").alias("n_held_out"),
        avg(array_size("features")).alias("mean_active"),
        avg("center_error").alias("center_error"),
        avg(when(~col("held_out"), col("error"))).alias("train_error"),
        avg(when(col("held_out"), col("error"))).alias("held_out_error"),
    )
    usage_df = (
        codes_df.select("layer_id", explode_outer("features").alias("feature"))
        .groupBy("layer_id")
        .agg(count_distinct("feature").cast("int").alias("n_used"))
    )
    joined_df = sizes_df.join(metrics_df, "layer_id").join(usage_df, "layer_id")
    return joined_df.withColumn("n_dead", col("n_features") - col("n_used")).drop(
        "n_used"
    )


def _is_held_out(settings: Settings) -> Column:
    """Flag held-out rows by id hash, so no revision of a held-out vector leaks into training."""
    fraction = xxhash64(lit(settings.seed), "vec_id") / 2.0**64 + 0.5
    return fraction < settings.held_out_share


def _shard_vectors(vectors: DataFrame, layers: DataFrame) -> LayerShards:
    return shard_by_layer(vectors, layers.filter("width > 0"))


def _collect_layer_models(dictionaries: DataFrame) -> DataFrame:
    feature = struct("feature", "max_active", "atom", "bias")
    return dictionaries.groupBy("layer_id").agg(collect_list(feature).alias("model"))


def _dictionary_from_model(model: pa.Scalar) -> Dictionary:
    return Dictionary.from_table(pa.Table.from_struct_array(model.values))


def _train(shards: LayerShards, settings: Settings) -> DataFrame:
    """Train until all layers converge. Converged layers get no model, so later epochs skip them."""
    split_flags = {
        "held_out": _is_held_out(settings),
        "validates": is_validation_row("vec_id"),
    }
    flagged_shards = shards._replace(rows=shards.rows.withColumns(split_flags))
    models_df = shards.widths()
    is_improving = col("gain") > settings.min_gain
    converged_by_epoch = []
    while True:
        train_epoch = partial(
            _train_partition, epoch=len(converged_by_epoch), settings=settings
        )
        trained_df = flagged_shards.apply(
            models_df, train_epoch, _PARTITION_RESULT_SCHEMA
        )
        averaged_df = materialize(
            _average_dictionaries(trained_df, shards.most_lanes), "dictionaries"
        )
        converged_by_epoch.append(averaged_df.filter(~is_improving).drop("gain"))
        if averaged_df.filter(is_improving).isEmpty():
            return reduce(DataFrame.union, converged_by_epoch)
        models_df = _collect_layer_models(averaged_df.filter(is_improving))


def _average_dictionaries(trained_df: DataFrame, n_lanes: int) -> DataFrame:
    """Tree-aggregate the per-partition dictionaries into one per layer, in blocks of features."""
    feature_block = floor(col("feature") / _MERGE_BLOCK_VALUES * array_size("atom"))
    while n_lanes > 1:
        rekeyed_df = trained_df.withColumn("lane", floor(col("lane") / _MERGE_FAN_IN))
        trained_df = rekeyed_df.groupBy(*PARTITION_KEY, feature_block).applyInArrow(
            _average_group, _PARTITION_RESULT_SCHEMA
        )
        n_lanes = math.ceil(n_lanes / _MERGE_FAN_IN)
    return trained_df.drop("lane", "say")


def _average_group(copies: pa.Table) -> pa.Table:
    """Average each feature across partitions, weighted by the ``say`` column."""
    copies = copies.sort_by(
        [("feature", "ascending"), ("say", "ascending"), ("gain", "ascending")]
    )
    features = copies["feature"].unique()
    stacked = Dictionary.from_table(copies)
    partition_weights = copies["say"].to_numpy().reshape(len(features), -1, 1)
    weighted_sums = (
        stacked.weights.reshape(*partition_weights.shape[:2], -1) * partition_weights
    ).sum(axis=1)
    averaged = stacked._replace(
        weights=(weighted_sums / partition_weights[0].sum()).astype(np.float32)
    )
    gain = np.average(
        copies["gain"].to_numpy()[: partition_weights.shape[1]],
        weights=partition_weights[0].ravel(),
    )
    table = averaged.to_table(
        **_get_partition_key(copies), say=partition_weights[0].sum(), gain=gain
    )
    return table.set_column(table.column_names.index("feature"), "feature", features)


def _train_partition(
    model: pa.Scalar, shards: Iterator[pa.RecordBatch], epoch: int, settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Train on each shard from the same starting dictionary and yield the weighted average."""
    shared_dictionary = _dictionary_from_model(model) if epoch else None
    learning_rate = _INITIAL_LEARNING_RATE * _LEARNING_RATE_DECAY**epoch
    weighted_params = 0.0
    weighted_gain = 0.0
    total_weight = 0.0
    for shard in shards:
        vectors, validation_mask = _training_vectors(shard)
        initial = shared_dictionary or _init_dictionary(vectors, settings)
        trained = initial.improved(
            vectors, validation_mask, learning_rate, np.random.default_rng(epoch)
        )
        shard_weight = len(vectors) or _EMPTY_PARTITION_WEIGHT
        weighted_params += shard_weight * trained.weights.astype(np.float64)
        weighted_gain += shard_weight * (
            initial.mean_error(vectors[validation_mask])
            - trained.mean_error(vectors[validation_mask])
        )
        total_weight += shard_weight
    averaged = trained._replace(
        weights=(weighted_params / total_weight).astype(np.float32)
    )
    yield from averaged.to_table(
        **_get_partition_key(shard), say=total_weight, gain=weighted_gain / total_weight
    ).to_batches()


def _init_dictionary(vectors: np.ndarray, settings: Settings) -> Dictionary:
    width = vectors.shape[1]
    max_active = min(max(width // 4, 1), settings.max_active)
    return Dictionary.drawn(
        vectors, settings.expansion * width, max_active, settings.seed
    )


def _encode_partition(
    model: pa.Scalar, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionary = _dictionary_from_model(model)
    for shard in shards:
        for start in range(0, len(shard), _ENCODE_BLOCK_ROWS):
            yield _encode_block(shard.slice(start, _ENCODE_BLOCK_ROWS), dictionary)


def _encode_block(rows: pa.RecordBatch, dictionary: Dictionary) -> pa.RecordBatch:
    vectors = to_matrix(rows["embedding"], len(rows["embedding"][0]))
    activations, error, center_error = dictionary.encode(vectors)
    row_indices, feature_indices = np.nonzero(activations > 0)
    counts = np.bincount(row_indices, minlength=len(rows))
    return pa.record_batch(
        {
            **{column: rows[column] for column in ("layer_id", "vec_id", "revision")},
            "features": from_ragged(feature_indices.astype(np.int32), counts),
            "strengths": from_ragged(activations[row_indices, feature_indices], counts),
            "error": error,
            "center_error": center_error,
        }
    )


def _training_vectors(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero vectors that aren't held out, along with their validation mask."""
    vectors = to_matrix(shard["embedding"], len(shard["embedding"][0]))
    usable_mask = vectors.any(axis=1) & ~np.array(shard["held_out"])
    return vectors[usable_mask], np.array(shard["validates"])[usable_mask]


def _get_partition_key(rows: pa.Table | pa.RecordBatch) -> dict[str, int]:
    return {column: rows[column][0].as_py() for column in PARTITION_KEY}
