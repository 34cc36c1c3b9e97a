"""Detect outlier vectors using the covariance of each layer's rectified units.

A vector's score is its squared Mahalanobis distance from the layer mean. For normally distributed
data, scores have mean ``width`` and variance ``2 * width``; vectors scoring far above that mean are
flagged as ``unusual``. Ridge regularization of the covariance keeps scores finite when units are
dead or there are fewer vectors than units.

A layer's covariance matrix must fit in one task's memory, which suits widths up to a few thousand.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, floor, sqrt, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from halfwave.functions.batches import from_matrix, multiply_rows, to_matrix
from halfwave.learning.layer_shards import PARTITION_KEY, LayerShards, shard_by_layer
from halfwave.operators.revisions import REVISION_KEY
from halfwave.sinks.publish import publish_once, publish_routed

_MOMENTS_SCHEMA = (
    "layer_id long, lane long, n_vectors long, mean array<double>, matrix array<double>"
)
_PROFILES_SCHEMA = (
    "layer_id bigint, n_vectors bigint, mean array<double>, whitening array<double>"
)
_SCORE_COLUMNS = [*REVISION_KEY, "layer_id", "score", "unusual"]
_MERGE_FAN_IN = 32


class OutlierTables(NamedTuple):
    """Output tables written by ``detect_outliers``."""

    profiles: DataFrame
    ordinary: DataFrame
    unusual: DataFrame

    def scores(self) -> DataFrame:
        """Return the ``score`` and ``unusual`` flag for every vector."""
        return self.ordinary.select(_SCORE_COLUMNS).union(
            self.unusual.select(_SCORE_COLUMNS)
        )


class _Moments(NamedTuple):
    """Count, mean and scatter matrix, which can be merged without catastrophic cancellation."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Self:
        deviations = rows - rows.mean(axis=0)
        return cls(len(rows), rows.mean(axis=0), deviations.T @ deviations)

    @classmethod
    def from_rows(cls, table: pa.Table) -> Iterator[Self]:
        for n, mean, matrix in zip(table["n_vectors"], table["mean"], table["matrix"]):
            scatter = matrix.values.to_numpy().reshape(len(mean), len(mean))
            yield cls(n.as_py(), mean.values.to_numpy(), scatter)

    def merged(self, other: Self) -> Self:
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        scatter = (
            self.scatter + other.scatter + np.outer(delta, delta) * (self.n * weight)
        )
        return type(self)(self.n + other.n, self.mean + weight * delta, scatter)

    def to_row(self, lane: pa.Table | pa.RecordBatch) -> pa.Table:
        key = {column: [lane[column][0].as_py()] for column in PARTITION_KEY}
        mean, matrix = (
            from_matrix(array.ravel()[None]) for array in (self.mean, self.scatter)
        )
        return pa.table({**key, "n_vectors": [self.n], "mean": mean, "matrix": matrix})


def detect_outliers(
    vectors: DataFrame,
    layers: DataFrame,
    output: str,
    ridge: float = 0.01,
    n_deviations: float = 6.0,
    profiles: DataFrame | None = None,
) -> OutlierTables:
    """Profile each layer, score the complete, deduplicated revisions, and separate the outliers.

    Outliers are written unchanged to ``output/unusual`` with their ``score``. All other rows go to
    ``output/ordinary`` without their embedding. ``ridge`` is a fraction of the layer's mean
    variance. To score new vectors against an earlier run, pass that run's ``profiles``; layers with
    no profile then produce no rows. A rerun reuses any completed tables in ``output``.
    """
    if ridge <= 0:
        raise ValueError(
            "ridge must be positive, or a covariance might have no inverse"
        )
    passthrough_columns = [
        c for c in vectors.columns if c not in (*_SCORE_COLUMNS, "embedding")
    ]
    shards = shard_by_layer(vectors, layers, *passthrough_columns)
    if profiles is None:
        path = f"{output}/profiles"
        profiles = publish_once(
            vectors.sparkSession,
            path,
            _PROFILES_SCHEMA,
            lambda: _fit_profiles(shards, ridge),
        )

    models_df = profiles.select("layer_id", struct("mean", "whitening").alias("model"))
    schema = shards.rows.select(
        *REVISION_KEY, "layer_id", "embedding", *passthrough_columns
    ).schema
    schema = StructType([*schema, StructField("score", DoubleType())])
    width = array_size("embedding")
    is_outlier = col("unusual")
    scored_df = (
        shards.apply(
            models_df, partial(_score_partition, schema=to_arrow_schema(schema)), schema
        )
        .withColumn("unusual", col("score") > width + n_deviations * sqrt(2 * width))
        .withColumn("embedding", when(is_outlier, col("embedding")))
    )
    route = when(is_outlier, "unusual").otherwise("ordinary")
    return OutlierTables(
        profiles, *publish_routed(scored_df, route, OutlierTables._fields[1:], output)
    )


def _fit_profiles(shards: LayerShards, ridge: float) -> DataFrame:
    """Fit one profile per layer by tree-aggregating per-partition moments."""
    moments_df = shards.apply(
        shards.widths(), _compute_partition_moments, _MOMENTS_SCHEMA
    )
    n_partitions = shards.most_lanes
    while n_partitions > _MERGE_FAN_IN:
        rekeyed_df = moments_df.withColumn("lane", floor(col("lane") / _MERGE_FAN_IN))
        moments_df = rekeyed_df.groupBy(PARTITION_KEY).applyInArrow(
            _merge_moments_to_row, _MOMENTS_SCHEMA
        )
        n_partitions = math.ceil(n_partitions / _MERGE_FAN_IN)
    return moments_df.groupBy("layer_id").applyInArrow(
        lambda group: _build_profile(group, ridge), _PROFILES_SCHEMA
    )


def _compute_partition_moments(
    _: pa.Scalar, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard = next(shards)
    remaining_moments = (_Moments.of(_to_rectified_matrix(shard)) for shard in shards)
    total = reduce(
        _Moments.merged,
        remaining_moments,
        _Moments.of(_to_rectified_matrix(first_shard)),
    )
    yield from total.to_row(first_shard).to_batches()


def _merge_moments(lanes: pa.Table) -> _Moments:
    return reduce(_Moments.merged, _Moments.from_rows(lanes.sort_by("lane")))


def _merge_moments_to_row(lanes: pa.Table) -> pa.Table:
    return _merge_moments(lanes).to_row(lanes)


def _build_profile(lanes: pa.Table, ridge: float) -> pa.Table:
    """Build a layer profile such that the score is the squared norm of ``(x - mean) @ whitening``."""
    moments = _merge_moments(lanes)
    covariance = whitening = moments.scatter / moments.n
    if covariance.any():
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        whitening = eigenvectors / np.sqrt(
            eigenvalues + ridge * covariance.diagonal().mean()
        )
    row = moments._replace(scatter=whitening).to_row(lanes)
    return row.drop_columns("lane").rename_columns({"matrix": "whitening"})


def _score_partition(
    profile: pa.Scalar, shards: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    mean = profile["mean"].values.to_numpy()
    whitening = profile["whitening"].values.to_numpy().reshape(len(mean), len(mean))
    for shard in shards:
        scores = np.zeros(len(shard))
        if whitening.any():
            scores = np.square(
                multiply_rows(_to_rectified_matrix(shard) - mean, whitening)
            ).sum(axis=1)
        # Input timestamps use the session time zone, but must be returned in UTC.
        yield shard.append_column("score", scores).select(schema.names).cast(schema)


def _to_rectified_matrix(shard: pa.RecordBatch) -> np.ndarray:
    return np.maximum(to_matrix(shard["embedding"], len(shard["embedding"][0])), 0)
