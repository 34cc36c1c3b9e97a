"""Quantize rectified vectors to 8 bits per value and write them.

Each layer's range is calibrated to the 99.9th percentile of its positive values. A byte q
represents ``q * range_max / 255``, and values above the range are clipped.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    lit,
    log2,
)

from halfwave.functions.batches import from_ragged, to_ragged
from halfwave.jobs.load import validate_vectors
from halfwave.operators.layers import with_layer_scalars
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions
from halfwave.sinks.publish import materialize, publish_once

_RANGES_SCHEMA = "layer_id bigint, range_max double"
_PACKED_SCHEMA = "payload binary, n_clipped int, squared_error double"
_ENCODED_SCHEMA = f"vec_id bigint, revision int, {_RANGES_SCHEMA}, {_PACKED_SCHEMA}"
_CLIP_QUANTILE_PER_MILLE = 999
_MAX_QUANTIZED_VALUE = 255
# Keeps each bin under 200,000 distinct floats, regardless of layer size.
_BINS_PER_DOUBLING = 64


class QuantizedTables(NamedTuple):
    """Output tables of ``store_quantized``."""

    vectors: DataFrame
    ranges: DataFrame
    quarantine: DataFrame


def store_quantized(
    vectors: DataFrame, layers: DataFrame, output: str
) -> QuantizedTables:
    """Deduplicate, calibrate and encode valid revisions; quarantine the rest with a ``status``.

    A rerun skips tables already published in ``output``, and reads no input if all are published.
    """
    spark = vectors.sparkSession
    is_valid = col("status") == "ok"

    @cache
    def get_validated() -> DataFrame:
        return materialize(
            validate_vectors(deduplicate_revisions(vectors), layers), "checked"
        )

    def publish_table(
        name: str, schema: str, build: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return publish_once(
            spark, f"{output}/{name}", schema, lambda: build(get_validated())
        )

    ranges = publish_table(
        "ranges", _RANGES_SCHEMA, lambda df: calibrate(df.filter(is_valid))
    )
    encoded_df = publish_table(
        "vectors", _ENCODED_SCHEMA, lambda df: encode(df.filter(is_valid), ranges)
    )
    quarantine_schema = f"{vectors.drop('status').schema.toDDL()}, status string"
    quarantine = publish_table(
        "quarantine", quarantine_schema, lambda df: df.filter(~is_valid)
    )
    return QuantizedTables(encoded_df, ranges, quarantine)


def calibrate(vectors: DataFrame) -> DataFrame:
    """Compute each layer's exact ``range_max`` from finite vectors, or 0 if no value is positive.

    A histogram locates the bin containing the percentile, so only its distinct values are sorted.
    """
    value = col("value")
    target_rank = col("wanted")
    n = col("n")
    positive_value = explode_outer(F.filter("embedding", lambda x: x > 0))
    binned_df = vectors.select("layer_id", positive_value.alias("value")).withColumn(
        "bin", floor(log2(value) * _BINS_PER_DOUBLING)
    )
    layer_window = Window.partitionBy("layer_id")

    # Scale counts by 1000 to stay in integer arithmetic.
    preceding_count = F.sum(n).over(layer_window.orderBy("bin")) - n
    quantile_bins_df = materialize(
        binned_df.groupBy("layer_id", "bin")
        .agg(count(value).alias("n"))
        .withColumn(
            "wanted",
            _CLIP_QUANTILE_PER_MILLE * F.sum(n).over(layer_window)
            - 1000 * preceding_count,
        )
        .filter(1000 * n >= target_rank)
        .groupBy("layer_id")
        .agg(F.min("bin").alias("last_bin"), F.max(target_rank).alias("wanted")),
        "last-bins",
    )
    return (
        with_layer_scalars(binned_df, quantile_bins_df, "last_bin", "wanted")
        .filter(col("bin").eqNullSafe(col("last_bin")))
        .groupBy("layer_id", target_rank, value)
        .agg(count(value).alias("n"))
        .withColumn(
            "suffices", 1000 * F.sum(n).over(layer_window.orderBy(value)) >= target_rank
        )
        .filter("suffices")
        .groupBy("layer_id")
        .agg(coalesce(F.min(value).cast("double"), lit(0.0)).alias("range_max"))
    )


def encode(vectors: DataFrame, ranges: DataFrame) -> DataFrame:
    """Quantize finite vectors of the layers in ``ranges``, with clip counts and squared errors."""

    @arrow_udf(_PACKED_SCHEMA)
    def quantize_batch(embeddings: pa.Array, range_max: pa.Array) -> pa.Array:
        values, lengths = to_ragged(embeddings)
        rectified = np.maximum(values, 0, dtype=np.float64)
        clip_max = np.repeat(range_max, lengths)
        with np.errstate(divide="ignore", invalid="ignore"):
            rounded = np.minimum(
                np.floor(_MAX_QUANTIZED_VALUE * rectified / clip_max + 0.5),
                _MAX_QUANTIZED_VALUE,
            )
        codes = np.where(rectified > 0, rounded, 0).astype(np.uint8)
        offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        buffers = [None, *map(pa.py_buffer, (offsets, codes))]
        row_ids = np.arange(len(lengths))
        n_clipped, squared_error = (
            np.bincount(row_ids.repeat(lengths), weights, len(lengths)).astype(
                np.float64
            )
            for weights in (
                rectified > clip_max,
                np.square(rectified - _dequantize_codes(codes, clip_max)),
            )
        )
        payloads = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        columns = [payloads, n_clipped.astype(np.int32), squared_error]
        return pa.StructArray.from_arrays(
            columns, ["payload", "n_clipped", "squared_error"]
        )

    return (
        with_layer_scalars(vectors, ranges, "range_max")
        .filter(col("range_max").isNotNull())
        .withColumn("packed", quantize_batch("embedding", "range_max"))
        .select(*REVISION_KEY, "layer_id", "range_max", "packed.*")
    )


def decode(payload: Column, range_max: Column) -> Column:
    """Dequantize a payload to a vector of doubles, or null if the payload or range is null."""

    @arrow_udf("array<double>")
    def dequantize_batch(payloads: pa.Array, clip_max: pa.Array) -> pa.Array:
        lengths = pc.binary_length(payloads).fill_null(0).to_numpy()
        codes = np.frombuffer(b"".join(payloads.drop_null().to_pylist()), np.uint8)
        values = _dequantize_codes(
            codes, clip_max.fill_null(0).to_numpy().repeat(lengths)
        )
        return from_ragged(
            values, lengths, pc.or_(payloads.is_null(), clip_max.is_null())
        )

    return dequantize_batch(payload, range_max.cast("double"))


def _dequantize_codes(codes: np.ndarray, range_max: np.ndarray) -> np.ndarray:
    return codes * range_max / _MAX_QUANTIZED_VALUE
