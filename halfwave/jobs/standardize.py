"""Standardize each unit to zero mean and unit variance before ReLU, as in batch normalization.

This prevents a unit with shifted inputs from being always active or always inactive (Ioffe and
Szegedy, 2015). No scale or shift parameters are learned.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from halfwave.functions.elements import all_finite
from halfwave.functions.rectifier import rectify
from halfwave.operators.layers import filter_by_layer_width, with_layer_arrays
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions
from halfwave.sinks.publish import materialize, publish_once

_STATISTICS_SCHEMA = (
    "layer_id bigint, pos int, n_vectors bigint, mean double, variance double"
)
_VECTORS_SCHEMA = "vec_id bigint, revision int, layer_id bigint, embedding array<float>"


class StandardizedTables(NamedTuple):
    """Output tables written by ``store_standardized``."""

    vectors: DataFrame
    statistics: DataFrame


def store_standardized(
    vectors: DataFrame, layers: DataFrame, output: str
) -> StandardizedTables:
    """Write per-unit statistics and the standardized, rectified vectors.

    Incomplete vectors are dropped and revisions are deduplicated. A rerun reuses any completed
    tables in ``output``.
    """
    spark = vectors.sparkSession

    @cache
    def get_valid_vectors() -> DataFrame:
        complete_df = filter_by_layer_width(vectors, layers).filter(
            all_finite("embedding")
        )
        selected_df = complete_df.select(*REVISION_KEY, "layer_id", "embedding")
        return materialize(deduplicate_revisions(selected_df), "usable")

    statistics_df = publish_once(
        spark,
        f"{output}/statistics",
        _STATISTICS_SCHEMA,
        lambda: compute_unit_statistics(get_valid_vectors()),
    )
    standardized_df = publish_once(
        spark,
        f"{output}/vectors",
        _VECTORS_SCHEMA,
        lambda: standardize(get_valid_vectors(), statistics_df),
    )
    return StandardizedTables(standardized_df, statistics_df)


def compute_unit_statistics(vectors: DataFrame) -> DataFrame:
    """Compute each unit's mean and population variance using map-side partial aggregation.

    The input vectors must be finite.
    """
    x = col("col").cast("double")
    # Special-case constant units so rounding error cannot shift their mean or add variance.
    is_constant = F.min(x) == F.max(x)
    return (
        vectors.select("layer_id", posexplode("embedding"))
        .groupBy("layer_id", "pos")
        .agg(
            count("*").alias("n_vectors"),
            when(is_constant, F.min(x)).otherwise(avg(x)).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop(x)).alias("variance"),
        )
    )


def standardize(
    vectors: DataFrame, statistics: DataFrame, epsilon: float = 1e-5
) -> DataFrame:
    """Standardize vectors with ``statistics`` and apply ReLU. Units with no statistics become null."""
    stddev = sqrt(col("variance") + epsilon).alias("spread")
    unit_stats = sort_array(collect_list(struct("pos", "mean", stddev)))
    layer_stats_df = statistics.groupBy("layer_id").agg(
        unit_stats["mean"].alias("means"), unit_stats["spread"].alias("spreads")
    )

    def standardize_element(x: Column, pos: Column) -> Column:
        return rectify(((x - get("means", pos)) / get("spreads", pos)).cast("float"))

    return with_layer_arrays(vectors, layer_stats_df, "means", "spreads").select(
        *REVISION_KEY,
        "layer_id",
        transform("embedding", standardize_element).alias("embedding"),
    )
