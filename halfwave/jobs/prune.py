"""Prune low-importance units and write the rectified vectors.

A unit's importance is its ReLU activation times its gradient magnitude, summed over all gradients:
a first-order estimate of the change in loss from removing the unit (Molchanov et al., 2017).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    transform,
    zip_with,
)

from halfwave.functions.elements import all_finite
from halfwave.functions.rectifier import relu
from halfwave.operators.backward import join_with_inputs
from halfwave.operators.layers import filter_by_layer_width, with_layer_arrays
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions
from halfwave.sinks.publish import publish_once

_RANKING_SCHEMA = "layer_id bigint, pos int, n_gradients bigint, importance double, place int, kept boolean"
_POSITIONS_SCHEMA = "layer_id bigint, positions array<int>"
_PRUNED_SCHEMA = "vec_id bigint, revision int, layer_id bigint, embedding array<float>"


class PrunedTables(NamedTuple):
    """Output tables of ``prune_units``."""

    ranking: DataFrame
    positions: DataFrame
    vectors: DataFrame


def prune_units(
    vectors: DataFrame,
    gradients: DataFrame,
    layers: DataFrame,
    output: str,
    coverage: float = 0.99,
) -> PrunedTables:
    """Write the unit ranking, each layer's retained positions, and the pruned valid vectors.

    A rerun skips tables already published in ``output``.
    """
    spark = vectors.sparkSession
    valid_df = filter_by_layer_width(vectors, layers).filter(all_finite("embedding"))
    ranked_df = rank_units(valid_df, gradients, coverage)
    ranking = publish_once(
        spark, f"{output}/ranking", _RANKING_SCHEMA, lambda: ranked_df
    )
    sorted_positions = sort_array(collect_list("pos")).alias("positions")
    retained_df = ranking.filter("kept").groupBy("layer_id").agg(sorted_positions)
    positions = publish_once(
        spark, f"{output}/positions", _POSITIONS_SCHEMA, lambda: retained_df
    )
    pruned_df = publish_once(
        spark,
        f"{output}/vectors",
        _PRUNED_SCHEMA,
        lambda: prune(deduplicate_revisions(valid_df), positions),
    )
    return PrunedTables(ranking, positions, pruned_df)


def rank_units(
    vectors: DataFrame, gradients: DataFrame, coverage: float = 0.99
) -> DataFrame:
    """Rank the units of valid vectors by importance within each layer, and flag those to retain.

    Units are retained until their cumulative importance reaches the ``coverage`` fraction of the
    layer's total. Each gradient is counted once, provided it is finite and matches its vector's
    length. A layer with zero total importance retains all its units.
    """
    importance = col("importance")
    scores = zip_with(
        relu("embedding"), "gradient", lambda x, g: x.cast("double") * F.abs(g)
    )
    scores_df = (
        join_with_inputs(gradients.filter(all_finite("gradient")), vectors, "layer_id")
        .filter(array_size("embedding") == array_size("gradient"))
        .select("layer_id", lit(1).alias("n"), posexplode(scores))
    )
    all_units_df = (
        vectors.select("layer_id", array_size("embedding").alias("width"))
        .distinct()
        .select(
            "layer_id", lit(0).alias("n"), posexplode(array_repeat(lit(0.0), "width"))
        )
    )

    layer_window = Window.partitionBy("layer_id")
    rank_window = layer_window.orderBy(importance.desc(), "pos")
    preceding_sum = F.sum(importance).over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(importance).over(layer_window)
    is_retained = (total == 0) | (coalesce(preceding_sum, lit(0.0)) < coverage * total)
    return (
        scores_df.unionByName(all_units_df)
        .groupBy("layer_id", "pos")
        .agg(F.sum("n").alias("n_gradients"), F.sum("col").alias("importance"))
        .withColumns({"place": row_number().over(rank_window), "kept": is_retained})
    )


def prune(vectors: DataFrame, positions: DataFrame) -> DataFrame:
    """Select the retained ``positions`` and apply ReLU. Vectors must match their layer's width."""
    pruned_embedding = transform("positions", lambda pos: col("embedding")[pos])
    return with_layer_arrays(vectors, positions, "positions").select(
        *REVISION_KEY,
        "layer_id",
        relu(coalesce(pruned_embedding, "embedding")).alias("embedding"),
    )
