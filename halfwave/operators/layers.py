"""Join layer attributes onto vectors, handling data skew on ``layer_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from halfwave.operators.revisions import REVISION_KEY
from halfwave.session import salt_count
from halfwave.sinks.publish import materialize

# With an id and a few numeric columns per layer, this keeps the broadcast below 20 MB.
MAX_BROADCAST_LAYERS = 200_000
# Any layer outside the top 10,000 by row count holds at most 0.01% of the vectors.
_N_BUSY_LAYERS = 10_000
# Keeps the array broadcast below 40 MB, even if each layer has only a few values.
_MAX_BROADCAST_VALUES = 1 << 20


def with_layer_scalars(
    vectors: DataFrame, layers: DataFrame, *columns: str
) -> DataFrame:
    """Left join numeric columns of ``layers`` onto vectors; null or unknown layers yield nulls.

    A lookup table of at most ``MAX_BROADCAST_LAYERS`` rows is broadcast to avoid shuffling the
    vectors. For a larger table, only the hot layers are broadcast. The remaining vectors are
    shuffled, and their partitions are balanced because they contain no hot keys.
    """
    lookup = layers.select("layer_id", *columns)
    if lookup.offset(MAX_BROADCAST_LAYERS).isEmpty():
        joined = vectors.join(broadcast(lookup), "layer_id", "left")
    else:
        joined = _skew_join_layers(vectors, lookup)
    return joined.select(*vectors.columns, *columns)


def with_layer_arrays(
    vectors: DataFrame, layers: DataFrame, *columns: str
) -> DataFrame:
    """Left join array columns of ``layers`` onto vectors; null or unknown layers yield nulls.

    The lookup table is broadcast if its total element count is within the broadcast limit.
    Otherwise, only the hottest layers that fit the limit are broadcast, and the remaining
    vectors use a salted sort-merge join.
    """
    lookup = layers.select("layer_id", *columns)
    n_values = sum((array_size(column) + 2 for column in columns), lit(0))
    if (lookup.agg(F.sum(n_values)).first()[0] or 0) <= _MAX_BROADCAST_VALUES:
        return vectors.join(broadcast(lookup), "layer_id", "left")

    sort_keys = desc("count"), "layer_id"
    hot_keys = (
        vectors.groupBy("layer_id")
        .count()
        .join(lookup.select("layer_id", n_values.alias("n_values")), "layer_id")
        .orderBy(*sort_keys)
        .limit(_N_BUSY_LAYERS)
        .select(
            "layer_id",
            F.sum("n_values").over(Window.orderBy(*sort_keys)).alias("_total"),
        )
        .filter(col("_total") <= _MAX_BROADCAST_VALUES)
    )
    hot_layers = materialize(
        lookup.join(broadcast(hot_keys), "layer_id"), "busy-layers"
    )
    joined = vectors.join(broadcast(hot_layers), "layer_id", "left")
    salt = pmod(xxhash64(*REVISION_KEY), lit(salt_count(vectors.sparkSession)))
    cold = joined.filter("_total IS NULL").select(*vectors.columns, salt.alias("_salt"))
    replicated = (
        cold.select("layer_id", "_salt")
        .distinct()
        .join(lookup.hint("merge"), "layer_id")
    )
    salted = cold.join(replicated.hint("merge"), ["layer_id", "_salt"], "left").drop(
        "_salt"
    )
    return joined.filter("_total IS NOT NULL").drop("_total").unionByName(salted)


def filter_by_layer_width(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Add the layer's ``width`` column and keep only vectors whose length matches it."""
    with_width = with_layer_scalars(vectors, layers, "width")
    return with_width.filter(array_size("embedding") == col("width"))


def _skew_join_layers(vectors: DataFrame, lookup: DataFrame) -> DataFrame:
    hot_layers = (
        vectors.groupBy("layer_id")
        .agg(count("*").alias("_n_rows"))
        .join(lookup.hint("merge"), "layer_id", "left")
        .orderBy(desc("_n_rows"), "layer_id")
        .limit(_N_BUSY_LAYERS)
    )
    joined = vectors.join(broadcast(hot_layers), "layer_id", "left")
    is_hot_or_null = col("_n_rows").isNotNull() | col("layer_id").isNull()
    cold = joined.filter(~is_hot_or_null).select(vectors.columns)
    return (
        joined.filter(is_hot_or_null)
        .drop("_n_rows")
        .unionByName(cold.join(lookup.hint("merge"), "layer_id", "left"))
    )
