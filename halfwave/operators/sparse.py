"""Sparse representations that omit the zeros produced by ReLU."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    transform,
    try_element_at,
    when,
)

from halfwave.functions.elements import float_literal
from halfwave.functions.rectifier import is_zeroed


def rectify_cells(entries: DataFrame) -> DataFrame:
    """Apply ReLU to coordinate (COO) matrices, returning ``(sparse_id, row_no, pos, value)``.

    Entries with the same coordinates are summed before ReLU so that positive and negative values
    can cancel. Cells at or below zero are dropped; NaN and +infinity are preserved.
    Entries with a null value or an invalid coordinate are ignored.
    """
    is_valid = (col("row_no") >= 0) & (col("pos") >= 0) & col("cell_value").isNotNull()
    return (
        entries.filter(is_valid)
        .groupBy("sparse_id", "row_no", "pos")
        .agg(F.sum("cell_value").alias("value"))
        .filter(~is_zeroed(col("value")))
    )


def encode_sparse(vectors: DataFrame) -> DataFrame:
    """Apply ReLU to ``embedding`` and replace it with ``dim``, ``positions`` and ``kept_values``.

    Every element that ReLU doesn't zero is stored, including NaNs and nulls, so that
    ``decode_sparse`` reconstructs the rectified vector exactly.
    """
    indices = transform(
        "embedding", lambda x, pos: when(is_zeroed(x), -1).otherwise(pos)
    )
    return vectors.withColumns(
        {
            "dim": array_size("embedding"),
            "positions": array_remove(indices, -1),
            "kept_values": F.filter("embedding", lambda x: x.isNull() | ~is_zeroed(x)),
        }
    ).drop("embedding")


def decode_sparse(encoded: DataFrame) -> DataFrame:
    """Replace ``dim``, ``positions`` and ``kept_values`` with the dense ``embedding``."""

    def zeros_between(prev_pos: Column, next_pos: Column) -> Column:
        return array_repeat(
            float_literal(0), next_pos - coalesce(prev_pos, lit(-1)) - 1
        )

    def decode_segment(pos: Column, index: Column) -> Column:
        zeros = zeros_between(get("positions", index - 1), pos)
        return concat(zeros, array(get("kept_values", index)))

    prefix = flatten(transform("positions", decode_segment))
    trailing_zeros = zeros_between(try_element_at("positions", lit(-1)), col("dim"))
    dense = encoded.withColumn("embedding", concat(prefix, trailing_zeros))
    return dense.drop("dim", "positions", "kept_values")
