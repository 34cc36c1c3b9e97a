"""Assign ordered row numbers within groups, even under heavy skew.

A window function would process each group in a single task. Instead, rows are sorted across all
partitions, and only each group's per-partition row counts are accumulated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from halfwave.sinks.publish import materialize


def store_sorted(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and materialize rows, adding ``part`` (partition ID) and an increasing ``place`` in it.

    The input is materialized first so that it is computed only once, and so that the tiebreaker
    that spreads equal rows across partitions is stable under task retries.
    """
    unsorted_df = materialize(
        df.withColumn("place", monotonically_increasing_id()), "unsorted"
    )
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(
        unsorted_df.orderBy(*sort_cols, "place").withColumns(position_cols), "sorted"
    )


def add_group_row_number(
    sorted_df: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number per group, to the output of ``store_sorted``.

    ``group_cols`` must be a prefix of the sort columns. Null is treated as a regular key value.
    """
    segmented_df = sorted_df.withColumn("stretch", struct("part", *group_cols))
    row_count = count("*").alias("size")
    first_id = F.min("place").alias("first")
    group_window = Window.partitionBy(
        *(f"stretch.{key}" for key in group_cols)
    ).orderBy("stretch.part")
    offset = F.sum("size").over(group_window) - col("size") - col("first")
    offsets_df = (
        segmented_df.groupBy("stretch")
        .agg(row_count, first_id)
        .select("stretch", offset.alias(output_col))
    )
    numbered_df = segmented_df.join(offsets_df, "stretch").withColumn(
        output_col, col("place") + col(output_col)
    )
    return numbered_df.drop("stretch")
