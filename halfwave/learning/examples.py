"""Select valid training examples and compute their summary statistics."""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, collect_list, lit, log2, rint, struct

from halfwave.functions.elements import is_complete

# Floats span fewer than 300 powers of two, which bounds the size of each class's histogram.
_BINS_PER_DOUBLING = 2
_SCORES_PER_BLOCK = 1 << 20


class ClassSummary(NamedTuple):
    """Training set statistics needed to initialize a classifier."""

    labels: np.ndarray
    n_rows: int
    typical_length: float


def training_rows(examples: DataFrame, dim: int) -> DataFrame:
    """Return the examples that aren't ``held_out`` and have exactly ``dim`` finite inputs."""
    return examples.filter(~col("held_out") & is_complete("embedding", dim))


def labeled_training_rows(examples: DataFrame, dim: int) -> DataFrame:
    """Return the training rows with a non-null ``label``."""
    return training_rows(examples, dim).filter(col("label").isNotNull())


def summarize_classes(df: DataFrame) -> ClassSummary:
    """Compute the labels in ascending order, the row count and the typical vector norm.

    The typical norm is the median of the non-zero norms, estimated from a log-scale histogram. It
    is robust even when a large minority of the vectors are extreme outliers.
    """
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    length_bin = rint(log2(squared_norm) / 2 * _BINS_PER_DOUBLING).alias("length_bin")
    class_histograms = (
        df.groupBy("label", length_bin)
        .count()
        .groupBy("label")
        .agg(collect_list(struct("length_bin", "count")).alias("histogram"))
        .orderBy("label")
        .collect()
    )
    bin_counts = sum(
        (Counter(dict(row.histogram)) for row in class_histograms), Counter()
    )
    n_rows = bin_counts.total()
    del bin_counts[
        None
    ]  # Zero vectors fall in the null bin because log(0) is undefined.
    bins, weights = zip(*(bin_counts.items() or [(0, 1)]))
    median_bin = np.quantile(bins, 0.5, weights=weights, method="inverted_cdf")
    labels = np.array([row.label for row in class_histograms], np.int32)
    return ClassSummary(labels, n_rows, 2 ** float(median_bin / _BINS_PER_DOUBLING))


def row_weights(inputs: np.ndarray, max_norm: float) -> np.ndarray:
    """Return a column of sample weights capping each row's influence at that of a ``max_norm`` row.

    Rows with much smaller norms get weights near 1. The inputs are not modified.
    """
    return 1 / np.hypot(1, np.linalg.norm(inputs, axis=1, keepdims=True) / max_norm)


def split_for_scoring(inputs: np.ndarray, n_labels: int) -> list[np.ndarray]:
    """Split rows into blocks whose scores for all labels fit in a few megabytes."""
    return np.array_split(inputs, 1 + len(inputs) * n_labels // _SCORES_PER_BLOCK)
