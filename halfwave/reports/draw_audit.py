"""Check that large random samples are consistent with i.i.d. standard normal values."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    least,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
)

from halfwave.functions.normal import row_key, standard_normals
from halfwave.session import task_count

_VALUES_PER_BLOCK = 1 << 15

# Sufficient statistics for the correlation of pairs (a, b), computed for each pairing.
_SUM_NAMES = ("n", "a", "b", "aa", "bb", "ab")
_PAIRINGS = ("self", "pos", "row")
_TOTAL_COLUMNS = (
    "n_zero",
    *(f"{pairing}_{name}" for pairing in _PAIRINGS for name in _SUM_NAMES),
)


def audit_draws(
    spark: SparkSession, n_rows: int, dim: int, seeds: Sequence[int]
) -> DataFrame:
    """Summarize the matrices that ``gaussian_vectors`` generates, returning one row per seed.

    Each row has the mean and variance before and after ReLU, the fraction of zeros, and the
    lag-1 autocorrelation across positions (``pos_corr``) and across rows (``row_corr``).
    The result is empty if ``n_rows < 2``, since the row correlation is undefined.

    Each block also generates the first row of the next block, so adjacent rows are paired
    without a window or a join, and only partial sums are shuffled.
    """
    if dim < 1:
        raise ValueError(f"dim must be at least 1, got {dim}")
    block_rows = max(1, _VALUES_PER_BLOCK // dim)
    n_blocks = -(-n_rows // block_rows) if n_rows >= 2 else 0
    n_tasks = task_count(spark, len(seeds) * n_rows * dim)

    seed = get(
        lit(list(seeds)).cast("array<long>"), (col("id") % len(seeds)).cast("int")
    )
    first_row = expr(f"id div {len(seeds)}") * block_rows
    rows = sequence(first_row, least(first_row + block_rows, lit(n_rows - 1)))
    totals = (
        spark.range(0, n_blocks * len(seeds), numPartitions=n_tasks)
        .withColumn("seed", seed)
        .select(
            "seed", transform(rows, lambda row: row_key(col("seed"), row)).alias("keys")
        )
        .mapInArrow(
            partial(_sum_blocks, dim=dim, block_rows=block_rows),
            ", ".join(["seed long", *(f"{name} double" for name in _TOTAL_COLUMNS)]),
        )
        .groupBy("seed")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    return totals.select(
        "seed",
        col("self_n").cast("long").alias("n_values"),
        _mean("self", "a").alias("raw_mean"),
        _covariance("self", "a", "a").alias("raw_variance"),
        (col("n_zero") / col("self_n")).alias("zero_share"),
        _mean("self", "b").alias("rectified_mean"),
        _covariance("self", "b", "b").alias("rectified_variance"),
        _correlation("pos").alias("pos_corr"),
        _correlation("row").alias("row_corr"),
    )


def _sum_blocks(
    batches: Iterator[pa.RecordBatch], dim: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [
            _block_totals(keys.values.to_numpy(), dim, block_rows)
            for keys in batch["keys"]
        ]
        yield pa.record_batch(
            [batch["seed"], *np.array(totals).T], ["seed", *_TOTAL_COLUMNS]
        )


def _block_totals(keys: np.ndarray, dim: int, block_rows: int) -> list[float]:
    """Compute ``_TOTAL_COLUMNS`` for one block. 'self' pairs each value with its ReLU output."""
    samples = (
        standard_normals(keys, np.full(len(keys), dim))
        .reshape(-1, dim)
        .astype(np.float64)
    )
    block = samples[:block_rows]
    totals = [np.count_nonzero(block <= 0)]
    for a, b in (
        (block, np.maximum(block, 0)),
        (block[:, :-1], block[:, 1:]),
        (samples[:-1], samples[1:]),
    ):
        a, b = a.ravel(), b.ravel()
        totals += [a.size, a.sum(), b.sum(), a @ a, b @ b, a @ b]
    return totals


def _mean(pairing: str, term: str) -> Column:
    return try_divide(f"{pairing}_{term}", f"{pairing}_n")


def _covariance(pairing: str, left: str, right: str) -> Column:
    return _mean(pairing, left + right) - _mean(pairing, left) * _mean(pairing, right)


def _correlation(pairing: str) -> Column:
    stddev_product = sqrt(
        _covariance(pairing, "a", "a") * _covariance(pairing, "b", "b")
    )
    return try_divide(_covariance(pairing, "a", "b"), stddev_product)
