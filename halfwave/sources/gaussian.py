"""Generate independent standard normal vectors, with optional ReLU, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from halfwave.functions.batches import from_ragged, row_slices
from halfwave.functions.normal import resolve_seed, row_key, standard_normals
from halfwave.functions.portable import portable_vector
from halfwave.functions.rectifier import relu
from halfwave.session import task_count


def gaussian_vectors(
    spark: SparkSession,
    n_rows: int = 2,
    dim: int = 3,
    seed: int | None = None,
    num_partitions: int | None = None,
    *,
    portable: bool = False,
) -> DataFrame:
    """Generate an ``n_rows`` by ``dim`` matrix as ``(vec_id, embedding)``, with ids starting at 0.

    A given seed produces the same rows regardless of partitioning. Without a seed, each call
    generates a different matrix, but the returned DataFrame is stable across actions and retries.

    With ``portable``, the values follow the formula in ``halfwave.functions.portable``, which
    other systems can reproduce. This mode needs no Python on the executors, but is much slower.
    """
    return _draw_matrix(
        spark, n_rows, dim, seed, num_partitions, portable, rectified=False
    )


def rectified_gaussian_vectors(
    spark: SparkSession,
    n_rows: int = 2,
    dim: int = 3,
    seed: int | None = None,
    num_partitions: int | None = None,
    *,
    portable: bool = False,
) -> DataFrame:
    """Generate the same matrix as ``gaussian_vectors`` and apply ReLU in a single pass."""
    return _draw_matrix(
        spark, n_rows, dim, seed, num_partitions, portable, rectified=True
    )


def with_drawn_embedding(
    df: DataFrame, key: Column, dim: Column, rectified: bool
) -> DataFrame:
    """Add an ``embedding`` column of ``dim`` standard normal floats, seeded by each row's ``key``.

    NumPy fills vectors several times faster than Spark's array lambdas, which are interpreted.
    Output batches are sized by element count, so wide vectors need no extra memory.
    """

    def generate_embeddings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["_key"].to_numpy()
            lengths = batch["_dim"].to_numpy()
            passthrough = batch.drop_columns(["_key", "_dim"])
            for chunk in row_slices(lengths):
                values = standard_normals(keys[chunk], lengths[chunk])
                vectors = from_ragged(
                    np.maximum(values, 0) if rectified else values, lengths[chunk]
                )
                yield passthrough[chunk].append_column("embedding", vectors)

    schema = StructType([*df.schema, StructField("embedding", ArrayType(FloatType()))])
    return df.withColumns({"_key": key, "_dim": dim}).mapInArrow(
        generate_embeddings, schema
    )


def _draw_matrix(
    spark: SparkSession,
    n_rows: int,
    dim: int,
    seed: int | None,
    num_partitions: int | None,
    portable: bool,
    rectified: bool,
) -> DataFrame:
    if n_rows < 0:
        raise ValueError(f"n_rows must not be negative, got {n_rows}")
    if dim < 1:
        raise ValueError(f"dim must be at least 1, got {dim}")
    if num_partitions is None:
        num_partitions = task_count(spark, n_rows * dim)
    if num_partitions < 1:
        raise ValueError(f"num_partitions must be at least 1, got {num_partitions}")

    seed = resolve_seed(seed)
    ids_df = spark.range(0, n_rows, numPartitions=num_partitions).toDF("vec_id")
    if portable:
        vector = portable_vector(seed, "vec_id", dim)
        return ids_df.withColumn("embedding", relu(vector) if rectified else vector)
    return with_drawn_embedding(ids_df, row_key(seed, "vec_id"), lit(dim), rectified)
