"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from halfwave import files

SCHEMAS = {
    "embeddings": "vec_id bigint, embedding array<float>",
    "layers": "layer_id bigint, layer_name string, width int, noise_std double",
    "layer_vectors": (
        "vec_id bigint, revision int, layer_id bigint, embedding array<float>,"
        " produced_at timestamp, received_at timestamp"
    ),
    "vector_gradients": "grad_id bigint, vec_id bigint, revision int, gradient array<float>",
    "draw_requests": (
        "request_id bigint, n_rows bigint, dim int, draw_key bigint, requested_at timestamp"
    ),
    "packed_matrices": "matrix_id bigint, n_rows int, dim int, payload binary",
    "sparse_cells": "sparse_id bigint, row_no bigint, pos int, cell_value float",
    "labeled_vectors": (
        "example_id bigint, embedding array<float>, label int, response double, held_out boolean"
    ),
}


class SchemaMismatchError(ValueError):
    """An input's columns or types do not match the declared schema."""


def table_path(base_dir: str, table: str) -> str:
    """Return a table's path under ``base_dir``; it may be a single file or a directory."""
    return f"{base_dir}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a table from ``base_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = 1 << 38
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``.

    A backlog is processed in micro-batches of about ``max_batch_bytes`` to limit rework on restart.
    A null id fails the stream, because a file from another table would be read as all nulls.
    """
    if files.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    df = reader.parquet(path)
    id_column = df.columns[0]
    missing_id_error = raise_error(
        f"{id_column} is missing; is this a file of {table}?"
    )
    return df.filter(when(col(id_column).isNull(), missing_id_error).otherwise(True))


def require_schema(df: DataFrame, table: str) -> None:
    """Raise if column names or types differ from the schema of ``table``, ignoring column order."""
    expected = {field.simpleString() for field in StructType.fromDDL(SCHEMAS[table])}
    actual = {field.simpleString() for field in df.schema}
    if actual != expected:
        raise SchemaMismatchError(
            f"input is not a {table} table: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
