"""Load raw vectors into a table with ReLU applied, and quarantine invalid records for repair.

A load writes ``output/vectors`` and ``output/quarantine``. Loads are idempotent per output
directory: a rerun writes only what is missing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from halfwave.functions.elements import all_finite
from halfwave.functions.rectifier import relu
from halfwave.operators.layers import with_layer_scalars
from halfwave.operators.packed import ROW_SCHEMA, invalid_matrices, unpack_rows
from halfwave.operators.revisions import deduplicate_revisions
from halfwave.sinks.publish import publish_once, publish_routed
from halfwave.sources.json_lines import read_vector_lines
from halfwave.sources.tables import require_schema


class LoadTables(NamedTuple):
    """Output tables of a load job."""

    vectors: DataFrame
    quarantine: DataFrame


def validate_vectors(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Add ``status``: 'unknown_layer', 'no_vector', 'wrong_width' or 'not_finite', else 'ok'."""
    status = (
        when(col("width").isNull(), "unknown_layer")
        .when(col("embedding").isNull(), "no_vector")
        .when(array_size("embedding") != col("width"), "wrong_width")
        .when(~all_finite("embedding"), "not_finite")
        .otherwise("ok")
    )
    return (
        with_layer_scalars(vectors, layers, "width")
        .withColumn("status", status)
        .drop("width")
    )


def load_validated(vectors: DataFrame, layers: DataFrame, output: str) -> LoadTables:
    """Deduplicate revisions and load the finite vectors that match their layer's width.

    Raises ``SchemaMismatchError`` before anything is written if an input's columns or types
    differ from the declared schema.
    """
    require_schema(vectors, "layer_vectors")
    require_schema(layers, "layers")
    return _write_load_tables(
        validate_vectors(deduplicate_revisions(vectors), layers), output
    )


def load_json(spark: SparkSession, source: str, output: str) -> LoadTables:
    """Load the parseable records from a directory of JSON Lines files."""
    return _write_load_tables(read_vector_lines(spark, source), output)


def load_packed(matrices: DataFrame, output: str) -> LoadTables:
    """Unpack and load the rows of packed matrices whose buffer size matches their shape."""
    require_schema(matrices, "packed_matrices")
    spark = matrices.sparkSession
    invalid_df = invalid_matrices(matrices)
    rectified_df = unpack_rows(matrices).withColumn("embedding", relu("embedding"))
    return LoadTables(
        publish_once(spark, f"{output}/vectors", ROW_SCHEMA, lambda: rectified_df),
        publish_once(
            spark, f"{output}/quarantine", invalid_df.schema.toDDL(), lambda: invalid_df
        ),
    )


def _write_load_tables(validated_df: DataFrame, output: str) -> LoadTables:
    is_valid = col("status") == "ok"
    embedding = when(is_valid, relu("embedding")).otherwise(col("embedding"))
    target_table = when(is_valid, "vectors").otherwise("quarantine")
    output_df = validated_df.withColumn("embedding", embedding)
    return LoadTables(
        *publish_routed(output_df, target_table, LoadTables._fields, output)
    )
