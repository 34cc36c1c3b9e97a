"""Tests that every query expressible in SQL matches DuckDB in both rows and schema."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from halfwave.plans import activations, draws, features, loads, rectify, streams
from tests.support import assert_rows_equal

EXACT_QUERIES = {
    draws.portable_rectified_vectors: draws.PORTABLE_RECTIFIED_VECTORS_SQL,
    draws.keyed_gaussian_vectors: draws.KEYED_GAUSSIAN_VECTORS_SQL,
    rectify.relu: rectify.RELU_SQL,
    rectify.relu_sign_split: rectify.RELU_SIGN_SPLIT_SQL,
    rectify.relu_sparse_cells: rectify.RELU_SPARSE_CELLS_SQL,
    rectify.relu_sparse_encoding: rectify.RELU_SPARSE_ENCODING_SQL,
    rectify.relu_backward: rectify.RELU_BACKWARD_SQL,
    loads.relu_checked_load: loads.RELU_CHECKED_LOAD_SQL,
    loads.relu_upsert_latest: loads.RELU_UPSERT_LATEST_SQL,
    activations.activation_histogram: activations.ACTIVATION_HISTOGRAM_SQL,
    activations.top_activations: activations.TOP_ACTIVATIONS_SQL,
    activations.unit_coactivation: activations.UNIT_COACTIVATION_SQL,
    streams.stream_relu: streams.STREAM_RELU_SQL,
    streams.stream_sparsity_hourly: streams.STREAM_SPARSITY_HOURLY_SQL,
    streams.stream_silent_units: streams.STREAM_SILENT_UNITS_SQL,
}
# These queries need a tolerance because Spark and DuckDB sum doubles in different orders.
FLOAT_AGGREGATE_QUERIES = {
    loads.relu_quantized_store: loads.RELU_QUANTIZED_STORE_SQL,
    loads.relu_unit_pruning: loads.RELU_UNIT_PRUNING_SQL,
    loads.relu_standardized_units: loads.RELU_STANDARDIZED_UNITS_SQL,
    features.gaussian_projection: features.GAUSSIAN_PROJECTION_SQL,
    features.random_relu_features: features.RANDOM_RELU_FEATURES_SQL,
    activations.layer_sparsity: activations.LAYER_SPARSITY_SQL,
    activations.unit_activation_profile: activations.UNIT_ACTIVATION_PROFILE_SQL,
}


def run_sql(sql, sf_dir):
    with duckdb.connect() as connection:
        for path in Path(sf_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize("query", [*EXACT_QUERIES, *FLOAT_AGGREGATE_QUERIES])
def test_query_matches_reference_sql(spark, sf_dir, query):
    result = query(spark, sf_dir)
    expected = run_sql((EXACT_QUERIES | FLOAT_AGGREGATE_QUERIES)[query], sf_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(
        result, expected, tolerance=1e-9 if query in FLOAT_AGGREGATE_QUERIES else 0
    )
