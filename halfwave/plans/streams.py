"""Queries that run a streaming job over all available rows of a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from halfwave.plans.sql_fragments import (
    VALID_FINITE_ELEMENTS_SQL,
    RECTIFIED_EMBEDDING_SQL,
)
from halfwave.session import new_run_folder
from halfwave.sources.tables import read_stream, read_table, table_path
from halfwave.streaming.rectify import read_rectified, start_rectifying
from halfwave.streaming.requests import read_receipts, start_serving
from halfwave.streaming.silent_units import read_unit_states, start_unit_tracking
from halfwave.streaming.sparsity import read_hourly_sparsity, start_hourly_sparsity


def stream_relu(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``layer_vectors`` through ReLU, appending every row to the output exactly once."""
    output_dir = new_run_folder(spark, "stream-rectify")
    start_rectifying(
        _read_table_stream(spark, sf_dir, "layer_vectors"), output_dir
    ).awaitTermination()
    return read_rectified(spark, output_dir)


STREAM_RELU_SQL = f"""
SELECT vec_id, revision, layer_id, produced_at, {RECTIFIED_EMBEDDING_SQL} AS embedding
FROM layer_vectors
"""


def stream_draw_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``draw_requests``, write each requested matrix once, and return the receipts."""
    output_dir = new_run_folder(spark, "stream-requests")
    start_serving(
        _read_table_stream(spark, sf_dir, "draw_requests"), output_dir
    ).awaitTermination()
    return read_receipts(spark, output_dir)


def stream_sparsity_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``layer_vectors`` to monitor sparsity and exploding values per layer and UTC hour."""
    output_dir = new_run_folder(spark, "stream-sparsity")
    start_hourly_sparsity(
        _read_table_stream(spark, sf_dir, "layer_vectors"), output_dir
    ).awaitTermination()
    return read_hourly_sparsity(spark, output_dir)


STREAM_SPARSITY_HOURLY_SQL = """
WITH vectors AS (
    SELECT layer_id, to_timestamp(floor(epoch_us(produced_at) / 3600000000) * 3600) AS hour_start,
           coalesce(len(embedding), 0) AS n_elements,
           coalesce(list_filter(embedding, lambda x: isfinite(x)), []) AS finite
    FROM layer_vectors
    WHERE layer_id IS NOT NULL AND produced_at IS NOT NULL
)
SELECT layer_id, hour_start, count(*) AS n_vectors, sum(len(finite))::BIGINT AS n_values,
       sum(len(list_filter(finite, lambda x: x <= 0)))::BIGINT AS n_zero,
       sum(n_elements - len(finite))::BIGINT AS n_skipped,
       if(max(list_max(finite)) <= 0, 0, max(list_max(finite))::DOUBLE) AS max_value
FROM vectors
GROUP BY layer_id, hour_start
"""


def stream_silent_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``layer_vectors`` and flag units that are inactive for a day or were never active."""
    output_dir = new_run_folder(spark, "stream-units")
    vectors = _read_table_stream(spark, sf_dir, "layer_vectors")
    layers = read_table(spark, sf_dir, "layers")
    start_unit_tracking(vectors, layers, output_dir).awaitTermination()
    return read_unit_states(spark, output_dir)


STREAM_SILENT_UNITS_SQL = f"""
SELECT layer_id, pos, max(produced_at) AS last_seen_at,
       max(produced_at) FILTER (x > 0) AS last_fired_at,
       coalesce(epoch_us(last_seen_at) - epoch_us(last_fired_at) >= 86400000000, true) AS silent
FROM ({VALID_FINITE_ELEMENTS_SQL})
GROUP BY layer_id, pos
"""


def _read_table_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(sf_dir, table), table)
