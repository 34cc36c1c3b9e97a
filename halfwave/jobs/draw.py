"""Sample normal matrices, apply ReLU and write the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfwave.operators.requests import (
    BLOCK_SCHEMA,
    MATRIX_ROW_SCHEMA,
    draw_requested_blocks,
    draw_requested_rows,
    rejected_requests,
)
from halfwave.sinks.publish import publish, publish_once
from halfwave.sources.gaussian import rectified_gaussian_vectors
from halfwave.sources.tables import SCHEMAS, require_schema

_QUARANTINE_SCHEMA = f"{SCHEMAS['draw_requests']}, reason string"


class RequestTables(NamedTuple):
    """Output tables of ``process_requests``."""

    matrices: DataFrame
    quarantine: DataFrame


def write_rectified_matrix(
    spark: SparkSession,
    path: str,
    n_rows: int = 2,
    dim: int = 3,
    seed: int | None = None,
) -> DataFrame:
    """Write a rectified normal matrix to a new ``(vec_id, embedding)`` table and return it."""
    return publish(rectified_gaussian_vectors(spark, n_rows, dim, seed), path)


def process_requests(
    requests: DataFrame, output: str, packed: bool = False
) -> RequestTables:
    """Write the requested matrices to ``output/matrices``, as rows or as ``packed`` blocks.

    Invalid requests go to ``output/quarantine`` with a reason. Each table is published atomically
    and reruns skip completed tables, so a matrix is never partial or a mix of two runs.
    """
    require_schema(requests, "draw_requests")
    spark = requests.sparkSession
    quarantine = publish_once(
        spark,
        f"{output}/quarantine",
        _QUARANTINE_SCHEMA,
        lambda: rejected_requests(requests),
    )
    schema = BLOCK_SCHEMA if packed else MATRIX_ROW_SCHEMA
    draw_fn = draw_requested_blocks if packed else draw_requested_rows
    matrices = publish_once(
        spark, f"{output}/matrices", schema, lambda: draw_fn(requests)
    )
    return RequestTables(matrices, quarantine)
