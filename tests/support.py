"""Helpers for building test tables and comparing results, including NaN and signed zeros."""

import hashlib
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from halfwave import files
from halfwave.sources.tables import SCHEMAS, table_path

NAN, INF = math.nan, math.inf
FLOAT32_MIN_SUBNORMAL = float(np.finfo(np.float32).smallest_subnormal)
FLOAT32_MAX = float(np.finfo(np.float32).max)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def timestamp_at(hours):
    """Return 2025-03-08 00:00 UTC (the day before US daylight saving starts) plus ``hours``."""
    return datetime(2025, 3, 8, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table, padding short rows with nulls.

    ``schema`` is either a table name in ``SCHEMAS`` or a DDL string.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(directory, schema, rows):
    """Write ``rows`` to a new Parquet part file in ``directory``."""
    directory = Path(directory)
    directory.mkdir(exist_ok=True)
    part_index = len(list(directory.iterdir()))
    pq.write_table(
        make_arrow_table(schema, rows), directory / f"part-{part_index}.parquet"
    )


def read_records(sf_dir, table_name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(table_path(sf_dir, table_name)).to_pylist()


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to row tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_cast_to_utc(column).to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=repr)


def assert_rows_equal(actual, expected, tolerance=0.0):
    """Assert that two results have the same rows in any order. Key columns must come first."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def reference_relu(vector):
    return vector and [x if x is None or not x <= 0 else 0.0 for x in vector]


def finite_values(vector):
    return [x for x in vector or [] if x is not None and math.isfinite(x)]


def is_valid_vector(vector, dim):
    return vector is not None and len(vector) == len(finite_values(vector)) == dim


def hashed_normal(seed, row, pos):
    digest = hashlib.md5(f"{seed}:{row}:{pos}".encode()).hexdigest()
    u, v = ((int(digits, 16) + 0.5) / 2**32 for digits in (digest[:8], digest[8:16]))
    return float(np.float32(math.sqrt(-2 * math.log(u)) * math.cos(2 * math.pi * v)))


def hashed_matrix(seed, n_rows, dim):
    return np.array(
        [[hashed_normal(seed, j, p) for p in range(dim)] for j in range(n_rows)]
    )


def normal_probability(values):
    return np.array([(1 + math.erf(value / math.sqrt(2))) / 2 for value in values])


def crash_before_rename(monkeypatch, path_fragment):
    """Simulate a crash between write and commit for tables whose path contains ``path_fragment``."""
    original_rename = files.rename

    def rename_or_crash(spark, source, target):
        if path_fragment in target:
            raise Stop(target)
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", rename_or_crash)


def _cast_to_utc(column):
    return (
        column.cast(_ARROW_TYPES["timestamp"])
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float) and actual != expected:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    if isinstance(actual, datetime):
        return actual == expected
    return repr(actual) == repr(expected)
