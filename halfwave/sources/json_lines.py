"""Vectors in JSON text files, with lines such as ``{"vec_id": 5, "embedding": [0.5, -1.25]}``."""

import json
import math
import re
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    when,
)

_LINE_SCHEMA = "struct<vec_id bigint, embedding array<float>>"
# Spark ignores anything after the first JSON value, which would drop the second of two concatenated
# records. To detect this, each line is wrapped in an envelope that ends with a sentinel field.
_ENVELOPE_SCHEMA = f"record {_LINE_SCHEMA}, closed boolean, _corrupt_record string"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Spark also parses these as numbers, but the format allows only NaN, Infinity and -Infinity.
_UNSUPPORTED_INFINITY_PATTERN = r"[+-]INF|\+Infinity"
# Maximum number length (in characters) and nesting depth that Spark's JSON parser accepts.
_PARSER_LIMIT = 1000
_RECORD_TYPE = pa.struct({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def read_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 text files; see ``parse_vector_lines`` for the output schema."""
    return parse_vector_lines(spark.read.schema("line string").text(path))


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``(status, vec_id, embedding, bad_line)``.

    A line is 'ok' if it is an object with an integer ``vec_id`` and an ``embedding`` array of
    numbers and nulls; other fields are ignored. Any other line is 'bad' and is kept unchanged
    in ``bad_line``. Blank lines are skipped.

    Lines are parsed in the JVM. A rejected line falls back to the Python parser only if it is
    long enough to have exceeded one of the JVM parser's limits.
    """
    line = col("line")
    record = col("envelope.record")
    envelope = concat(lit('{"record":'), line, lit(',"closed":true}'))
    parsed_df = lines.filter(line.rlike(r"[^ \t]")).select(
        line, from_json(envelope, _ENVELOPE_SCHEMA, _PARSER_OPTIONS).alias("envelope")
    )
    is_valid = (
        line.rlike(r"\A[ \t\r\n]*\{")
        & col("envelope._corrupt_record").isNull()
        & col("envelope.closed").isNotNull()
        & record["vec_id"].isNotNull()
        & record["embedding"].isNotNull()
        & ~_has_unsupported_infinity(line)
    )
    jvm_record = col("first")
    final_record = col("found")
    parse_udf = arrow_udf(_parse_without_limits, _LINE_SCHEMA)
    fallback = parse_udf(
        when(jvm_record.isNull() & (octet_length(line) > _PARSER_LIMIT), line)
    )
    return (
        parsed_df.withColumn("first", when(is_valid, record))
        .withColumn("found", coalesce(jvm_record, fallback))
        .select(
            when(final_record.isNull(), "bad").otherwise("ok").alias("status"),
            "found.*",
            when(final_record.isNull(), line).alias("bad_line"),
        )
    )


def _has_unsupported_infinity(line: Column) -> Column:
    """Detect unsupported infinity literals. ``contains`` lets most lines skip both regexes."""
    return line.contains("I") & regexp_replace(line, _JSON_STRING_PATTERN, "").rlike(
        _UNSUPPORTED_INFINITY_PATTERN
    )


class _RawNumber(str):
    """The original text of a JSON number."""


def _parse_without_limits(lines: pa.Array) -> pa.Array:
    return pa.array(
        (line and _parse_record(line) for line in lines.to_pylist()), _RECORD_TYPE
    )


def _parse_record(line: str) -> tuple[int, list[float | None]] | None:
    try:
        record = _load_json(_strip_deeply_nested_values(line))
    except ValueError:
        return None
    match record:
        case {"vec_id": _RawNumber() as vec_id, "embedding": list(elements)}:
            is_valid_id = (
                re.fullmatch(r"-?\d{1,19}", vec_id) and -(2**63) <= int(vec_id) < 2**63
            )
            if is_valid_id and all(
                isinstance(element, _RawNumber | None) for element in elements
            ):
                return int(vec_id), [
                    element and _nearest_float(element) for element in elements
                ]
    return None


def _load_json(text: str) -> object:
    return json.loads(
        text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_RawNumber
    )


def _strip_deeply_nested_values(line: str) -> str:
    """Validate each array or object nested more than two levels deep and replace it with ``[]``."""
    stack = [[]]
    for token in re.split(rf'({_JSON_STRING_PATTERN}|".*|[][{{}}])', line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > 2:
                _load_json(value)
                value = "[]"
            stack[-1].append(value)
    return "".join(token for level in stack for token in level)


def _nearest_float(text: str) -> float:
    """Parse to the nearest float32, using round-to-odd in float64 to avoid double-rounding error."""
    double = float(text)
    if double and math.isfinite(double) and not np.float64(double).view(np.int64) & 1:
        if direction := Decimal(text).compare(Decimal(double)):
            double = math.nextafter(double, math.copysign(math.inf, direction))
    with np.errstate(over="ignore"):
        return float(np.float32(double))
