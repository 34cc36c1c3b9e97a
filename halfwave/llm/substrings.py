"""Remove every passage that occurs more than once in a corpus, by super-k-mer partitioning."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from halfwave.llm import superkmers
from halfwave.llm.columns import unused_column_name, row_key, text_or_empty, word_count
from halfwave.llm.superkmers import (
    SPAN_SCHEMA,
    Routing,
    find_repeated_spans_in_bucket,
    list_superkmers,
    scatter,
)
from halfwave.llm.words import coverage_mask, to_bytes
from halfwave.operators.key_filter import KeyBloomFilter
from halfwave.session import salt_count
from halfwave.sinks.publish import materialize

# Routing is planned on a sample of one in this many documents, and tracks at most 2 MB of hot
# minimizers. Any minimizer past that limit accounts for less than 1/250,000 of the shuffle volume.
_PLANNING_STRIDE = 64
_MAX_HOT_MINIMIZERS = 250_000
_N_DICTIONARY_EXAMPLES = 4096
_MAX_EXAMPLE_BYTES = 2048

# No text has this many words, so a span's start and length can be packed into one integer.
_WORD_LIMIT = 1 << 31
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_RANGES_TYPE = "array<struct<start: bigint, stop: bigint>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame, width: int = 35, bucket_bytes: int = 1 << 22
) -> DataFrame:
    """Remove from ``text`` every window of ``width`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and windows are matched on the
    original input. Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (half-open word
    ranges). Each gap is replaced by a newline if it contained one, and by a space otherwise.

    Only texts that pass a size-capped Bloom filter are shuffled to join with their spans. Beyond
    tens of millions of such texts, the false positive rate rises, which doesn't affect the result.

    Null, empty and unaffected texts are returned unchanged. Texts are searched in full regardless
    of length. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    """
    key_col, spans_col, result_col = (
        unused_column_name(documents, name) for name in ("key", "spans", "cut")
    )
    # Use a set, because duplicate rows share a key and produce the same spans.
    distinct_spans = collect_set(col("start") * _WORD_LIMIT + col("length"))
    # Materialize, so that the search's large shuffle is released before the texts are shuffled.
    spans = materialize(
        repeated_spans(documents, width, bucket_bytes)
        .groupBy(struct("id", "digest").alias(key_col))
        .agg(distinct_spans.alias(spans_col)),
        "spans",
    )

    @arrow_udf(f"text string, removed {_RANGES_TYPE}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(to_bytes(texts), spans.to_pylist())
        return pa.array(
            (
                text_spans and _remove_spans(text, text_spans)
                for text, text_spans in pairs
            ),
            _REMOVAL_RESULT_TYPE,
        )

    keyed = documents.withColumn(key_col, row_key())
    key_hash = xxhash64(key_col)
    bloom_filter = KeyBloomFilter(spans, key_hash)
    cleaned_candidates = (
        bloom_filter.candidates(keyed, key_hash)
        .join(spans, key_col, "left")
        .withColumn(
            result_col,
            remove_spans_udf(when(col(spans_col).isNotNull(), col("text")), spans_col),
        )
    )
    removed = coalesce(col(result_col)["removed"], array().cast(_RANGES_TYPE))
    n_removed = aggregate(
        removed,
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return (
        cleaned_candidates.unionByName(
            bloom_filter.strangers(keyed, key_hash), allowMissingColumns=True
        )
        .withColumns(
            {
                "text": coalesce(col(result_col)["text"], "text"),
                "n_words": word_count(text_or_empty()),
                "n_removed": n_removed,
                "removed": removed,
            }
        )
        .drop(key_col, spans_col, result_col)
    )


def repeated_spans(
    documents: DataFrame, width: int, bucket_bytes: int = 1 << 22
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the words of all repeated windows.

    Each super-k-mer is compressed and shuffled to its minimizer's bucket. The bucket count is
    chosen so that each holds about ``bucket_bytes`` of text.
    """
    if width < 2:
        raise ValueError("a window needs at least two words")
    full_texts = documents.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", lit(0).alias("start"), "text")
    routing = _plan_routing(full_texts, width, bucket_bytes)
    dictionary = routing.dictionary

    def route_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scatter(batches, width, routing)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeated_spans_in_bucket(batches, width, dictionary)

    # A task's output for each bucket depends on which documents are adjacent. Sorting makes it
    # deterministic, so a retried task is consistent with buckets that read its earlier attempt.
    sorted_texts = full_texts.sortWithinPartitions("id", "digest")
    bucketed = sorted_texts.mapInArrow(
        route_to_buckets, f"{SPAN_SCHEMA}, packed binary, bucket bigint"
    )
    return bucketed.groupBy("bucket").applyInArrow(find_repeats, SPAN_SCHEMA)


def _plan_routing(full_texts: DataFrame, width: int, bucket_bytes: int) -> Routing:
    """Choose the bucket count, and find the hot minimizers that would each fill a whole bucket."""
    n_bytes = full_texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_bytes = n_bytes * superkmers.expansion(width)
    n_buckets = max(
        math.ceil(shuffle_bytes / bucket_bytes), salt_count(full_texts.sparkSession)
    )

    sample = full_texts.filter(
        xxhash64("id", "digest") % _PLANNING_STRIDE == 0
    ).mapInArrow(
        lambda batches: list_superkmers(batches, width), "minimizer bigint, text binary"
    )
    hot_minimizers = (
        sample.groupBy("minimizer")
        .agg((F.sum(length("text")) * _PLANNING_STRIDE).alias("load"))
        .filter(col("load") > shuffle_bytes / n_buckets)
        .orderBy(desc("load"), "minimizer")
        .limit(_MAX_HOT_MINIMIZERS)
    )
    examples = sample.filter(length("text") <= _MAX_EXAMPLE_BYTES).limit(
        _N_DICTIONARY_EXAMPLES
    )
    return Routing(
        n_buckets,
        hot_minimizers.toArrow()["minimizer"].to_numpy().view(np.uint64),
        superkmers.fit_dictionary([bytes(row.text) for row in examples.collect()]),
    )


def _remove_spans(text: bytes, spans: list[int]) -> dict:
    span_starts, span_lengths = np.divmod(spans, _WORD_LIMIT)
    word_starts, word_stops = _true_runs(
        np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    )
    is_removed = coverage_mask(
        len(word_starts), span_starts, span_starts + span_lengths
    )
    retained_starts, retained_stops = _true_runs(~is_removed)
    parts, gap_start = [], 0
    for start, stop in zip(
        word_starts[retained_starts], word_stops[retained_stops - 1]
    ):
        parts += [b"\n" if b"\n" in text[gap_start:start] else b" ", text[start:stop]]
        gap_start = stop
    return {
        "text": b"".join(parts[1:]).decode(errors="replace"),
        "removed": list(zip(*_true_runs(is_removed))),
    }


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
