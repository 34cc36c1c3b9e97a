"""Tests that the Bloom filter splits rows in two with no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col, xxhash64

from halfwave.operators import key_filter
from halfwave.operators.key_filter import KeyBloomFilter


@pytest.mark.parametrize(
    "index_bits, n_members, most_candidates",
    [(20, 0, 0), (20, 1000, 1005), (2, 1000, 5000)],
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, index_bits, n_members, most_candidates
):
    monkeypatch.setattr(key_filter, "_INDEX_BITS", index_bits)
    df, key_hash = spark.range(5000), xxhash64("id")
    bloom_filter = KeyBloomFilter(df.filter(col("id") < n_members), key_hash)
    candidates = [row.id for row in bloom_filter.candidates(df, key_hash).collect()]
    non_members = [row.id for row in bloom_filter.strangers(df, key_hash).collect()]
    assert sorted(candidates + non_members) == list(range(5000))
    assert (
        set(range(n_members)) <= set(candidates) and len(candidates) <= most_candidates
    )
