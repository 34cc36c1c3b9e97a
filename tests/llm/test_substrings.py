"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from halfwave.llm import queries, substrings, superkmers
from halfwave.llm.substrings import remove_repeated_passages, repeated_spans
from halfwave.llm.superkmers import (
    Routing,
    find_repeated_spans_in_bucket,
    list_superkmers,
    scatter,
)
from halfwave.llm.words import Words
from halfwave.operators import key_filter
from tests.llm.corpus import documents, make_edge_case_rows, prose, run_sql, split_words
from tests.support import assert_rows_equal

NO_HOT_KEYS = np.zeros(0, np.uint64)


def brute_force_duplicate_positions(texts, width):
    words_by_doc = [split_words(text) for text in texts]
    windows_by_doc = [
        list(zip(*(words[shift:] for shift in range(width)))) for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + k
            for start, window in enumerate(windows)
            if counts[window] > 1
            for k in range(width)
        }
        for windows in windows_by_doc
    ]


def make_record_batches(texts, batch_size):
    rows = [
        {"id": i, "digest": 0, "start": 0, "text": text} for i, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows).to_batches(batch_size)


def find_duplicate_positions_bucketed(texts, width, routing):
    bucketed = pa.Table.from_batches(
        list(scatter(make_record_batches(texts, 3), width, routing))
    )
    duplicate_positions = [set() for _ in texts]
    for bucket in bucketed["bucket"].unique():
        bucket_batches = bucketed.filter(
            pc.equal(bucketed["bucket"], bucket)
        ).to_batches(5)
        for spans in find_repeated_spans_in_bucket(
            bucket_batches, width, routing.dictionary
        ):
            for span in spans.to_pylist():
                duplicate_positions[span["id"]].update(
                    range(span["start"], span["start"] + span["length"])
                )
    return duplicate_positions


def make_two_letter_texts(seed, n_texts):
    rng = random.Random(seed)
    return [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(n_texts)]


@pytest.mark.parametrize("width", [2, 4, 9, 12])
@pytest.mark.parametrize("n_hot", [0, 3])
def test_bucketed_search_matches_brute_force_with_and_without_hot_keys(
    monkeypatch, width, n_hot
):
    monkeypatch.setattr(superkmers, "_WINDOWS_PER_SORT", 16)
    texts = make_two_letter_texts(width, 20)
    superkmer_table = pa.Table.from_batches(
        list(list_superkmers(make_record_batches(texts, 20), width))
    )
    hot_keys = superkmer_table["minimizer"].unique()[:n_hot].to_numpy().view(np.uint64)
    actual = find_duplicate_positions_bucketed(texts, width, Routing(5, hot_keys, b""))
    assert actual == brute_force_duplicate_positions(texts, width)


def test_hash_collisions_do_not_affect_results(monkeypatch):
    original_window_hashes = Words.window_hashes
    monkeypatch.setattr(
        Words, "window_hashes", lambda *args: original_window_hashes(*args) % 3
    )
    texts = make_two_letter_texts("collide", 20)
    assert find_duplicate_positions_bucketed(
        texts, 10, Routing(5, NO_HOT_KEYS, b"")
    ) == brute_force_duplicate_positions(texts, 10)


def test_grouping_adjacent_windows_gives_expected_expansion_factor():
    batches = scatter(
        make_record_batches([prose("alone", 20_000)], 1),
        35,
        Routing(64, NO_HOT_KEYS, b""),
    )
    n_words = sum(pc.sum(batch["length"]).as_py() or 0 for batch in batches)
    assert n_words / 20_000 == pytest.approx(superkmers.expansion(35), rel=0.1)


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    texts = [
        f"{prose(i, 40)} {prose('hot', 60)} {prose(f'{i}.', 40)}" for i in range(300)
    ]
    superkmer_table = pa.Table.from_batches(
        list(list_superkmers(make_record_batches(texts, 300), 35))
    )
    minimizers, counts = np.unique(superkmer_table["minimizer"], return_counts=True)
    routing = Routing(50, minimizers[counts > 10].view(np.uint64), b"")
    bucketed = pa.Table.from_batches(
        list(scatter(make_record_batches(texts, 100), 35, routing))
    )
    bucket_sizes = np.bincount(bucketed["bucket"], bucketed["length"])
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()


@pytest.mark.parametrize("filter_bits", [20, 1], ids=["roomy filter", "full filter"])
def test_removes_repeated_passages_and_handles_edge_case_rows(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(key_filter, "_INDEX_BITS", filter_bits)
    passage = prose("passage", 35)
    short_passage = prose("short", 34)
    rows = make_edge_case_rows() + [
        (200, f"before\n{passage}  after\tall"),
        (201, f"{passage.replace(' ', chr(10))} tail"),
        (202, f"head {passage} foot"),
        (203, f"a {short_passage} b {short_passage} c"),
        (204, passage.upper()),
        (205, "ha " * 36),
        *((300 + i, f"{prose(i, 50)} {passage}") for i in range(200)),
    ]
    docs_df = documents(spark, rows, "key ends spans cut n_words REMOVED start")
    result = remove_repeated_passages(docs_df).collect()

    expected = []
    for row, removed in zip(
        rows, brute_force_duplicate_positions([row[1] for row in rows], 35)
    ):
        remaining = [
            word for i, word in enumerate(split_words(row[1])) if i not in removed
        ]
        expected.append(
            (
                row[0],
                remaining,
                len(remaining) + len(removed),
                len(removed),
                sorted(removed),
                "extra",
            )
        )
    actual = [
        (
            r.doc_id,
            split_words(r.text),
            r.n_words,
            r.n_removed,
            positions(r.removed),
            r.key,
        )
        for r in result
    ]
    assert_rows_equal(actual, expected)

    texts = {row.doc_id: row.text for row in result}
    deduplicated_texts = [texts[doc_id] for doc_id in (200, 201, 202, 205)]
    assert deduplicated_texts == ["before\nafter\tall", "tail", "head foot", ""]
    assert {row.text for row in result if not row.n_removed} <= {row[1] for row in rows}
    assert texts[0] is None


def positions(ranges):
    return [pos for start, stop in ranges for pos in range(start, stop)]


def test_repeated_spans_are_independent_of_row_order_within_partition(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(i, prose(i // 2, 200)) for i in range(6)]
    adjacent_df, interleaved_df = (
        repeated_spans(
            spark.createDataFrame(ordered_rows, "doc_id long, text string").coalesce(1),
            35,
        )
        for ordered_rows in (rows, rows[::2] + rows[1::2])
    )
    assert_rows_equal(adjacent_df, interleaved_df)


def test_spans_from_duplicate_rows_are_deduplicated(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        substrings, "materialize", lambda df, _: materialized_dfs.append(df) or df
    )
    result_df = remove_repeated_passages(
        documents(spark, [(1, prose("flood", 40))] * 3000)
    )
    assert_rows_equal(result_df.groupBy("text", "n_removed").count(), [("", 40, 3000)])
    [(_, spans)] = materialized_dfs[0].collect()
    assert len(spans) < 10


def test_deduplicated_passages_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.DEDUPLICATED_PASSAGES_SQL, sample_dir, "documents")
    assert_rows_equal(queries.deduplicated_passages(spark, sample_dir), expected)
