"""Tests that sparse ball-tree search matches brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfwave.llm import queries
from halfwave.llm.leaders import TopKCandidates
from halfwave.llm.lexical import Bm25, LexicalIndex, write_lexical_index
from halfwave.llm.sparse_tree import SparseRows, search_tree, tree_order, upper_bounds
from halfwave.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    run_sql,
)
from tests.support import assert_rows_equal, make_df


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(items, rows, k, k1=8, b=75):
    doc_terms = [(row[0], terms) for row in rows if (terms := count_terms(row[1]))]
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def compute_score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * len(doc_terms) // n_terms
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    hits = []
    for item_id, text in set(items):
        query_terms = count_terms(text)
        scores = sorted(
            (-compute_score(query_terms, terms), doc_id)
            for doc_id, terms in doc_terms
            if doc_id is not None
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        ]
    return hits


def to_sparse_rows(matrix):
    matrix = np.array(matrix, np.int64)
    return SparseRows.of(
        np.count_nonzero(matrix, axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )


def make_benchmark_df(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], items).selectExpr(
        "*", "1 item", "2 term", "3 score"
    )


def test_sharded_search_matches_brute_force_with_duplicate_documents(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = prose("vocabulary", 300).split()

    def sample_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=n_words)
        )

    duplicate_text = sample_text(30)
    rows = [
        (900 - i, sample_text(rng.randrange(80)) if i % 3 else duplicate_text)
        for i in range(600)
    ]
    items = [(i, sample_text(6)) for i in range(30)] + [(30, duplicate_text)]
    write_lexical_index(
        documents(spark, rows), f"{tmp_path}/index", shard_bytes=9000, leaf_size=4
    )
    index = LexicalIndex(spark, f"{tmp_path}/index")
    hits_df = index.search(
        make_benchmark_df(spark, items), 7, Bm25(12, 40), block_terms=70
    )
    assert_rows_equal(hits_df, brute_force_bm25(items, rows, 7, k1=12, b=40))


def test_search_handles_edge_case_documents_and_items(spark, tmp_path):
    rows = make_edge_case_rows()
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose("long", 60_000)),
        (21, "unheard"),
        (22, "ONE_Two"),
    ]
    items += [
        (None, prose("no id", 60) + " one"),
        (None, "two"),
        *[(23, prose("repeated", 9))] * 2,
    ]
    index = write_lexical_index(
        documents(spark, rows, "terms score rank"), f"{tmp_path}/index"
    )
    assert_rows_equal(
        index.search(make_benchmark_df(spark, items), 3),
        brute_force_bm25(items, rows, 3),
    )


def test_index_without_terms_returns_no_hits_and_rejects_zero_k(spark, tmp_path):
    index = write_lexical_index(
        documents(spark, [(1, None), (2, "?!")]), f"{tmp_path}/index"
    )
    assert index.search(make_benchmark_df(spark, [(1, "word")])).collect() == []
    with pytest.raises(ValueError):
        index.search(make_benchmark_df(spark, []), k=0)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 999_999, 10**6])] * 4),
        min_size=1,
        max_size=6,
    ),
    st.tuples(*[st.sampled_from([0, 1, 3, 10**11 + 1])] * 4),
)
def test_scores_never_exceed_upper_bound(rows, query):
    max_score = max(sum(a * b for a, b in zip(row, query)) for row in rows)
    assert (
        max_score
        <= upper_bounds(to_sparse_rows(rows), to_sparse_rows([query]), 4).item()
    )


def test_bounds_prune_unrelated_topics_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=np.int64), np.ones(30, np.int64))

    def sample_vectors(n_rows, density):
        topic_mask = topics[rng.integers(16, size=n_rows)]
        return (
            topic_mask
            * rng.integers(500, 1000, topic_mask.shape)
            * (rng.random(topic_mask.shape) < density)
        )

    doc_matrix = sample_vectors(2048, 0.6)
    query_matrix = sample_vectors(20, 0.2)
    order = tree_order(to_sparse_rows(doc_matrix), 480, leaf_size=16)
    search_args = (
        order,
        to_sparse_rows(doc_matrix[order]),
        to_sparse_rows(query_matrix),
    )
    top_k = TopKCandidates(5, np.ones(20, np.int64))
    baseline_cost = search_tree(*search_args, top_k, 16)
    assert top_k.floors.tolist() == np.sort(query_matrix @ doc_matrix.T)[:, -5].tolist()
    assert (
        search_tree(*search_args, TopKCandidates(5, 2 * top_k.floors), 16)
        < baseline_cost
        < 20 * 2048 / 4
    )


def test_benchmark_matches_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        queries.BENCHMARK_MATCHES_SQL, sample_dir, "documents", "benchmark"
    )
    assert_rows_equal(queries.benchmark_matches(spark, sample_dir), expected)
