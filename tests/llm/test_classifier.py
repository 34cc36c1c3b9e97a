"""Test that k-NN scores are accurate on held-out documents and depend only on the text."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from halfwave.llm import queries
from halfwave.llm.classifier import NeighborModel, fit_neighbors, score_documents
from halfwave.llm.tables import SCHEMAS, read_corpus_table
from halfwave.llm.terms import FAMILY_SIZES, count_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows_equal, make_df, read_records


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return prose(seed, 80).upper().replace(" ", "!!! ")


def test_term_counts_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "one one two one", "one one two one"]
    per_text_counts = [count_terms(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(count_terms(pa.array(texts)), per_text_counts)
    repetition_counts = per_text_counts[-1][-FAMILY_SIZES[-1] :].reshape(2, -1)
    assert repetition_counts[:, :3].tolist() == [[2, 1, 1], [2, 0, 0]]


def test_neighbor_votes_are_cosine_weighted_and_include_ties():
    n_terms = sum(FAMILY_SIZES)
    basis = np.tile([1.0, 0.0], (n_terms, 1))
    examples = np.array([[1, 0], [0.8, 0.6], [0.8, -0.6], [0.6, 0.8], [-1, 0]])
    model = NeighborModel(np.ones(n_terms), basis, examples, np.array([1, 0, 1, 0, 1]))
    scores = [model.score(pa.array(["word"]), k, sharpness=1)[0] for k in (1, 2, 9)]
    assert scores == pytest.approx([1, 1.8 / 2.6, 1.8 / 3.2])


def test_edge_case_scores_depend_only_on_text(spark):
    examples = [
        (200 + i, make_junk_text(i) if i % 2 else prose(i, 80)) for i in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *examples,
        (300, make_junk_text("new")),
        (301, prose("new", 80)),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples] + [
        (None, 1),
        (101, 1),
        (5, None),
        (999, 0),
    ]
    df = documents(spark, rows, "SCORE label counts quality")
    model = fit_neighbors(
        df, make_df(spark, SCHEMAS["labels"], labels), max_examples=40
    )
    assert len(model.labels) == 40

    score_by_text = {
        row[1]: model.score(pa.array([row[1]], pa.string()), 15, 16).item()
        for row in rows
    }
    scored_df = score_documents(df, model).select("doc_id", "score", "label")
    assert_rows_equal(
        scored_df, [(row[0], score_by_text[row[1]], "extra") for row in rows]
    )
    assert (
        score_by_text[make_junk_text("new")]
        < 0.1
        < 0.9
        < score_by_text[prose("new", 80)]
    )
    assert (
        score_by_text[None]
        == score_by_text[""]
        == score_by_text[EDGE_CASE_TEXTS[2]]
        == 0
    )


def test_scores_match_brute_force_knn(spark, small_dir):
    rows = read_records(small_dir, "documents")
    k = 9
    sharpness = 4
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(small_dir, "labels")
    }
    counts = {row["doc_id"]: count_terms(pa.array([row["text"]]))[0] for row in rows}
    doc_freq = sum(counts[doc_id] > 0 for doc_id in labels)
    idf = 1 + np.log((1 + len(labels)) / (1 + doc_freq))

    def compute_tfidf(term_counts):
        families = np.split(np.sqrt(term_counts) * idf, np.cumsum(FAMILY_SIZES)[:-1])
        return np.concatenate(
            [family / (np.linalg.norm(family) or 1) for family in families]
        )

    basis = np.linalg.svd([compute_tfidf(counts[doc_id]) for doc_id in labels]).Vh[:12]
    latent = {
        doc_id: basis @ compute_tfidf(term_counts)
        for doc_id, term_counts in counts.items()
    }

    def compute_knn_score(vector):
        unit = vector / math.hypot(*vector)
        cosines = {
            doc_id: unit @ latent[doc_id] / math.hypot(*latent[doc_id])
            for doc_id in labels
        }
        cutoff = sorted(cosines.values())[-k]
        weights = {
            doc_id: cosine**sharpness
            for doc_id, cosine in cosines.items()
            if cosine >= cutoff > 0
        }
        return sum(weight * labels[doc_id] for doc_id, weight in weights.items()) / sum(
            weights.values()
        )

    tables = [
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    ]
    scored_df = score_documents(
        tables[0], fit_neighbors(*tables, n_dimensions=12), k, sharpness
    )
    expected = [
        (doc_id, float(compute_knn_score(vector))) for doc_id, vector in latent.items()
    ]
    assert_rows_equal(scored_df.select("doc_id", "score"), expected, tolerance=1e-6)


def test_score_defaults_to_half_without_labels(spark):
    df = documents(spark, [(1, "some text")])
    model = fit_neighbors(df, make_df(spark, SCHEMAS["labels"], []))
    scored_df = score_documents(df, model).filter("score > 0")
    assert (
        get_physical_plan(scored_df).count("neighbor_vote") == 1
        and scored_df.first().score == 0.5
    )


def test_training_excludes_held_out_labels(spark, small_dir):
    train_labels = [
        row
        for row in read_records(small_dir, "labels")
        if not is_held_out(row["doc_id"])
    ]
    assert len(queries.fit_quality_model(spark, small_dir).labels) == len(train_labels)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    result = {row.doc_id: row for row in scored_df.collect()}
    assert len(result) == len(read_records(sample_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in result.values())
    assert all(row.predicted == (0.3 <= row.score <= 1) for row in result.values())
    labels = read_records(sample_dir, "labels")
    for quality in (0, 1):
        doc_ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean(
                [
                    result[doc_id].predicted == quality
                    for doc_id in doc_ids
                    if is_held_out(doc_id)
                ]
            )
            >= 0.9
        )
