"""Score document quality with a weighted k-nearest-neighbors classifier.

Texts are embedded with latent semantic analysis (Deerwester et al., 1990): term counts are
IDF-weighted, projected onto the top singular vectors of the labeled texts, and L2-normalized, so
the dot product of two embeddings is their cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from halfwave.functions.batches import from_matrix, multiply_rows, to_matrix
from halfwave.llm.terms import FAMILY_SIZES, count_terms
from halfwave.llm.words import text_chunks

_CHUNK_BYTES = 1 << 20
_BLOCK_ROWS = 384


@dataclass(frozen=True)
class NeighborModel:
    """Labeled example embeddings, plus the IDF weights and LSA basis used to embed new texts."""

    rarity: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.Array, k: int, sharpness: float) -> np.ndarray:
        """Return the weighted fraction of each text's nearest neighbors that have label 1."""
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        counts = count_terms(texts)
        default_scores = prior * counts.any(axis=1)
        if not len(self.labels):
            return default_scores
        embeddings = _normalize_rows(
            multiply_rows(_weigh(counts, self.rarity), self.basis)
        )
        similarities = multiply_rows(embeddings, self.examples.T)
        kth_index = max(len(self.labels) - k, 0)
        thresholds = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
        rows, neighbors = (
            similarities >= np.maximum(thresholds, np.finfo(float).tiny)
        ).nonzero()
        weights = similarities[rows, neighbors] ** sharpness
        votes = np.bincount(rows, weights * self.labels[neighbors], len(texts))
        total_weights = np.bincount(rows, weights, len(texts))
        return np.divide(
            votes, total_weights, out=default_scores, where=total_weights > 0
        )


def fit_neighbors(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4096,
    n_dimensions: int = 48,
) -> NeighborModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (``doc_id`` and ``label_col``).

    ``max_examples`` caps the model size: larger training sets are downsampled by a hash of
    ``doc_id``. Only term counts are collected to the driver, at 3 KB per example regardless of text
    length. Null and unmatched labels are ignored. Each remaining label-document match is one
    example, so a duplicate label votes twice and conflicting labels offset each other.
    """
    sample_order = xxhash64("doc_id"), "doc_id", "label"
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    @arrow_udf("array<int>")
    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_blocks(batches):
            yield from_matrix(count_terms(texts).astype(np.int32))

    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", term_counts("text").alias("counts"))
        .orderBy(*sample_order, "counts")
        .limit(max_examples)
        .toArrow()
    )
    counts = to_matrix(examples["counts"].combine_chunks(), sum(FAMILY_SIZES))
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _weigh(counts, idf)
    basis = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -n_dimensions:].copy()
    return NeighborModel(
        idf, basis, _normalize_rows(tfidf @ basis), examples["label"].to_numpy()
    )


def score_documents(
    documents: DataFrame, model: NeighborModel, k: int = 15, sharpness: float = 16.0
) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on the full ``text`` and the model.

    The model is broadcast and each block of documents is compared against all examples, so the
    ``k`` nearest neighbors are exact and no shuffle is needed. Ties with the k-th neighbor are
    included. Each vote is weighted by its cosine similarity raised to the power of ``sharpness``.

    Text with no words, including null or empty text, scores 0. Other text with no similar examples
    gets the class prior for label 1, or 0.5 if the model has no examples. Long text is not
    truncated, and duplicate rows get the same score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(asdict(model))

    @arrow_udf("double")
    def neighbor_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = NeighborModel(**broadcast_model.value)
        for texts in _iter_text_blocks(batches):
            yield pa.array(local_model.score(texts, k, sharpness))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    return documents.withColumn("score", neighbor_vote.asNondeterministic()("text"))


def _iter_text_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_chunks(batches, _CHUNK_BYTES):
        yield from (
            texts[i : i + _BLOCK_ROWS] for i in range(0, len(texts), _BLOCK_ROWS)
        )


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF features, normalized so that each term family has equal weight.

    Square-root scaling dampens frequent terms regardless of text length.
    """
    families = np.split(np.sqrt(counts) * idf, np.cumsum(FAMILY_SIZES)[:-1], axis=1)
    return np.hstack([_normalize_rows(family) for family in families])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
