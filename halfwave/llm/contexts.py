"""Find the n-gram contexts that are too frequent for a single task, and partition the rest.

Contexts form a tree in which each parent is one word shorter than its children. The frequent
contexts form the *trunk*. Each subtree below the trunk is small and is assigned to a single
partition, called a *branch*. The subtree's parent in the trunk is its *anchor*. Each anchor is
allocated a contiguous range of branches proportional to its load.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfwave.llm.vocabulary import END, EncodedCorpus, read_tokens
from halfwave.llm.words import mix64

#: Exclusive limit on frequent contexts per length, which keeps them small enough to broadcast.
MAX_FREQUENT_CONTEXTS = 1 << 20
_CACHED_ROWS = 1 << 14


class FrequentContexts(NamedTuple):
    """Frequent contexts, ordered by increasing length. Index 0 is the empty context.

    A context's key is its parent's index times ``n_ids``, plus the id of its first word.
    """

    keys: np.ndarray
    depths: np.ndarray
    counts: np.ndarray
    n_ids: int

    @property
    def parents(self) -> np.ndarray:
        """The parent index of each context. The empty context is its own parent."""
        return np.maximum(self.keys, 0) // self.n_ids

    def anchors(self, contexts: list[np.ndarray], n_rows: int) -> np.ndarray:
        """Return the index of each context's longest frequent suffix.

        ``contexts`` holds one array per word position, most recent word first.
        """
        anchors = np.zeros(n_rows, np.int64)
        rows = np.arange(n_rows)
        keys = pa.array(self.keys)
        for length, words in enumerate(contexts):
            lookup_keys = anchors[rows] * self.n_ids + words[rows] if length else words
            child_indices = pc.index_in(lookup_keys, keys).fill_null(0).to_numpy()
            matches = np.flatnonzero(child_indices > 0)
            rows = rows[matches]
            anchors[rows] = child_indices[matches]
        return anchors

    def branches(self, ngrams: list[np.ndarray], n_branches: int) -> np.ndarray:
        """Assign each n-gram to a branch. ``ngrams`` holds the context words, then the next word.

        N-grams whose entire context is frequent are partitioned by next word instead of by subtree.
        """
        loads = self.counts - np.bincount(
            self.parents[1:], self.counts[1:], len(self.keys)
        )
        widths = loads * (n_branches / self.counts[0])
        starts = widths.cumsum() - widths
        branches = self.anchors(ngrams[:-1], len(ngrams[-1]))
        for offset in range(0, len(branches), _CACHED_ROWS):
            block = slice(offset, offset + _CACHED_ROWS)
            anchors = branches[block]
            words = np.array([column[block] for column in ngrams])
            subtrees = (
                anchors * self.n_ids
                + words[self.depths[anchors], np.arange(len(anchors))]
            )
            fractions = (mix64(subtrees.view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53
            branches[block] = np.minimum(
                starts[anchors] + fractions * widths[anchors], n_branches - 1
            )
        return branches


def find_frequent_contexts(
    corpus: EncodedCorpus, max_length: int, min_count: int
) -> FrequentContexts:
    """Get exact counts of the contexts seen more than ``min_count`` times, one length at a time."""
    min_count = max(min_count, corpus.n_tokens // MAX_FREQUENT_CONTEXTS + 1)
    contexts = FrequentContexts(
        np.array([-1]), np.array([0]), np.array([corpus.n_tokens]), corpus.n_ids
    )
    for length in range(1, max_length + 1):
        # Pruning is safe: chunks where a frequent context occurs at under half the threshold
        # frequency account for less than half of its total count.
        min_frequency = min_count / max(corpus.n_tokens, 1) / 2
        approx_counts = _count_child_contexts(
            corpus, contexts, length, min_frequency, None
        )
        candidates = (
            approx_counts.filter(col("n") > min_count / 2).toArrow()["key"].to_numpy()
        )
        if not len(candidates):
            break
        exact_counts = _count_child_contexts(corpus, contexts, length, 0, candidates)
        frequent = exact_counts.filter(col("n") > min_count).toArrow().sort_by("key")
        contexts = contexts._replace(
            keys=np.append(contexts.keys, frequent["key"]),
            depths=np.append(contexts.depths, np.full(len(frequent), length)),
            counts=np.append(contexts.counts, frequent["n"]),
        )
    return contexts


def preceding_tokens(tokens: np.ndarray, length: int) -> list[np.ndarray]:
    """Return ``tokens`` lagged by 1 through ``length`` positions.

    ``tokens`` must hold complete documents. Positions before a document's start are padded with
    end tokens.
    """
    contexts = [np.roll(tokens, 1)]
    while len(contexts) < length:
        contexts.append(np.roll(contexts[-1], 1) * (contexts[-1] != END))
    return contexts[:length]


def _count_child_contexts(
    corpus: EncodedCorpus,
    contexts: FrequentContexts,
    length: int,
    min_frequency: float,
    candidates: np.ndarray | None,
) -> DataFrame:
    """Count the children of the longest frequent contexts.

    If ``candidates`` is given, only those keys are counted. Otherwise, a child is counted only in
    chunks where its relative frequency exceeds ``min_frequency``.
    """
    token_chunks = corpus.chunks.of("tokens").select("payload")
    broadcast = token_chunks.sparkSession.sparkContext.broadcast(
        (tuple(contexts), candidates)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_contexts = FrequentContexts(*broadcast.value[0])
        candidate_keys = broadcast.value[1]
        for chunk in (payload for batch in batches for payload in batch["payload"]):
            *suffix_words, first_words = preceding_tokens(read_tokens(chunk)[0], length)
            parents = local_contexts.anchors(suffix_words, len(first_words))
            rows = np.flatnonzero(local_contexts.depths[parents] == length - 1)
            child_keys = parents[rows] * local_contexts.n_ids + first_words[rows]
            keys, n = np.unique(child_keys, return_counts=True)
            mask = (
                n > min_frequency * len(first_words)
                if candidate_keys is None
                else np.isin(keys, candidate_keys)
            )
            yield pa.record_batch({"key": keys[mask], "n": n[mask]})

    counts = token_chunks.mapInArrow(count_partition, "key bigint, n bigint")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))
