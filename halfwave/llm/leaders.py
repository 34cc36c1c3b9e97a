"""Top-k candidate selection per query, within a task and across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from halfwave.functions.batches import positions_within_runs

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
HITS_SCHEMA = "query bigint, query_id bigint, id bigint, score bigint"


class TopKCandidates:
    """Tracks each query's top ``k`` candidates and the minimum score a new one must reach."""

    def __init__(self, k: int, min_scores: np.ndarray):
        self.floors = min_scores.copy()
        self._k = k
        self._counts = np.zeros(len(min_scores), np.int64)
        self._scores = np.zeros((len(min_scores), k), np.int64)
        self._ids = np.zeros((len(min_scores), k), np.int64)

    def entries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every candidate stored for ``queries``."""
        rows = np.repeat(queries, self._counts[queries])
        ranks = positions_within_runs(self._counts[queries])
        return rows, self._ids[rows, ranks], self._scores[rows, ranks]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top k, breaking ties by the smaller id."""
        updated_queries = np.unique(queries)
        array_pairs = zip(self.entries(updated_queries), (queries, ids, scores))
        queries, ids, scores = map(np.concatenate, array_pairs)
        counts = np.bincount(queries)[updated_queries]
        ranks = positions_within_runs(counts)
        top_indices = np.lexsort((ids, ~scores, queries))[ranks < self._k]
        slots = queries[top_indices], ranks[ranks < self._k]
        self._ids[slots], self._scores[slots] = ids[top_indices], scores[top_indices]
        self._counts[updated_queries] = np.minimum(counts, self._k)
        full_queries = updated_queries[counts >= self._k]
        self.floors[full_queries] = self._scores[full_queries, -1]

    def hits(self, query_ids: pa.Array) -> pa.RecordBatch:
        """Return all stored candidates as a record batch matching ``HITS_SCHEMA``."""
        queries, ids, scores = self.entries(np.arange(len(self.floors)))
        columns = [queries, query_ids.take(queries), ids, scores]
        return pa.record_batch(columns, names=["query", "query_id", "id", "score"])


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's global top ``k``: ``query_id``, ``rank`` (1-based), ``id``, ``score``."""
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
