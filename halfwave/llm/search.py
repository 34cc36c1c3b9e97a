"""Exact top-k search by integer inner product, with a persisted ball tree per shard.

A single range shuffle sorts the vectors by dimension and by a random-hyperplane hash. Consecutive
vectors then form a shard, so each shard covers a narrow range of directions, and a query can prune
it by its root ball without reading its tree. Queries are sorted and split into blocks the same way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    forall,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    transform,
    when,
)

from halfwave.functions.batches import positions_within_runs, from_ragged, to_ragged
from halfwave.functions.elements import is_finite
from halfwave.llm.ball_tree import BallTree, upper_bounds
from halfwave.llm.leaders import HITS_SCHEMA, LOWEST_SCORE, TopKCandidates, rank_hits
from halfwave.llm.packing import LARGE_ROW_WRITE_OPTIONS
from halfwave.session import new_run_folder
from halfwave.sinks.publish import materialize, publish

_VECTOR_BLOCK_SCHEMA = "ids binary, vectors binary"
_TREE_SCHEMA = f"{_VECTOR_BLOCK_SCHEMA}, balls binary, ball array<double>"
_RANKING_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_SORT_COLUMNS = ("width", "sides", "vec_id")
_N_PLANES = 40
# Shard and block sizes assume vectors of this dimension. Longer vectors count as multiple rows.
_TYPICAL_WIDTH = 64
# If a block has more candidate shards than this, scan all shards instead of using an IN filter.
_MAX_IN_LIST_SHARDS = 1 << 15


@dataclass(frozen=True)
class Tiling:
    """Row limits for the search. A task holds one shard and one query block at a time."""

    shard_size: int = 8192
    block_size: int = 32768
    leaf_size: int = 64

    def __post_init__(self) -> None:
        if min(self.shard_size, self.block_size) < 1 or self.leaf_size < 2:
            raise ValueError("shards and blocks need at least one row, and leaves two")


@dataclass(frozen=True)
class VectorIndex:
    """A ball tree index stored at ``path``, with one row per shard."""

    spark: SparkSession
    path: str

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        tiling: Tiling = Tiling(),
    ) -> DataFrame:
        """Return the top ``k`` indexed vectors for each query. See ``top_inner_products``.

        Query blocks are broadcast one at a time, so the trees are never shuffled. Each query first
        searches its most promising shard. Every task then uses the k-th score found there as its
        initial pruning threshold, and carries the threshold over from shard to shard.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduplicated = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_arrays(ids=ids, vectors=matrix)
                for ids, matrix in _iter_vector_blocks(batches, tiling.block_size)
            )

        folder = new_run_folder(self.spark, "vector-search")
        # Coalesce, because each task emits a partial block and each block costs a scan of the shards.
        sorted_queries = materialize(_sort_spatially(deduplicated), "queries")
        coalesced = sorted_queries.coalesce(
            sorted_queries.count() // tiling.block_size + 1
        )
        serialized = coalesced.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            serialize_blocks, _VECTOR_BLOCK_SCHEMA
        )
        with_block_ids = serialized.withColumn("block", monotonically_increasing_id())
        blocks = publish(with_block_ids, f"{folder}/queries", partition_by=["block"])
        block_ids = [row.block for row in blocks.select("block").collect()]
        for block_id in block_ids:
            (block,) = blocks.filter(col("block") == block_id).toArrow().to_pylist()
            broadcast_block = self.spark.sparkContext.broadcast(
                _read_vector_block(block)
            )
            ranking = rank_hits(self._search_block(broadcast_block, k, skip_own_id), k)
            publish(
                ranking.withColumnRenamed("id", "vec_id"),
                f"{folder}/ranking/block={block_id}",
            )
            broadcast_block.destroy()
        if not block_ids:
            return self.spark.createDataFrame([], _RANKING_SCHEMA)
        return (
            self.spark.read.schema(_RANKING_SCHEMA)
            .parquet(f"{folder}/ranking")
            .drop("block")
        )

    def _search_block(self, block: Broadcast, k: int, skip_own_id: bool) -> DataFrame:
        shards = self.spark.read.schema(f"{_TREE_SCHEMA}, shard bigint").parquet(
            self.path
        )
        root_balls = shards.select("shard", "ball")
        n_queries = len(block.value[0])

        def search_shards(
            selected_shards: DataFrame,
            thresholds: np.ndarray,
            best_shard_ids: np.ndarray | None,
        ) -> DataFrame:
            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                (ids, queries), top_k = block.value, TopKCandidates(k, thresholds)
                for shard, bounds in _iter_shard_bounds(batches, queries):
                    is_active = (
                        bounds >= top_k.floors
                        if best_shard_ids is None
                        else best_shard_ids == shard["shard"]
                    )
                    if is_active.any():
                        excluded_ids = ids if skip_own_id else None
                        _read_tree(shard).search(
                            queries, excluded_ids, top_k, np.flatnonzero(is_active)
                        )
                yield top_k.hits(pa.array(ids))

            return selected_shards.mapInArrow(search_partition, HITS_SCHEMA)

        best_shard_ids = _collect_by_query(
            _select_best_shards(root_balls, block), n_queries, default=-1
        )
        initial_hits = search_shards(
            _filter_shards(shards, np.unique(best_shard_ids)),
            np.full(n_queries, LOWEST_SCORE),
            best_shard_ids,
        )
        kth_scores = initial_hits.groupBy("query").agg(
            when(F.count("*") == k, F.min("score")).alias("kth")
        )
        thresholds = _collect_by_query(
            kth_scores.dropna(), n_queries, default=LOWEST_SCORE
        )

        def find_candidate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, bounds in _iter_shard_bounds(batches, block.value[1]):
                if (bounds >= thresholds).any():
                    yield pa.record_batch({"shard": [shard["shard"]]})

        candidate_shards = root_balls.mapInArrow(
            find_candidate_shards, "shard bigint"
        ).take(_MAX_IN_LIST_SHARDS + 1)
        if len(candidate_shards) <= _MAX_IN_LIST_SHARDS:
            shards = _filter_shards(
                shards, [-1, *(row.shard for row in candidate_shards)]
            )
        return search_shards(shards, thresholds, None)


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``embedding`` to the integer ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Components are
    clamped to the 64-bit integer range.
    """
    valid_vectors = vectors.filter(forall("embedding", is_finite))
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_vectors.withColumn("embedding", quantized)


def write_vector_index(
    vectors: DataFrame, path: str, tiling: Tiling = Tiling()
) -> VectorIndex:
    """Shard the vectors in one shuffle, build a ball tree per shard, and write them to ``path``."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_vector_blocks(batches, tiling.shard_size):
            tree = BallTree.build(ids, matrix, tiling.leaf_size)
            root_ball = from_ragged(tree.balls[0], [tree.balls.shape[1]])
            yield _serialize_arrays(**tree._asdict()).append_column("ball", root_ball)

    trees = _sort_spatially(_filter_valid_vectors(vectors)).mapInArrow(
        build_trees, _TREE_SCHEMA
    )
    publish(
        trees.withColumn("shard", monotonically_increasing_id()),
        path,
        LARGE_ROW_WRITE_OPTIONS,
    )
    return VectorIndex(vectors.sparkSession, path)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the top ``k`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Ties go to the smaller id. To search
    the same vectors repeatedly, build a reusable index with ``write_vector_index``.

    Rows with a null id, vector or component are skipped. Vectors are zero-padded, so dimensions may
    differ; very long vectors are sharded separately from short ones. Duplicate vectors are separate
    candidates, while queries are deduplicated by id, keeping the minimum embedding. Scores are
    clamped to the 64-bit range. Other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = write_vector_index(
        vectors, new_run_folder(vectors.sparkSession, "trees"), tiling
    )
    return index.search(queries, k, skip_own_id, tiling)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    cast_columns = col("vec_id").cast("long"), col("embedding").cast("array<long>")
    return vectors.filter(is_valid).select(*cast_columns).toDF("vec_id", "embedding")


def _sort_spatially(vectors: DataFrame) -> DataFrame:
    """Sort by ``width`` (the dimension rounded up to a power of two), then by hyperplane hash."""

    @arrow_udf("bigint")
    def hyperplane_hash(embeddings: pa.Array) -> pa.Array:
        values, lengths = to_ragged(embeddings)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        flat_indices = (
            row_indices * _TYPICAL_WIDTH
            + positions_within_runs(lengths) % _TYPICAL_WIDTH
        )
        folded = np.bincount(
            flat_indices, values, len(lengths) * _TYPICAL_WIDTH
        ).reshape(-1, _TYPICAL_WIDTH)
        planes = np.random.default_rng(0).standard_normal((_TYPICAL_WIDTH, _N_PLANES))
        return pa.array((folded @ planes > 0) @ (1 << np.arange(_N_PLANES)))

    width = F.pow(2, ceil(log2(greatest(F.size("embedding"), lit(_TYPICAL_WIDTH)))))
    with_sort_keys = vectors.withColumns(
        {"width": width.cast("long"), "sides": hyperplane_hash("embedding")}
    )
    return with_sort_keys.orderBy(*_SORT_COLUMNS)


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and zero-padded matrix for each block of sorted vectors of the same width."""

    def split_by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        groups = np.unique(
            batch["width"].to_numpy(), return_index=True, return_counts=True
        )
        return (
            (width, batch.slice(start, count)) for width, start, count in zip(*groups)
        )

    def to_padded_block(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values, lengths = to_ragged(rows["embedding"])
        matrix = np.zeros((len(rows), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values
        return rows["vec_id"].to_numpy(), matrix

    for width, group in groupby(
        chain.from_iterable(map(split_by_width, batches)), lambda pair: pair[0]
    ):
        block_rows, pending = max(1, size * _TYPICAL_WIDTH // width), []
        for _, chunk in group:
            rows = pa.concat_batches([*pending, chunk])
            n_consumed = len(rows) - len(rows) % block_rows
            yield from (
                to_padded_block(rows[offset : offset + block_rows])
                for offset in range(0, n_consumed, block_rows)
            )
            pending = [rows[n_consumed:]]
        yield from map(to_padded_block, filter(len, pending))


def _serialize_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: [array.tobytes()] for name, array in arrays.items()})


def _read_vector_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids, values = (np.frombuffer(row[name], np.int64) for name in ("ids", "vectors"))
    return ids, values.reshape(len(ids), -1)


def _read_tree(shard: dict) -> BallTree:
    balls = np.frombuffer(shard["balls"]).reshape(-1, len(shard["ball"]))
    return BallTree(*_read_vector_block(shard), balls)


def _iter_shard_bounds(
    shard_batches: Iterator[pa.RecordBatch], queries: np.ndarray
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in shard_batches:
        for i in range(len(batch)):
            (shard,) = batch[i : i + 1].to_pylist()
            yield shard, upper_bounds(queries, np.array([shard["ball"]]))[0]


def _select_best_shards(root_balls: DataFrame, block: Broadcast) -> DataFrame:
    """Return the shard with the highest-scoring center for each query."""

    def score_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value[1]
        best_scores = np.full(len(queries), -np.inf)
        best_shard_ids = np.full(len(queries), -1)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            (scores,) = upper_bounds(queries, np.array([[*shard["ball"][:-1], 0]]))
            best_shard_ids[scores > best_scores], best_scores = shard[
                "shard"
            ], np.maximum(best_scores, scores)
        yield pa.record_batch(
            {
                "query": np.arange(len(queries)),
                "score": best_scores,
                "shard": best_shard_ids,
            }
        )

    best_per_partition = root_balls.mapInArrow(
        score_centers, "query bigint, score double, shard bigint"
    )
    return best_per_partition.groupBy("query").agg(max_by("shard", "score"))


def _filter_shards(shards: DataFrame, shard_ids: Iterable[int]) -> DataFrame:
    return shards.filter(f"shard IN ({', '.join(map(str, shard_ids))})")


def _collect_by_query(pairs: DataFrame, n_queries: int, default: int) -> np.ndarray:
    """Collect one block's (query, value) pairs into an array indexed by query."""
    query_indices, values = (column.to_numpy() for column in pairs.toArrow().columns)
    result = np.full(n_queries, default)
    result[query_indices] = values
    return result
