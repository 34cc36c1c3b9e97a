"""Tests that ball-tree search matches brute-force inner product search."""

import numpy as np
import pytest

from halfwave.llm import queries, search
from halfwave.llm.ball_tree import BallTree
from halfwave.llm.leaders import LOWEST_SCORE, TopKCandidates
from halfwave.llm.search import Tiling, quantize, top_inner_products, write_vector_index
from tests.llm.corpus import with_call_counter, get_physical_plan, run_sql
from tests.support import FLOAT32_MAX, INF, NAN, assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(query_vectors, vectors, k):
    hits = []
    for query_id, query in query_vectors:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        clamped = [
            (max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        ]
        top_k = sorted(clamped, key=lambda hit: (-hit[0], hit[1]))[:k]
        hits += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return hits


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (700, 5))
    matrix[::3] = 3
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors, SCHEMA).coalesce(2)
    hits_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, tiling=Tiling(18, 20, 4)
    )
    assert_rows_equal(hits_df, brute_force_top_k(vectors[::20], vectors, 7))


def test_index_is_shuffled_and_built_once_and_search_prunes_distant_shards(
    spark, monkeypatch, tmp_path
):
    rng = np.random.default_rng(2)
    centers = rng.integers(-1000, 1000, (8, 16))
    matrix = centers.repeat(400, axis=0) + rng.integers(-9, 9, (3200, 16))
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors, SCHEMA).coalesce(2)
    n_builds, n_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    monkeypatch.setattr(BallTree, "build", with_call_counter(BallTree.build, n_builds))
    monkeypatch.setattr(
        search, "_read_tree", with_call_counter(search._read_tree, n_reads)
    )
    plans, original_publish = [], search.publish

    def record_plan_and_publish(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_publish(df, *args, **kwargs)

    monkeypatch.setattr(search, "publish", record_plan_and_publish)
    tiling = Tiling(shard_size=50, block_size=4, leaf_size=8)
    index = write_vector_index(vectors_df, f"{tmp_path}/trees", tiling)
    hits_df = index.search(
        vectors_df.filter("vec_id % 200 = 0 AND vec_id < 2400"), 5, tiling=tiling
    )
    assert_rows_equal(hits_df, brute_force_top_k(vectors[:2400:200], vectors, 5))

    build_plan, _, *search_plans = plans
    assert build_plan.count("Exchange") == 1 and n_builds.value == 64
    assert len(search_plans) == 3 and n_reads.value < 3 * 64 / 2
    assert not any(
        "Exchange" in plan[plan.index("MapInArrow") :] for plan in search_plans
    )


def test_long_vector_does_not_pad_shorter_vectors(spark, tmp_path):
    vectors = [*((i, [i, 1, -i]) for i in range(500)), (500, [1] * 8192)]
    vectors_df = spark.createDataFrame(vectors, SCHEMA).coalesce(1)
    index = write_vector_index(vectors_df, f"{tmp_path}/trees")
    sizes_df = spark.read.parquet(index.path).selectExpr("length(vectors) DIV 8")
    assert_rows_equal(sizes_df, [(500 * 3,), (8192,)])
    hits_df = index.search(vectors_df.filter("vec_id > 498"), 3)
    assert_rows_equal(hits_df, brute_force_top_k(vectors[499:], vectors, 3))


def test_edge_case_vectors_have_defined_scores(spark):
    valid_vectors = [
        (1, []),
        (2, [0, 0]),
        (3, [1, -2, 3]),
        *[(4, [5])] * 2,
        (5, [2**30 + 1, 2**30 + 3]),
        (6, [2**30 + 5, -7]),
        (7, [2**63 - 1, 2**63 - 1]),
        (8, [-(2**63), 1]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_vectors, (None, [1]), (9, None), (10, [1, None])], SCHEMA
    )
    vectors_df = vectors_df.coalesce(1).selectExpr(
        "*", "1 score", "2 shard", "3 query_id", "4 rank"
    )
    hits_df = top_inner_products(vectors_df, vectors_df, 20, tiling=Tiling(leaf_size=2))
    assert_rows_equal(
        hits_df, brute_force_top_k(dict(valid_vectors).items(), valid_vectors, 20)
    )


def test_quantize_floors_components_and_drops_invalid_vectors(spark):
    rows = [(1, [0.5, -0.0001, FLOAT32_MAX]), (2, []), (3, None)]
    rows += [(4, [NAN]), (5, [-INF]), (6, [1.0, None])]
    expected = [(1, [512, -1, 2**63 - 1]), (2, [])]
    assert_rows_equal(quantize(make_df(spark, "embeddings", rows), 1024), expected)


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(1)
    centers = rng.integers(-1000, 1000, (32, 8))
    vectors = centers.repeat(128, axis=0) + rng.integers(-20, 20, (4096, 8))
    tree = BallTree.build(np.arange(4096), vectors, leaf_size=16)
    top_k = TopKCandidates(5, np.full(32, LOWEST_SCORE))
    baseline_cost = tree.search(centers, None, top_k)
    assert top_k.floors.tolist() == np.sort(centers @ vectors.T)[:, -5].tolist()
    assert (
        tree.search(centers, None, TopKCandidates(5, top_k.floors))
        < baseline_cost
        < 32 * 4096 / 3
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        top_inner_products(spark.range(0), spark.range(0), 0)


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir, "embeddings")
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir), expected)
