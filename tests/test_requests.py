"""Tests for batch processing of draw requests."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from halfwave import rectified_gaussian_vectors
from halfwave.jobs.draw import process_requests
from halfwave.operators import requests as request_operators
from halfwave.operators.packed import unpack_rows
from halfwave.operators.requests import draw_requested_blocks, draw_requested_rows
from halfwave.plans import draws
from halfwave.sources.tables import read_table
from tests.support import (
    Stop,
    assert_rows_equal,
    make_df,
    read_records,
    to_sorted_rows,
    crash_before_rename,
)


def group_matrices_by_request(rows):
    by_request = defaultdict(list)
    for request_id, row_no, dim, vector in sorted(to_sorted_rows(rows)):
        assert row_no == len(by_request[request_id]) and dim == len(vector)
        by_request[request_id].append(vector)
    return {request_id: np.array(vectors) for request_id, vectors in by_request.items()}


def assert_rectified_normal(values):
    assert np.isfinite(values).all() and not np.signbit(values).any()
    if values.size >= 1000:
        assert abs((values == 0).mean() - 0.5) < 3 / math.sqrt(values.size)
        assert abs(values.mean() - 1 / math.sqrt(2 * math.pi)) < 3.7 / math.sqrt(
            values.size
        )


def test_valid_requests_produce_complete_matrices(spark, sf_dir):
    matrices = group_matrices_by_request(draws.rectified_draw_requests(spark, sf_dir))
    requests = {
        row["request_id"]: (row["draw_key"], (row["n_rows"], row["dim"]))
        for row in read_records(sf_dir, "draw_requests")
        if (row["n_rows"] or 0) > 0 and (row["dim"] or 0) > 0
    }
    assert matrices.keys() == requests.keys()

    keyed, unkeyed = {}, [np.empty(0)]
    for request_id, (key, shape) in requests.items():
        matrix = matrices[request_id]
        assert matrix.shape == shape
        assert_rectified_normal(matrix)
        if key is None:
            unkeyed.append(matrix)
        else:
            assert (keyed.setdefault((key, shape), matrix) == matrix).all()
    assert_rectified_normal(np.concatenate(unkeyed, axis=None))


def test_only_keyed_draws_are_deterministic(spark):
    requests = make_df(
        spark, "draw_requests", [(1, 9, 9, 7), (2, 9, 9, 8), (7, 9, 9), (8, 9, 9)]
    )
    first, second = (
        group_matrices_by_request(draw_requested_rows(requests)) for _ in range(2)
    )
    assert [(first[i] == second[i]).all() for i in (1, 2, 7, 8)] == [
        True,
        True,
        False,
        False,
    ]
    assert len({matrix.tobytes() for matrix in first.values()}) == 4


@pytest.mark.parametrize("max_slices", [3, 1000])
def test_sliced_draw_matches_direct_draw_with_same_seed(spark, monkeypatch, max_slices):
    monkeypatch.setattr(request_operators, "_MAX_SLICES_PER_REQUEST", max_slices)
    rows = draw_requested_rows(make_df(spark, "draw_requests", [(1, 4001, 50, 42)]))
    assert_rows_equal(
        rows.select("row_no", "embedding"),
        rectified_gaussian_vectors(spark, 4001, 50, 42),
    )


def test_unpacked_blocks_match_row_output(spark, sf_dir):
    requests = read_table(spark, sf_dir, "draw_requests")
    block_id = xxhash64("request_id", "first_row")
    blocks = draw_requested_blocks(requests, seed=1).withColumn("matrix_id", block_id)
    rows = unpack_rows(blocks.coalesce(1)).join(blocks.drop("payload"), "matrix_id")
    unpacked = rows.select(
        "request_id", col("first_row") + col("row_no"), "dim", "embedding"
    )
    assert_rows_equal(unpacked, draw_requested_rows(requests, seed=1))
    shapes = draws.packed_draw_requests(spark, sf_dir).drop("payload")
    assert_rows_equal(shapes, blocks.drop("payload", "matrix_id"))


def test_large_request_does_not_cause_partition_skew(spark):
    requests = make_df(
        spark, "draw_requests", [(0, 200_000, 64)] + [(i, 2, 3) for i in range(1, 99)]
    )
    partition_sizes = to_sorted_rows(
        draw_requested_rows(requests).groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in partition_sizes]
    assert sum(counts) == 200_000 + 98 * 2
    assert max(counts) < 3 * sum(counts) / min(
        spark.sparkContext.defaultParallelism, 32
    )


def test_more_tasks_than_cores_does_not_affect_results(spark, monkeypatch, awkward_dir):
    requests = read_table(spark, awkward_dir, "draw_requests")
    expected = to_sorted_rows(draw_requested_rows(requests, seed=1))
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(request_operators, "task_count", lambda *_: n_tasks)
    assert_rows_equal(draw_requested_rows(requests, seed=1), expected)


@pytest.mark.parametrize("packed", [False, True])
def test_invalid_requests_are_deduplicated_and_quarantined_with_reason(
    spark, tmp_path, packed
):
    invalid = [(1, None, 3), (2, -1, 3), (3, 2, None), (4, 2, 0)]
    reasons = ["missing_n_rows", "negative_n_rows", "missing_dim", "dim_below_one"]
    requests = make_df(spark, "draw_requests", [*invalid * 2, (5, 0, 3)])
    result = process_requests(requests, str(tmp_path), packed)
    expected = [
        (*request, None, None, reason) for request, reason in zip(invalid, reasons)
    ]
    assert_rows_equal(result.quarantine, expected)
    assert result.matrices.count() == 0


def test_large_requests_pass_validation(spark):
    requests = make_df(
        spark, "draw_requests", [(1, 1, 2**26), (2, 2**50, 3), (3, 0, 2**31 - 1)]
    )
    assert request_operators.rejected_requests(requests).isEmpty()
    assert draw_requested_rows(requests).columns == [
        "request_id",
        "row_no",
        "dim",
        "embedding",
    ]


@pytest.mark.parametrize("size", [(2**62, 3), (1, 2**30)])
def test_request_exceeding_table_limits_raises_with_request_id(spark, size):
    with pytest.raises(ValueError, match="request 77 "):
        draw_requested_rows(make_df(spark, "draw_requests", [(1, 2, 3), (77, *size)]))


def test_rerun_recovers_from_crash_and_is_idempotent(spark, tmp_path, monkeypatch):
    requests = make_df(spark, "draw_requests", [(1, 40, 5), (2, -1, 5)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_before_rename(patch, "/matrices")
        process_requests(requests, str(tmp_path))
    assert not (tmp_path / "matrices").exists()

    recovered_rows = to_sorted_rows(process_requests(requests, str(tmp_path)).matrices)
    rerun = process_requests(requests, str(tmp_path))
    assert group_matrices_by_request(recovered_rows)[1].shape == (40, 5)
    assert_rows_equal(rerun.matrices, recovered_rows)
    assert rerun.quarantine.count() == 1
