"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from halfwave.operators.requests import draw_requested_rows
from halfwave.plans import streams
from halfwave.sources.tables import read_stream, read_table
from halfwave.streaming import requests as serving
from halfwave.streaming.rectify import read_rectified, start_rectifying
from halfwave.streaming.requests import read_matrices, read_receipts, start_serving
from halfwave.streaming.silent_units import read_unit_states, start_unit_tracking
from halfwave.streaming.sparsity import read_hourly_sparsity, start_hourly_sparsity
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    append_parquet_file,
    make_df,
    read_records,
    to_sorted_rows,
    crash_before_rename,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def stream_one_file_per_batch(spark, input_dir, table):
    return read_stream(spark, str(input_dir), table, max_batch_bytes=1)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the output is written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "read", "in_one_batch"),
    [
        (start_rectifying, read_rectified, streams.stream_relu),
        (start_hourly_sparsity, read_hourly_sparsity, streams.stream_sparsity_hourly),
        (start_unit_tracking, read_unit_states, streams.stream_silent_units),
    ],
)
def test_batching_and_replays_do_not_affect_results(
    spark, awkward_dir, inbox, output, start, read, in_one_batch
):
    rows = [tuple(row.values()) for row in read_records(awkward_dir, "layer_vectors")]
    static_dfs = (
        [read_table(spark, awkward_dir, "layers")]
        if start is start_unit_tracking
        else []
    )
    for batches in ([rows[300:], []], [rows[:1], rows[1:50], rows[50:300]], []):
        for batch in batches:
            append_parquet_file(inbox, "layer_vectors", batch)
        start(
            stream_one_file_per_batch(spark, inbox, "layer_vectors"),
            *static_dfs,
            str(output),
        ).awaitTermination()
        delete_last_commit(output)
    assert_rows_equal(read(spark, str(output)), in_one_batch(spark, awkward_dir))


def test_running_stream_updates_unit_states(spark, inbox, output):
    layers = make_df(spark, "layers", [(7, "stem", 3, None)])
    inbox.mkdir()
    vectors = read_stream(spark, str(inbox), "layer_vectors")
    query = start_unit_tracking(
        vectors, layers, str(output), interval="100 milliseconds"
    )

    def ingest_and_get_silent_flags(vector, hours):
        append_parquet_file(
            inbox,
            "layer_vectors",
            [(1, 1, 7, vector, timestamp_at(hours), timestamp_at(99))],
        )
        query.processAllAvailable()
        return [
            state[-1] for state in to_sorted_rows(read_unit_states(spark, str(output)))
        ]

    try:
        assert ingest_and_get_silent_flags([1.0, 1.0, 0.0], 12) == [False, False, True]
        assert ingest_and_get_silent_flags([0.0, 1.0, 0.0], 35.999) == [
            False,
            False,
            True,
        ]
        assert ingest_and_get_silent_flags([0.0, 0.0, 0.0], 36) == [True, False, True]
        assert ingest_and_get_silent_flags([1.0, 0.0, 1.0], 13) == [False, False, False]
    finally:
        query.stop()


def test_stream_fails_on_file_with_wrong_schema(spark, inbox, output):
    append_parquet_file(inbox, "draw_requests", [(1, 2, 3)])
    for start in (start_rectifying, start_hourly_sparsity):
        query = start(
            stream_one_file_per_batch(spark, inbox, "layer_vectors"),
            str(output / start.__name__),
        )
        with pytest.raises(StreamingQueryException, match="vec_id is missing"):
            query.awaitTermination()


def test_every_request_gets_one_receipt(spark, sf_dir):
    expected = {}
    for row in read_records(sf_dir, "draw_requests"):
        n_rows, dim = row["n_rows"], row["dim"]
        is_valid = n_rows is not None and dim is not None and n_rows >= 0 and dim >= 1
        expected[row["request_id"]] = (
            ("drawn", n_rows * dim) if is_valid else ("refused", 0)
        )

    receipts = to_sorted_rows(streams.stream_draw_requests(spark, sf_dir))
    assert_rows_equal(
        [row[:3] for row in receipts], [(key, *rest) for key, rest in expected.items()]
    )
    for *_, n_values, n_zero in receipts:
        assert abs(n_zero - n_values / 2) <= 3.5 * n_values**0.5


@pytest.mark.parametrize("stop_at", ["/matrices/batch=1", "-batch1"])
def test_matrices_are_written_exactly_once_across_restarts(
    spark, inbox, output, monkeypatch, stop_at
):
    def process_available():
        start_serving(
            stream_one_file_per_batch(spark, inbox, "draw_requests"), str(output)
        ).awaitTermination()

    keyed = (1, 30, 4, 9)
    unkeyed = (5, 30, 4)
    invalid = (9, -1, 4)
    new_request = (3, 20, 2)
    append_parquet_file(inbox, "draw_requests", [keyed, unkeyed, unkeyed, invalid])
    process_available()
    append_parquet_file(inbox, "draw_requests", [unkeyed, invalid, new_request])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_before_rename(patch, stop_at)
        process_available()
    before_restart = to_sorted_rows(read_matrices(spark, str(output)))

    append_parquet_file(inbox, "draw_requests", [keyed, new_request])
    append_parquet_file(inbox, "draw_requests", [])
    process_available()
    delete_last_commit(output)
    process_available()

    stored = to_sorted_rows(read_matrices(spark, str(output)))
    assert len(stored) == 80 and all(row in stored for row in before_restart)
    assert_rows_equal(
        stored[:30], draw_requested_rows(make_df(spark, "draw_requests", [keyed]))
    )
    drawn_receipts = [
        (
            request_id,
            "drawn",
            size,
            sum(row[3].count(0) for row in stored if row[0] == request_id),
        )
        for request_id, size in [(1, 120), (3, 40), (5, 120)]
    ]
    assert_rows_equal(
        read_receipts(spark, str(output)), [*drawn_receipts, (9, "refused", 0, 0)]
    )


def test_late_duplicate_matches_only_its_own_receipt_file(spark, configure, output):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = spark.range(80_000).selectExpr(
        "id request_id", "'drawn' status", "0L n_values"
    )
    receipts = serving._receipts_table(spark, str(output))
    receipts.merge("history", history.selectExpr("*", "0L n_zero").repartition(5))

    ids = [3, *range(79_900, 80_100)]
    predicate = serving._id_range_predicate(
        make_df(spark, "draw_requests", [(key,) for key in ids])
    )
    matched = (
        receipts.read()
        .filter(predicate)
        .select("request_id", "_metadata.file_name")
        .collect()
    )
    assert sorted(row.request_id for row in matched) == ids[:101]
    assert (
        len({row.file_name for row in matched}) == 2 < len(receipts.read().inputFiles())
    )
