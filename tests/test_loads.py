"""Tests for validated loads, JSON loads and upserts, including crash recovery and reruns."""

import itertools
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from halfwave.jobs.load import load_validated, load_json, load_packed
from halfwave.jobs.upsert import latest_vectors_table, upsert_by_arrival, upsert_load
from halfwave.sources.tables import SchemaMismatchError
from tests.support import (
    INF,
    NAN,
    Stop,
    assert_rows_equal,
    timestamp_at,
    make_df,
    crash_before_rename,
)

ROWS_WITH_EXPECTED_STATUS = [
    ((1, 1, 7, [-1.0, 2.0]), "ok"),
    ((1, 2, None, None), "unknown_layer"),
    ((2, 1, 8, [-1.0, 2.0]), "unknown_layer"),
    ((3, 1, 7, None), "no_vector"),
    ((4, 1, 7, [NAN]), "wrong_width"),
    ((5, 1, 7, [-0.0, -INF]), "not_finite"),
    ((6, 1, 7, [-3.0, None]), "not_finite"),
]

VALID_LINES = {
    '{"vec_id": 1, "embedding": [0.5, -1.25, 3, 2e1, -0.0]}': (
        1,
        [0.5, 0.0, 3.0, 20.0, 0.0],
    ),
    '\t{"note":"größe \\"+INF\\"","embedding":[],"vec_id":-2} ': (-2, []),
    '{"vec_id": 3, "embedding": [NaN, Infinity, -Infinity, null]}': (
        3,
        [NAN, INF, 0.0, None],
    ),
    '{"vec_id": 4, "embedding": [1e99, 1e-99], "VEC_ID": "x", "more": [{}]}': (
        4,
        [INF, 0.0],
    ),
    '{"vec_id": 5, "embedding": [1.00000005960464477539062500001]}': (5, [1 + 2**-23]),
    '{"vec_id": 6, "embedding": [1], "_corrupt_record": "x"}': (6, [1.0]),
    '{"vec_id": 9223372036854775807, "embedding": [16777217]}': (2**63 - 1, [2.0**24]),
    '{"I": "' + '\\"' * 50_000 + '", "vec_id": 8, "embedding": [1]}': (8, [1.0]),
    f'{{"vec_id": 9, "embedding": [{2**24 + 1}.{"0" * 1200}1, null, NaN]}}': (
        9,
        [2.0**24 + 2, None, NAN],
    ),
    f'{{"vec_id": 10, "embedding": [-1], "digits": {"7" * 5000}}}': (10, [0.0]),
    f'{{"vec_id": 11, "embedding": [], "deep": {"[" * 30_000}"]"{"]" * 30_000}}}': (
        11,
        [],
    ),
}
# Synthetic, intentionally malformed records.
INVALID_LINES = [
    "not json at all",
    "null",
    'null,"record":{"vec_id":1,"embedding":[1]}',
    f'{{"vec_id": {"7" * 1200}, "embedding": [1]}}',
    f'{{"vec_id": 1, "embedding": [{"7" * 1200}, true]}}',
    f'{{"vec_id": 1, "embedding": [], "deep": {"[" * 2000}1 2{"]" * 2000}}}',
    "\x0c",
    '  {"vec_id": 1, "embedding": [0.5, ',
    '{"vec_id": 1, "embedding": [0.5]',
    '[{"vec_id": 1, "embedding": [1]}]',
    '{"vec_id": 1, "embedding": [1]}{"vec_id": 2, "embedding": [2]}',
    '{"vec_id": 1, "embedding": [1]}}',
    "{'vec_id': 1, 'embedding': [1]}",
    '{"VEC_ID": 1, "Embedding": [1]}',
    '{"vec_id": 1}',
    '{"vec_id": null, "embedding": [1]}',
    '{"vec_id": 1, "embedding": null}',
    '{"vec_id": "row-1", "embedding": [1]}',
    '{"vec_id": 9223372036854775808, "embedding": [1]}',
    '{"vec_id": 1, "embedding": 1}',
    '{"vec_id": 1, "embedding": [[1]]}',
    '{"vec_id": 1, "embedding": [1, "n/a"]}',
    '{"vec_id": 1, "embedding": [true]}',
    '{"vec_id": 1, "embedding": [-INF]}',
    '{"vec_id": 1, "embedding": [+Infinity]}',
]

LOAD_BATCHES = {
    "a": [
        (1, 2, 7, [-1.0, 1.0], None, timestamp_at(0)),
        (2, 1, 7, [5.0], None, timestamp_at(1)),
    ],
    "b": [
        (1, 1, 7, [9.0], None, timestamp_at(25)),
        (3, 1, None, [NAN, None], None, timestamp_at(26)),
    ]
    * 2,
    "c": [
        (2, 4, 8, None, None, timestamp_at(49)),
        (4, 1, 8, [], None, timestamp_at(50)),
    ],
}
EXPECTED_LATEST_ROWS = [
    (1, 2, 7, timestamp_at(0), [0.0, 1.0]),
    (2, 4, 8, timestamp_at(49), None),
    (3, 1, None, timestamp_at(26), [NAN, None]),
    (4, 1, 8, timestamp_at(50), []),
]


@pytest.fixture
def deliveries(spark):
    return make_df(
        spark,
        "layer_vectors",
        [(*row, None, timestamp_at(0)) for row, _ in ROWS_WITH_EXPECTED_STATUS] * 2,
    )


@pytest.fixture
def layers(spark):
    return make_df(spark, "layers", [(7, "stem", 2, None)])


def assert_loaded(spark, output_dir):
    expected_quarantine = [
        (*row, None, timestamp_at(0), status)
        for row, status in ROWS_WITH_EXPECTED_STATUS[1:]
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/vectors"),
        [(1, 1, 7, [0.0, 2.0], None, timestamp_at(0), "ok")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine"), expected_quarantine
    )


def test_each_revision_is_rectified_or_quarantined_unchanged(
    spark, deliveries, layers, tmp_path
):
    load_validated(deliveries, layers, str(tmp_path))
    assert_loaded(spark, tmp_path)


@pytest.mark.parametrize("stop_at", ["/vectors", "/quarantine"])
def test_reruns_after_crash_are_idempotent(
    spark, deliveries, layers, tmp_path, monkeypatch, stop_at
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_before_rename(patch, stop_at)
        load_validated(deliveries, layers, str(tmp_path))
    for _ in range(2):
        load_validated(deliveries, layers, str(tmp_path))
        assert_loaded(spark, tmp_path)


def test_empty_quarantine_table_is_readable(spark, deliveries, layers, tmp_path):
    result = load_validated(
        deliveries.filter("vec_id = 1 AND revision = 1"), layers, str(tmp_path)
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine.dtypes == result.vectors.dtypes and quarantine.count() == 0


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("produced_at"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("embedding", col("embedding").cast("array<double>")),
    ],
    ids=["missing", "extra", "retyped"],
)
def test_rejects_schema_mismatch_before_writing(deliveries, layers, tmp_path, change):
    with pytest.raises(SchemaMismatchError):
        load_validated(change(deliveries), layers, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_json_lines_are_rectified_or_quarantined_unchanged(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, line_ending in [("unix.jsonl", "\n"), ("windows.jsonl", "\r\n")]:
        (input_dir / name).write_bytes(
            line_ending.join([*VALID_LINES, "", " \t", *INVALID_LINES]).encode()
        )
    result = load_json(spark, str(input_dir), f"{tmp_path}/loaded")
    assert_rows_equal(
        result.vectors, [("ok", *vector, None) for vector in VALID_LINES.values()] * 2
    )
    assert_rows_equal(
        result.quarantine, [("bad", None, None, line) for line in INVALID_LINES] * 2
    )


def test_malformed_packed_matrices_are_quarantined_with_reason(spark, tmp_path):
    matrices = [(1, 1, 2, bytes(8)), (2, 1, 2, bytes(7)), (3, None, 2, b"")]
    result = load_packed(make_df(spark, "packed_matrices", matrices), str(tmp_path))
    assert_rows_equal(result.vectors, [(1, 0, [0.0, 0.0])])
    assert_rows_equal(
        result.quarantine, [(*matrices[1], "bad_payload"), (*matrices[2], "bad_shape")]
    )


def test_read_after_small_upsert_avoids_shuffle(spark, tmp_path, capsys):
    table = latest_vectors_table(spark, str(tmp_path))
    for name, batch in LOAD_BATCHES.items():
        upsert_load(
            table, name, make_df(spark, "layer_vectors", [*batch, LOAD_BATCHES["a"][0]])
        )
    df = table.read()
    df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(df, EXPECTED_LATEST_ROWS)


@pytest.mark.parametrize("order", ["abc", "cba", "bcab"])
def test_upsert_keeps_highest_revision_regardless_of_batch_order(
    spark, tmp_path, order
):
    table = latest_vectors_table(spark, str(tmp_path))
    for index, name in enumerate(order):
        upsert_load(
            table, f"{name}{index}", make_df(spark, "layer_vectors", LOAD_BATCHES[name])
        )
    assert_rows_equal(table.read(), EXPECTED_LATEST_ROWS)


def test_upsert_resumes_from_first_uncommitted_batch(spark, tmp_path, monkeypatch):
    vectors = make_df(spark, "layer_vectors", itertools.chain(*LOAD_BATCHES.values()))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_before_rename(patch, "-00000002-")
        upsert_by_arrival(vectors, str(tmp_path))
    table_after_crash = latest_vectors_table(spark, str(tmp_path))
    assert_rows_equal(
        table_after_crash.read(),
        [EXPECTED_LATEST_ROWS[0], (2, 1, 7, timestamp_at(1), [5.0])],
    )

    for _ in range(2):
        assert_rows_equal(
            upsert_by_arrival(vectors, str(tmp_path)), EXPECTED_LATEST_ROWS
        )
        assert latest_vectors_table(spark, str(tmp_path)).version == 3


def test_upsert_reprocesses_period_with_new_rows(spark, tmp_path):
    year = timedelta(days=365)
    upsert_by_arrival(
        make_df(spark, "layer_vectors", LOAD_BATCHES["a"]), str(tmp_path), year
    )
    all_vectors = make_df(
        spark, "layer_vectors", itertools.chain(*LOAD_BATCHES.values())
    )
    assert_rows_equal(
        upsert_by_arrival(all_vectors, str(tmp_path), year), EXPECTED_LATEST_ROWS
    )


def test_upsert_merges_different_rows_with_same_period_and_row_count(spark, tmp_path):
    for vec_id in (1, 2):
        batch = make_df(
            spark, "layer_vectors", [(vec_id, 1, 7, [1.0], None, timestamp_at(0))] * 2
        )
        result = upsert_by_arrival(batch, str(tmp_path))
    assert_rows_equal(result.select("vec_id"), [(1,), (2,)])


def test_compaction_runs_without_new_data(spark, tmp_path):
    vectors = make_df(spark, "layer_vectors", itertools.chain(*LOAD_BATCHES.values()))
    for compact in (False, True, True):
        upsert_by_arrival(vectors, str(tmp_path), compact=compact)
    assert latest_vectors_table(spark, str(tmp_path)).version == 4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/00000001-00000004-compaction3"),
        EXPECTED_LATEST_ROWS,
    )


def test_upsert_rejects_null_received_at(spark, tmp_path):
    with pytest.raises(ValueError, match="received_at"):
        upsert_by_arrival(
            make_df(spark, "layer_vectors", [*LOAD_BATCHES["a"], (9, 1)]), str(tmp_path)
        )
