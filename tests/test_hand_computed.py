"""Tests that compare query results with hand-computed values on small inputs."""

import pytest
from pyspark.sql.functions import col

from halfwave.jobs.prune import prune_units
from halfwave.jobs.quantize import decode, store_quantized
from halfwave.plans import activations, streams
from tests.awkward import write_tables
from tests.support import INF, NAN, assert_rows_equal, timestamp_at, make_df

LAYERS = [(1, "stem", 4), (2, "unused", 3), (3, None, 1)]
VECTORS = [
    (1, 1, 1, [0.25, -1.0, 8.0, 0.0], timestamp_at(0), timestamp_at(5)),
    (2, 1, 1, [0.375, -0.0, -2.0, 8.5], timestamp_at(0.9999), timestamp_at(5)),
    (3, 1, 1, [0.5, -INF, 1.0, NAN], timestamp_at(1), timestamp_at(5)),
    (4, 1, 1, [7.75], None, timestamp_at(5)),
    (5, 1, 3, None, timestamp_at(1), timestamp_at(5)),
    (6, 1, None, [None, INF], timestamp_at(1), timestamp_at(5)),
]
SUM_OF_SQUARES = 0.0625 + 64 + 0.140625 + 72.25 + 0.25 + 1 + 60.0625
EXPECTED = {
    activations.layer_sparsity: [
        (1, "stem", 4, 11, 2, 4 / 11, 26.375 / 11, SUM_OF_SQUARES / 11),
        (2, "unused", 0, 0, 0, None, None, None),
        (3, None, 1, 0, 0, None, None, None),
    ],
    activations.activation_histogram: [
        (1, bin_no, n, n / 11)
        for bin_no, n in {0: 4, 1: 1, 2: 2, 4: 1, 31: 1, 32: 1, 33: 1}.items()
    ],
    activations.unit_activation_profile: [
        (1, 0, 3, 3, 0.375, 0.5, "always_on"),
        (1, 1, 2, 0, 0.0, 0.0, "dead"),
        (1, 2, 3, 2, 3.0, 8.0, "mixed"),
        (1, 3, 2, 1, 4.25, 8.5, "mixed"),
    ],
    activations.unit_coactivation: [(1, 0, 2, 2, 3, 2 / 3), (1, 0, 3, 1, 3, 1 / 3)],
    streams.stream_sparsity_hourly: [
        (1, timestamp_at(0), 2, 8, 4, 0, 8.5),
        (1, timestamp_at(1), 1, 2, 0, 2, 1.0),
        (3, timestamp_at(1), 1, 0, 0, 0, None),
    ],
    streams.stream_relu: [
        (1, 1, 1, timestamp_at(0), [0.25, 0.0, 8.0, 0.0]),
        (2, 1, 1, timestamp_at(0.9999), [0.375, 0.0, 0.0, 8.5]),
        (3, 1, 1, timestamp_at(1), [0.5, 0.0, 1.0, NAN]),
        (4, 1, 1, None, [7.75]),
        (5, 1, 3, timestamp_at(1), None),
        (6, 1, None, timestamp_at(1), [None, INF]),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_values(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, {"layers": LAYERS, "layer_vectors": VECTORS})
    assert_rows_equal(query(spark, data_dir), EXPECTED[query], tolerance=1e-12)


def test_quantization_range_clips_top_one_in_a_thousand_values(spark, tmp_path):
    rows = [
        *[(1, 1, 1, [1.0] * 996 + [3.0, 509.0, 510.0, 512.0, -7.0])] * 2,
        (2, 1, 2, [1.0] * 998 + [510.0]),
        (3, 1, 3, [-1.0]),
        (4, 1, 3, [NAN]),
    ]
    layers = make_df(spark, "layers", [(1, None, 1001), (2, None, 999), (3, None, 1)])
    store = store_quantized(
        make_df(spark, "layer_vectors", rows), layers, str(tmp_path)
    )
    expected = [
        (
            1,
            1,
            1,
            510.0,
            bytes([1] * 996 + [2, 255, 255, 255, 0]),
            1,
            996.0 + 1 + 1 + 4,
        ),
        (2, 1, 2, 510.0, bytes([1] * 998 + [255]), 0, 998.0),
        (3, 1, 3, 0.0, bytes(1), 0, 0.0),
    ]
    assert_rows_equal(store.vectors, expected)
    assert_rows_equal(store.ranges, [(1, 510.0), (2, 510.0), (3, 0.0)])
    assert_rows_equal(store.quarantine.select("vec_id", "status"), [(4, "not_finite")])
    decoded = store.vectors.filter("vec_id = 1").select(
        decode(col("payload"), col("range_max"))
    )
    assert decoded.first()[0][995:] == [2.0, 4.0, 510.0, 510.0, 510.0, 0.0]


def test_decode_scales_every_byte_to_quantization_range(spark):
    rows = [
        (1, bytes(range(256)), 510.0),
        (2, None, 1.0),
        (3, b"", 1.0),
        (4, b"\x07", None),
    ]
    encoded = make_df(
        spark, "id int, payload binary, top double", [*rows, (5, b"\xff\x00", 3.0)]
    )
    decoded = encoded.coalesce(1).select("id", decode(col("payload"), col("top")))
    doubled = [2.0 * byte for byte in range(256)]
    assert_rows_equal(
        decoded, [(1, doubled), (2, None), (3, []), (4, None), (5, [3.0, 0.0])]
    )


def test_pruning_keeps_units_until_cumulative_importance_threshold(spark, tmp_path):
    vectors = [
        *[(1, 1, 1, [1.0, -5.0, 33.0, 0.5])] * 2,
        (2, 1, 1, [-1.0] * 4),
        (3, 1, 3, [2.0]),
    ]
    gradients = [
        *[(1, 1, 1, [1.0, 9.0, -2.0, 1.0])] * 2,
        (2, 1, 1, [-1.0, 9.0, 1.0, 0.0]),
        (3, 1, 1, [NAN, 1.0, 1.0, 1.0]),
        (4, 1, 1, [1.0]),
        (5, 1, 2, [1.0] * 4),
    ]
    tables = {"layer_vectors": vectors, "vector_gradients": gradients, "layers": LAYERS}
    pruned = prune_units(
        *(make_df(spark, *table) for table in tables.items()), str(tmp_path)
    )
    expected = [
        (1, 0, 2, 2.0, 2, True),
        (1, 1, 2, 0.0, 4, False),
        (1, 2, 2, 99.0, 1, True),
        (1, 3, 2, 0.5, 3, False),
        (3, 0, 0, 0.0, 1, True),
    ]
    assert_rows_equal(pruned.ranking, expected)
    assert_rows_equal(pruned.positions, [(1, [0, 2]), (3, [0])])
    assert_rows_equal(
        pruned.vectors,
        [(1, 1, 1, [1.0, 33.0]), (2, 1, 1, [0.0, 0.0]), (3, 1, 3, [2.0])],
    )
