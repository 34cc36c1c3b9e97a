"""Small synthetic tables with a much higher proportion of edge cases than real data."""

import random
import struct
from datetime import UTC, datetime

from tests.support import (
    FLOAT32_MAX,
    INF,
    NAN,
    FLOAT32_MIN_SUBNORMAL,
    timestamp_at,
    append_parquet_file,
)

_EDGE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    FLOAT32_MIN_SUBNORMAL,
    -FLOAT32_MIN_SUBNORMAL,
    0.25,
    8.0,
    8.000001,
    -1.0,
]
_LAYER_WIDTHS = {-5: 1, 0: 3, 1: 4, 2: 70, 3: 0, 4: 2, 5: 2, 2**40: 300}
_N_FILES = 3


def write_tables(base_dir, tables):
    """Write each table as multiple files so that it is read by multiple tasks."""
    for name, rows in tables.items():
        for file_index in range(_N_FILES):
            append_parquet_file(
                base_dir / f"{name}.parquet", name, rows[file_index::_N_FILES]
            )
    return str(base_dir)


def tables():
    rng = random.Random(7)
    vectors = _make_layer_vectors(rng)
    return {
        "embeddings": [
            (7 * i - 300, _random_possibly_invalid_vector(rng, 64)) for i in range(150)
        ],
        "layers": _make_layers(),
        "layer_vectors": vectors,
        "vector_gradients": _make_gradients(rng, vectors),
        "draw_requests": _make_requests(rng),
        "packed_matrices": _make_packed_matrices(rng),
        "sparse_cells": _make_sparse_cells(rng),
        "labeled_vectors": _make_labeled_vectors(rng),
    }


def _random_vector(rng, length):
    edge_case_rate = rng.choice([0, 0, 0, 0.05, 0.5])
    samples = (round(rng.gauss(0, 2) * 8) / 8 for _ in range(length))
    return [
        rng.choice(_EDGE_VALUES) if rng.random() < edge_case_rate else x
        for x in samples
    ]


def _random_possibly_invalid_vector(rng, length):
    if rng.random() < 0.8:
        return _random_vector(rng, length)
    wrong_length_vectors = [
        _random_vector(rng, length + 1),
        _random_vector(rng, length // 2),
    ]
    return rng.choice([None, [], [0.0] * length, [NAN] * length, *wrong_length_vectors])


def _make_layers():
    names = ["stem", None, "Größe", "stem", "", "unused", "broken", "wide"]
    noise_stds = [0.5, None, 2.0, -1.0, 1.0, 0.0, NAN, INF]
    return list(zip(_LAYER_WIDTHS, names, _LAYER_WIDTHS.values(), noise_stds))


def _make_layer_vectors(rng):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    rows = [
        (2**63 - 1, 1, 0, [FLOAT32_MAX, -1.0, FLOAT32_MAX], before_epoch, before_epoch),
        (-(2**63), 2**31 - 1, 5, [NAN, None], timestamp_at(1), timestamp_at(1)),
    ]
    for vec_id in range(-40, 200):
        layer_ids = [-5, 0, 0, 0, 1, 1, 1, 2, 3, 99, None] if vec_id % 40 else [2**40]
        for revision in rng.sample(range(1, 9), rng.choice([1, 1, 2, 3])):
            layer_id = rng.choice(layer_ids)
            vector = _random_possibly_invalid_vector(
                rng, _LAYER_WIDTHS.get(layer_id, 5)
            )
            produced_at = rng.choice(
                [
                    None,
                    timestamp_at(rng.randrange(60)),
                    timestamp_at(rng.uniform(0, 60)),
                ]
            )
            row = (
                vec_id,
                revision,
                layer_id,
                vector,
                produced_at,
                timestamp_at(rng.uniform(0, 300)),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    hot_key_rows = [
        (1000, 1, 1, [1.5, -1.5, 0.0, 2.0], timestamp_at(2), timestamp_at(2))
    ] * (len(rows) // 2)
    return rng.sample(rows + hot_key_rows, len(rows) + len(hot_key_rows))


def _make_gradients(rng, vectors):
    rows = []
    for grad_id in range(300):
        vec_id, revision, _, vector, *_ = rng.choice(vectors)
        key = rng.choice(
            [(vec_id, revision)] * 8 + [(None, 1), (vec_id, None), (vec_id, 77)]
        )
        rows += [
            (grad_id, *key, _random_possibly_invalid_vector(rng, len(vector or [])))
        ] * rng.choice([1, 1, 3])
    return rows


def _make_requests(rng):
    rows = [(-1, 3000, 40, None, timestamp_at(0))] * 5 + [
        (-2, 2, 70_000, 5, None),
        (-3, 0, 2**31 - 1, 5),
    ]
    for request_id in range(80):
        shape = rng.choice([None, -1, 0, 2, 2, 2, 30]), rng.choice(
            [None, -4, 0, 1, 3, 3, 50]
        )
        key = rng.choice([None, None, 0, 1, -(2**63)])
        rows += [
            (request_id, *shape, key, rng.choice([None, timestamp_at(1)]))
        ] * rng.choice([1, 1, 2])
    return rows


def _make_packed_matrices(rng):
    signalling_nans = bytes.fromhex("0100807f" "010080ff")
    shapes_and_payloads = [
        (1, 2, signalling_nans),
        (0, 5, b""),
        (0, 5, None),
        (0, 0, b""),
        (None, 1, bytes(4)),
        (1, None, bytes(4)),
        (-1, -1, bytes(4)),
        (1, 1, bytes(5)),
        (1, 1, struct.pack("<d", 1.5)),
        (2**30, 4, b""),
        (2**30 + 1, 1, bytes(4)),
        (2**31 - 1, 2**31 - 1, bytes(4)),
    ]
    for n_rows in range(1, 30):
        values = [NAN if x is None else x for x in _random_vector(rng, 3 * n_rows)]
        shapes_and_payloads.append(
            (n_rows, 3, struct.pack(f"<{len(values)}f", *values))
        )
    rng.shuffle(shapes_and_payloads)
    return [
        (matrix_id, *matrix) for matrix_id, matrix in enumerate(shapes_and_payloads)
    ]


def _make_sparse_cells(rng):
    values = [1.5, -1.5, 0.25, -0.25, 3.0] * 4 + [None, NAN, INF, -INF, 0.0, -0.0]
    coordinates = [None, -1, *range(8)]
    return [(9, 2**40, 0, FLOAT32_MAX)] * 2 + [
        (
            rng.randrange(3),
            rng.choice(coordinates),
            rng.choice(coordinates),
            rng.choice(values),
        )
        for _ in range(700)
    ]


def _make_labeled_vectors(rng):
    return [
        (
            3 * i - 100,
            _random_possibly_invalid_vector(rng, 16),
            rng.choice([None, -7, -7, 0, 2**31 - 1]),
            rng.choice([None, NAN, INF] + [rng.gauss(20, 3)] * 9),
            rng.random() < 0.2,
        )
        for i in range(300)
    ]
