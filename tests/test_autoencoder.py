"""Test sparse dictionary learning and reconstruction of held-out vectors."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from halfwave.learning import autoencoder, layer_shards
from halfwave.learning.autoencoder import (
    Settings,
    encode,
    learn_dictionaries,
    summarize,
)
from halfwave.learning.dictionary import Dictionary
from halfwave.plans import models
from tests.support import (
    Stop,
    assert_rows_equal,
    is_valid_vector,
    make_df,
    read_records,
    to_sorted_rows,
    crash_before_rename,
)

WIDTH = 16


def make_sparse_mixtures(n_rows, seed):
    """Generate linear combinations of two of 24 fixed atoms, scaled by 1e-30 to 1e30."""
    atoms = np.random.default_rng(0).standard_normal((24, WIDTH))
    rng = np.random.default_rng(seed)
    mixtures = (
        atoms[rng.integers(24, size=(n_rows, 2))] * rng.uniform(1, 2, (n_rows, 2, 1))
    ).sum(1)
    return (
        (mixtures * 10 ** rng.uniform(-30, 30, (n_rows, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def make_single_layer_df(spark, matrix):
    return make_df(
        spark, "layer_vectors", [(i, 1, 7, x) for i, x in enumerate(matrix.tolist())]
    )


@pytest.fixture(scope="module")
def layers(spark):
    return make_df(spark, "layers", [(7, "stem", WIDTH), (8, "head", WIDTH)])


@pytest.fixture(scope="module")
def learned(spark, layers, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dictionaries"))
    return learn_dictionaries(
        make_single_layer_df(spark, make_sparse_mixtures(5000, 1)), layers, output_dir
    )


def test_reports_every_layer_with_valid_vectors(spark, sf_dir):
    widths = {
        row["layer_id"]: row["width"]
        for row in read_records(sf_dir, "layers")
        if row["width"]
    }
    valid_keys = {
        (row["layer_id"], row["vec_id"], row["revision"])
        for row in read_records(sf_dir, "layer_vectors")
        if is_valid_vector(row["embedding"], widths.get(row["layer_id"]))
    }
    report = models.relu_sparse_autoencoder(spark, sf_dir).collect()
    counts = Counter(layer_id for layer_id, _, _ in valid_keys)
    assert_rows_equal([(row.layer_id, row.n_vectors) for row in report], counts.items())
    for row in report:
        assert row.n_features == 4 * row.width >= row.n_dead >= 0
        assert row.mean_active <= max(1, row.width // 4)
        assert row.mean_active > 0 or row.center_error == 0
        assert (
            row.n_held_out == row.n_vectors
            or 0 <= row.train_error <= 0.4 * row.center_error
        )


def test_sparse_codes_outperform_pca_with_same_number_of_components(learned):
    vectors = make_sparse_mixtures(5000, 1)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    eigenvalues = np.linalg.svd(unit_vectors, compute_uv=False) ** 2
    report = summarize(learned).first()
    assert 400 < report.n_held_out < 600
    assert (
        report.held_out_error < eigenvalues[WIDTH // 4 :].sum() / eigenvalues.sum() / 4
    )


def test_early_stopping_is_applied_per_layer(spark, layers, tmp_path):
    constant_df = make_df(
        spark, "layer_vectors", [(-i, 1, 8, [1.0] * WIDTH) for i in range(1, 50)]
    )
    vectors_df = make_single_layer_df(spark, make_sparse_mixtures(2000, 1)).union(
        constant_df
    )
    short_run, long_run = (
        learn_dictionaries(
            vectors_df, layers, str(tmp_path / str(gain)), Settings(min_gain=gain)
        )
        for gain in (10.0, 0.01)
    )
    errors = [
        summarize(run).filter("layer_id = 7").first().held_out_error
        for run in (short_run, long_run)
    ]
    assert errors[1] < 0.95 * errors[0]
    assert_rows_equal(
        *(run.dictionaries.filter("layer_id = 8") for run in (short_run, long_run))
    )


def test_large_mean_offset_leaves_few_dead_features(spark, layers, tmp_path):
    matrix = 10 + np.random.default_rng(0).standard_normal((2000, WIDTH))
    report = summarize(
        learn_dictionaries(make_single_layer_df(spark, matrix), layers, str(tmp_path))
    ).first()
    assert report.n_dead < report.n_features / 10
    assert report.held_out_error < report.center_error / 2


def test_stored_dictionaries_reconstruct_unseen_vectors_with_reported_error(
    spark, layers, learned
):
    matrix = np.vstack([make_sparse_mixtures(200, 2), np.zeros(WIDTH)])
    untrained_layer_df = make_df(spark, "layer_vectors", [(999, 1, 8, [1.0] * WIDTH)])
    codes_df = encode(
        make_single_layer_df(spark, matrix).union(untrained_layer_df),
        layers,
        learned.dictionaries,
    )
    atoms = np.array(
        [row.atom for row in learned.dictionaries.orderBy("feature").collect()]
    )

    *codes, zero_code = codes_df.orderBy("vec_id").collect()
    assert (len(codes), zero_code.features, zero_code.error) == (200, [], 0)
    assert np.mean([code.error for code in codes]) < 0.15
    for code, vector in zip(codes, matrix):
        squared_error = np.square(code.strengths @ atoms[code.features] - vector).sum()
        assert min(code.strengths) > 0
        assert squared_error / np.square(vector).sum() == pytest.approx(
            code.error, abs=1e-5
        )


def test_training_is_independent_of_held_out_vectors_and_partitioning(
    spark, layers, learned, tmp_path
):
    matrix = make_sparse_mixtures(5000, 1)
    matrix[[row.vec_id for row in learned.codes.filter("held_out").collect()]] = 1.0
    retrained = learn_dictionaries(
        make_single_layer_df(spark, matrix).repartition(5), layers, str(tmp_path)
    )
    assert_rows_equal(retrained.dictionaries, learned.dictionaries)


def test_rerun_after_crash_encodes_without_retraining(
    spark, layers, tmp_path, monkeypatch
):
    vectors_df = make_single_layer_df(spark, make_sparse_mixtures(100, 1))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_before_rename(patch, "/codes")
        learn_dictionaries(vectors_df, layers, str(tmp_path))
    monkeypatch.setattr(autoencoder, "_train", lambda *_: pytest.fail("trained again"))
    assert (
        summarize(learn_dictionaries(vectors_df, layers, str(tmp_path)))
        .first()
        .n_vectors
        == 100
    )


def test_skewed_layer_is_sharded_and_tree_aggregated(
    spark, layers, tmp_path, monkeypatch
):
    monkeypatch.setattr(layer_shards, "_MAX_VALUES_PER_SHARD", 800 * WIDTH)
    monkeypatch.setattr(autoencoder, "_MERGE_FAN_IN", 3)
    vectors_df = make_single_layer_df(spark, make_sparse_mixtures(8000, 1))
    duplicates_df = (
        vectors_df.filter("vec_id = 0")
        .withColumn("n", explode(lit([0] * 50)))
        .drop("n")
    )

    shards = layer_shards.shard_by_layer(vectors_df.union(duplicates_df), layers)
    shard_sizes = [
        count for _, count in to_sorted_rows(shards.rows.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 8000 and max(shard_sizes) < 1000

    learned = learn_dictionaries(vectors_df, layers, str(tmp_path))
    report = summarize(learned).first()
    assert report.n_features == 4 * WIDTH and report.held_out_error < 0.15


def test_tree_aggregation_averages_shards_weighted_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(autoencoder, "_MERGE_FAN_IN", 2)
    monkeypatch.setattr(autoencoder, "_MERGE_BLOCK_VALUES", 7)
    weights = np.random.default_rng(0).standard_normal((5, 6, 4), np.float32)
    n_rows = [1.0, 20.0, 3.0, 400.0, 5.0]
    shard_results = pa.concat_tables(
        Dictionary(weights[shard], 1).to_table(
            layer_id=7, lane=shard, say=n_rows[shard], gain=0.0
        )
        for shard in range(5)
    )
    averaged = autoencoder._average_dictionaries(
        spark.createDataFrame(shard_results), n_lanes=5
    ).toArrow()
    expected = np.average(weights, axis=0, weights=n_rows)
    np.testing.assert_allclose(
        Dictionary.from_table(averaged).weights, expected, atol=1e-6
    )


def test_all_zero_shards_do_not_bias_averaged_dictionary(spark, layers, tmp_path):
    matrix = np.zeros((16_000, WIDTH))
    matrix[:3] = 10 + np.random.default_rng(0).standard_normal((3, WIDTH))
    learned = learn_dictionaries(
        make_single_layer_df(spark, matrix), layers, str(tmp_path)
    )
    assert learned.codes.agg(F.max("center_error")).first()[0] < 0.05


def test_skips_shards_without_valid_vectors(spark, layers, tmp_path, monkeypatch):
    monkeypatch.setattr(layer_shards, "_SMALL_SHARD_ROWS", 1)
    rows = [(i, 1, 7, [1.0] * WIDTH if i < 8 else None) for i in range(40)]
    vectors_df = make_df(spark, "layer_vectors", rows)
    shards = layer_shards.shard_by_layer(vectors_df, layers)
    assert (
        shards.rows.select("shard").distinct().count() < shards.sizes.first().n_shards
    )

    learned = learn_dictionaries(
        vectors_df, layers, str(tmp_path), Settings(held_out_share=0)
    )
    assert (learned.dictionaries.count(), learned.codes.count()) == (4 * WIDTH + 1, 8)


def test_vectors_are_shuffled_once(spark, layers, capsys, monkeypatch):
    materialize = layer_shards.materialize_bucketed
    monkeypatch.setattr(
        layer_shards,
        materialize.__name__,
        lambda *args: args[0].explain() or materialize(*args),
    )
    shards = layer_shards.shard_by_layer(
        make_single_layer_df(spark, make_sparse_mixtures(5000, 1)), layers
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

    shards.apply(shards.widths(), lambda *_: iter(()), "n long").explain()
    downstream_plan = capsys.readouterr().out.split("FileScan")[0]
    assert "Join" in downstream_plan and "Exchange" not in downstream_plan


def test_apply_shares_model_across_shards_and_skips_layers_without_model(
    spark, layers, configure, monkeypatch
):
    monkeypatch.setattr(layer_shards, "_MAX_VALUES_PER_SHARD", 50 * WIDTH)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    vectors_df = make_single_layer_df(spark, make_sparse_mixtures(4000, 1))
    two_layer_df = vectors_df.withColumn("layer_id", expr("IF(vec_id < 3000, 7L, 8L)"))
    shards = layer_shards.shard_by_layer(two_layer_df, layers)

    def count_shard_rows(model, assigned_shards):
        yield pa.record_batch(
            {"model": [model.as_py()], "sizes": [list(map(len, assigned_shards))]}
        )

    models_df = shards.widths().filter("layer_id = 7")
    task_results = shards.apply(
        models_df, count_shard_rows, "model long, sizes array<long>"
    ).collect()
    shard_sizes = [size for row in task_results for size in row.sizes]
    assert len(task_results) <= shards.n_tasks <= 5 and {
        row.model for row in task_results
    } == {WIDTH}
    assert len(shard_sizes) == shards.sizes.filter("layer_id = 7").first().n_shards > 50
    assert sum(shard_sizes) == 3000


def test_noise_reconstruction_is_no_worse_than_top_k_coordinate_baseline(
    spark, tmp_path
):
    matrix = np.random.default_rng(0).standard_normal((700, 64))
    wide_layer_df = make_df(spark, "layers", [(7, "stem", 64)])
    learned = learn_dictionaries(
        make_single_layer_df(spark, matrix), wide_layer_df, str(tmp_path)
    )
    held_out = learned.codes.filter("held_out").collect()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    centered = (unit_vectors - unit_vectors.mean(axis=0))[
        [row.vec_id for row in held_out]
    ]
    baseline_error = np.sort(np.square(centered))[:, :-16].sum(axis=1).mean()
    assert np.mean([row.error for row in held_out]) <= 1.02 * baseline_error
