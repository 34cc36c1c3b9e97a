"""Tests for the shape, distribution and reproducibility of generated Gaussian vectors."""

import math

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from halfwave import gaussian_vectors, rectified_gaussian_vectors, relu
from halfwave.functions.normal import normal_cdf
from halfwave.functions.portable import portable_weights
from halfwave.plans import draws
from halfwave.reports.draw_audit import audit_draws
from halfwave.sinks.publish import publish
from tests.support import (
    Stop,
    assert_rows_equal,
    make_df,
    hashed_matrix,
    normal_probability,
    read_records,
    to_sorted_rows,
)

RECTIFIED_MEAN = 1 / math.sqrt(2 * math.pi)
RECTIFIED_VARIANCE = 1 / 2 - 1 / (2 * math.pi)

parametrize_generators = pytest.mark.parametrize("portable", [False, True])


def collect_matrix(vectors):
    return np.array([vector for _, vector in sorted(to_sorted_rows(vectors))])


def test_defaults_generate_new_two_by_three_matrix_per_call(spark):
    first = gaussian_vectors(spark)
    second = gaussian_vectors(spark)
    assert first.schema.simpleString() == "struct<vec_id:bigint,embedding:array<float>>"
    assert (
        collect_matrix(first).shape
        == collect_matrix(rectified_gaussian_vectors(spark)).shape
        == (2, 3)
    )
    assert to_sorted_rows(first) == to_sorted_rows(first) != to_sorted_rows(second)


def test_portable_generator_matches_documented_values(spark):
    expected = np.array(
        [[-0.2720402, 0.2188383, 1.7628815], [-0.3856460, 1.4788386, -1.8415586]]
    )
    raw = collect_matrix(gaussian_vectors(spark, seed=42, portable=True))
    rectified = collect_matrix(
        rectified_gaussian_vectors(spark, seed=42, portable=True)
    )
    np.testing.assert_allclose(raw, expected, atol=1e-6)
    np.testing.assert_allclose(rectified, expected.clip(0), atol=1e-6)


def test_portable_vectors_and_weights_match_reference_formula(spark):
    expected = hashed_matrix(-3, 40, 25)
    assert (
        collect_matrix(gaussian_vectors(spark, 40, 25, -3, portable=True)) == expected
    ).all()
    assert (portable_weights(-3, range(5, 25), 40).T == expected[:, 5:]).all()


def test_default_generator_matches_reference_formula(spark):
    def reference_value(key, pos):
        state = (key ^ (pos // 2 + 1) * 0x9E3779B97F4A7C15) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        u, v = ((half + 0.5) / 2**32 for half in divmod(state ^ state >> 31, 2**32))
        return math.sqrt(-2 * math.log(u)) * (math.sin if pos % 2 else math.cos)(
            2 * math.pi * v
        )

    keys = sorted(
        to_sorted_rows(spark.range(900).selectExpr("id", "xxhash64(42L, id)"))
    )
    expected = [[reference_value(key, pos) for pos in range(33)] for _, key in keys]
    actual = collect_matrix(gaussian_vectors(spark, 900, 33, 42, num_partitions=1))
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


@parametrize_generators
def test_values_are_standard_normal(spark, portable):
    matrix = collect_matrix(gaussian_vectors(spark, 2000, 64, 42, portable=portable))
    std_error = 1 / math.sqrt(matrix.size)
    ecdf = np.arange(1, matrix.size + 1) / matrix.size
    assert abs(matrix.mean()) < 5 * std_error
    assert abs(matrix.var() - 1) < 7.1 * std_error
    assert (
        np.abs(ecdf - normal_probability(np.sort(matrix, axis=None))).max()
        < 2.7 * std_error
    )
    assert len(np.unique(matrix, axis=0)) == len(matrix)
    assert np.abs(np.corrcoef(matrix.T) - np.eye(64)).max() < 5 / math.sqrt(len(matrix))


@parametrize_generators
def test_output_depends_on_seed_but_not_partitioning(spark, portable):
    def generate(seed, num_partitions):
        return collect_matrix(
            gaussian_vectors(spark, 700, 33, seed, num_partitions, portable=portable)
        )

    assert (generate(42, 1) == generate(42, 7)).all()
    assert (generate(42, 1) != generate(43, 1)).mean() > 0.999


@parametrize_generators
def test_fused_generator_matches_gaussian_followed_by_relu(spark, portable):
    raw = gaussian_vectors(spark, 100, 9, 1, portable=portable)
    fused = rectified_gaussian_vectors(spark, 100, 9, 1, portable=portable)
    assert_rows_equal(fused, raw.withColumn("embedding", relu("embedding")))


def test_rows_wider_than_batch_share_prefix_with_narrow_rows(spark):
    wide = collect_matrix(gaussian_vectors(spark, 3, 300_000, 5, num_partitions=1))
    assert (wide[:, :10] == collect_matrix(gaussian_vectors(spark, 3, 10, 5))).all()


def test_unseeded_output_is_deterministic_across_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise Stop()

    vectors = rectified_gaussian_vectors(spark, 200, 4, num_partitions=4)
    published = publish(
        vectors.mapInArrow(fail_first_attempt, vectors.schema), f"{tmp_path}/matrix"
    )
    assert_rows_equal(published, vectors)


@parametrize_generators
def test_empty_output_preserves_schema(spark, portable):
    empty_df = gaussian_vectors(spark, 0, 3, portable=portable)
    assert empty_df.dtypes == [("vec_id", "bigint"), ("embedding", "array<float>")]
    assert empty_df.count() == 0


@pytest.mark.parametrize("draw", [gaussian_vectors, rectified_gaussian_vectors])
@pytest.mark.parametrize(
    ("argument", "value"),
    [("n_rows", -1), ("dim", 0), ("seed", 2**63), ("num_partitions", 0)],
)
def test_rejects_invalid_arguments(spark, draw, argument, value):
    with pytest.raises(ValueError, match=argument):
        draw(spark, **{argument: value})


def test_stored_matrix_equals_relu_of_generated_matrix(spark, sf_dir):
    raw = to_sorted_rows(draws.gaussian_vectors(spark, sf_dir))
    cells = {
        (i, p)
        for i in range(len(read_records(sf_dir, "embeddings")))
        for p in range(64)
    }
    assert len(raw) == len(cells) and {row[:2] for row in raw} == cells
    expected = [(vec_id, pos, max(value, 0.0)) for vec_id, pos, value in raw]
    assert_rows_equal(draws.rectified_gaussian_vectors(spark, sf_dir), expected)


@pytest.mark.parametrize(
    ("n_rows", "dim"), [(2, 64), (512, 64), (1025, 64), (3, 40_000)]
)
def test_audit_statistics_match_numpy(spark, n_rows, dim):
    def compute_stats(seed):
        x = collect_matrix(gaussian_vectors(spark, n_rows, dim, seed))
        moments = x.mean(), x.var(), (x <= 0).mean(), x.clip(0).mean(), x.clip(0).var()
        pos_corr = np.corrcoef(x[:, :-1].ravel(), x[:, 1:].ravel())[0, 1]
        row_corr = np.corrcoef(x[:-1].ravel(), x[1:].ravel())[0, 1]
        return seed, x.size, *map(float, (*moments, pos_corr, row_corr))

    seeds = [42, -(2**40)]
    assert_rows_equal(
        audit_draws(spark, n_rows, dim, seeds),
        map(compute_stats, seeds),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("n_rows", [500, 2000, 100_000])
def test_audit_statistics_match_theoretical_values(spark, n_rows):
    audits = audit_draws(spark, n_rows, 64, range(42, 52)).collect()
    std_error = 1 / math.sqrt(64 * n_rows)
    assert len({audit.raw_mean for audit in audits}) == 10
    for audit in audits:
        assert abs(audit.raw_mean) < 5 * std_error
        assert abs(audit.raw_variance - 1) < 7.1 * std_error
        assert abs(audit.zero_share - 0.5) < 2.5 * std_error
        assert abs(audit.rectified_mean - RECTIFIED_MEAN) < 3 * std_error
        assert abs(audit.rectified_variance - RECTIFIED_VARIANCE) < 3.6 * std_error
        assert max(abs(audit.pos_corr), abs(audit.row_corr)) < 6 * std_error


def test_audit_covers_ten_seeds_using_table_row_count(spark, sf_dir):
    n_rows = len(read_records(sf_dir, "embeddings"))
    expected = [(seed, 64 * n_rows) for seed in range(42, 52) if n_rows]
    assert_rows_equal(
        draws.gaussian_draw_audit(spark, sf_dir).select("seed", "n_values"), expected
    )


def test_audit_is_empty_for_single_row(spark):
    assert audit_draws(spark, 1, 64, [42]).count() == 0


def test_normal_cdf_matches_reference(spark):
    points = np.linspace(-8, 8, 321).tolist()
    df = make_df(spark, "t double", [(t,) for t in points]).withColumn(
        "p", normal_cdf(col("t"))
    )
    actual = [p for _, p in sorted(to_sorted_rows(df))]
    np.testing.assert_allclose(actual, normal_probability(points), rtol=0, atol=1e-7)
