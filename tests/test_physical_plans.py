"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from halfwave import rectified_gaussian_vectors, relu
from halfwave.operators import layers as layer_lookup
from halfwave.operators.packed import unpack_rows
from halfwave.plans import activations, draws, features, rectify
from halfwave.sources.json_lines import read_vector_lines
from halfwave.sources.tables import read_table
from tests.awkward import write_tables

PYTHON_OPERATOR_PATTERN = r"ArrowEvalPython|MapInArrow|BatchEvalPython"
SHUFFLE_PATTERN = r"\bExchange "


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition.

    Collects all columns so that Spark does not optimize away the joins under test.
    """
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("query", "n_shuffles", "n_python_steps"),
    [
        (draws.gaussian_vectors, 0, 1),
        (draws.portable_rectified_vectors, 0, 0),
        (draws.keyed_gaussian_vectors, 0, 0),
        (draws.gaussian_draw_audit, 1, 1),
        (draws.noisy_relu, 1, 1),
        (rectify.relu, 0, 0),
        (rectify.relu_sign_split, 0, 0),
        (rectify.relu_sparse_encoding, 0, 0),
        (rectify.relu_packed_matrices, 0, 1),
        (lambda *args: unpack_rows(read_table(*args, "packed_matrices")), 0, 1),
        (rectify.relu_sparse_cells, 1, 0),
        (features.gaussian_projection, 1, 1),
        (features.random_relu_features, 0, 1),
        (features.stacked_relu_signal, 2, 1),
        (activations.layer_sparsity, 1, 0),
        (activations.activation_histogram, 2, 0),
        (activations.activation_quantiles, 2, 0),
        (activations.distinct_firing_patterns, 2, 0),
        (activations.rectified_normal_fit, 2, 0),
        (activations.unit_activation_profile, 1, 0),
    ],
)
def test_shuffles_only_after_map_side_reduction(
    spark, sample_dir, plan_of, query, n_shuffles, n_python_steps
):
    plan = plan_of(query(spark, sample_dir))
    shuffle_inputs = re.findall(rf"{SHUFFLE_PATTERN}.*\n(?=(.*))", plan)
    assert len(shuffle_inputs) == n_shuffles
    assert all(re.search("Aggregate|WindowGroupLimit", node) for node in shuffle_inputs)
    assert len(re.findall(PYTHON_OPERATOR_PATTERN, plan)) == n_python_steps
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_coactivation_shuffles_only_packed_flags_and_partial_counts(
    spark, sample_dir, plan_of
):
    plan = plan_of(activations.unit_coactivation(spark, sample_dir))
    counts_node, flags_node = re.findall(rf"{SHUFFLE_PATTERN}.*\n(.*)", plan)
    assert (
        "partial_sum" in counts_node
        and "bits" in flags_node
        and "embedding" not in flags_node
    )


def test_top_activations_shuffles_only_keys_and_top_k_candidates(
    spark, sample_dir, plan_of
):
    plan = plan_of(activations.top_activations(spark, sample_dir))
    candidates_node, *key_nodes = re.findall(rf"{SHUFFLE_PATTERN}.*\n(?=(.*))", plan)
    assert (
        "WindowGroupLimit" in candidates_node
        and len(re.findall(PYTHON_OPERATOR_PATTERN, plan)) == 1
    )
    assert key_nodes and all(
        "Aggregate" in node and "embedding" not in node for node in key_nodes
    )


def test_portable_rectified_generator_is_single_projection_over_range(spark, plan_of):
    plan = plan_of(rectified_gaussian_vectors(spark, 100, 8, portable=True))
    assert re.findall(r"^\W*\d*\W*([A-Z]\w+) [\[(]", plan, re.MULTILINE) == [
        "Project",
        "Range",
    ]


def test_relu_allows_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    vectors = read_table(spark, sample_dir, "layer_vectors")
    rectified = vectors.withColumn("embedding", relu("embedding"))
    plan = plan_of(rectified.filter("revision = 2").select("embedding"))
    assert "EqualTo(revision,2)" in plan
    assert "ReadSchema: struct<revision:int,embedding:array<float>>" in plan


def test_keyed_gaussian_vectors_reads_only_vec_id(spark, sample_dir, plan_of):
    assert "struct<vec_id:bigint>" in plan_of(
        draws.keyed_gaussian_vectors(spark, sample_dir)
    )


def test_json_lines_are_parsed_once(spark, tmp_path, plan_of):
    assert plan_of(read_vector_lines(spark, str(tmp_path))).count("from_json(") == 1


def test_relu_backward_avoids_partition_skew_on_hot_key(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    gradients = [(grad_id, 5, 1, [2.0]) for grad_id in range(20_000)]
    tables = {"layer_vectors": [(5, 1, 7, [1.0])], "vector_gradients": gradients}
    result = rectify.relu_backward(spark, write_tables(tmp_path, tables))
    assert largest_partition_share(result) < 0.3


def test_small_gradient_table_prefilters_vectors_with_semi_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(rectify.relu_backward(spark, sample_dir))
    assert re.search(r"LeftSemi.*\n.*Filter.*\n.*FileScan parquet \S*embedding", plan)


def test_layer_join_avoids_partition_skew_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(layer_lookup, "MAX_BROADCAST_LAYERS", 100)
    monkeypatch.setattr(layer_lookup, "_N_BUSY_LAYERS", 10)
    layers = spark.range(1000).selectExpr("id AS layer_id", "1 AS width")
    vectors = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS layer_id"
    )
    assert (
        largest_partition_share(
            layer_lookup.with_layer_scalars(vectors, layers, "width")
        )
        < 0.15
    )
