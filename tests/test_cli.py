"""Test that each CLI command runs its job with the given input and output paths."""

import pytest

from halfwave import cli, rectified_gaussian_vectors
from halfwave.jobs.upsert import latest_vectors_table
from halfwave.plans import activations
from halfwave.sources.tables import table_path
from tests.support import assert_rows_equal, read_records

VECTOR_INPUTS = {"vectors": "layer_vectors"}
VECTOR_AND_LAYER_INPUTS = {"vectors": "layer_vectors", "layers": "layers"}
REQUEST_INPUTS = {"requests": "draw_requests"}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_draw_prints_a_two_by_three_matrix(run, capsys):
    run("draw")
    rows = [line for line in capsys.readouterr().out.splitlines() if "[" in line]
    assert [row.count(",") for row in rows] == [2, 2]


def test_draw_writes_seeded_matrix(spark, run, tmp_path):
    run("draw", rows=20, dim=5, seed=1, output=tmp_path / "matrix")
    stored_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert_rows_equal(stored_df, rectified_gaussian_vectors(spark, 20, 5, 1))


@pytest.mark.parametrize(
    ("command", "inputs", "result"),
    [
        ("serve-requests", REQUEST_INPUTS, "matrices"),
        ("load", VECTOR_AND_LAYER_INPUTS, "vectors"),
        ("quantize", VECTOR_AND_LAYER_INPUTS, "quarantine"),
        (
            "prune",
            {**VECTOR_AND_LAYER_INPUTS, "gradients": "vector_gradients"},
            "vectors",
        ),
        ("standardize", VECTOR_AND_LAYER_INPUTS, "statistics"),
        ("screen", VECTOR_AND_LAYER_INPUTS, "profiles"),
        ("stream-rectify", VECTOR_INPUTS, "vectors"),
        ("stream-requests", REQUEST_INPUTS, "matrices"),
        ("stream-sparsity", VECTOR_INPUTS, "hours/0*"),
        ("stream-units", VECTOR_AND_LAYER_INPUTS, "units/0*"),
        ("learn-dictionaries", VECTOR_AND_LAYER_INPUTS, "summary"),
    ],
)
def test_jobs_write_output_tables(
    spark, run, awkward_dir, tmp_path, command, inputs, result
):
    paths = {option: table_path(awkward_dir, table) for option, table in inputs.items()}
    run(command, **paths, output=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/{result}").count() > 0


def test_invalid_argument_exits_with_error_message(run, capsys, sample_dir, tmp_path):
    train_path = table_path(sample_dir, "labeled_vectors")
    with pytest.raises(SystemExit, match="1"):
        run("train", "network", vectors=train_path, dim=0, model=tmp_path / "model")
    assert capsys.readouterr().err == "halfwave train: dim must be at least 1, got 0\n"


def test_load_json(spark, run, tmp_path):
    (tmp_path / "lines.jsonl").write_text('{"vec_id": 5, "embedding": [0.5, -1.25]}\n')
    run("load-json", lines=tmp_path / "lines.jsonl", output=tmp_path)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/vectors"), [("ok", 5, [0.5, 0.0], None)]
    )


def test_upsert_with_compaction_leaves_one_active_parquet_directory(
    spark, run, awkward_dir, tmp_path
):
    vectors_path = table_path(awkward_dir, "layer_vectors")
    run("upsert", "--compact", vectors=vectors_path, hours=100, output=tmp_path)
    table = latest_vectors_table(spark, str(tmp_path))
    (active_dir,) = set(map(str, tmp_path.iterdir())) - set(table.superseded())
    vec_ids = {row["vec_id"] for row in read_records(awkward_dir, "layer_vectors")}
    assert table.version > 4 and spark.read.parquet(active_dir).count() == len(vec_ids)


@pytest.mark.parametrize("kind", ["regression", "classifier", "network", "factors"])
def test_trained_model_scores_unlabeled_vectors(spark, run, sample_dir, tmp_path, kind):
    train_path = table_path(sample_dir, "labeled_vectors")
    model_path = tmp_path / "model"
    run("train", kind, vectors=train_path, dim=16, model=model_path)
    run("draw", rows=10, dim=16, output=tmp_path / "new")
    run(
        "score",
        kind,
        vectors=tmp_path / "new",
        model=model_path,
        output=tmp_path / "scored",
    )
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert len(scored_df.columns) > 2 and scored_df.dropna().count() == 10


def test_query_runs_predefined_query_by_name(spark, run, sample_dir, tmp_path):
    run("query", "activation_histogram", tables=sample_dir, output=tmp_path / "bins")
    expected_df = activations.activation_histogram(spark, sample_dir)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bins"), expected_df)
