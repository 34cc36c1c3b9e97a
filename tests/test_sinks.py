"""Tests for table publishing and MergedTable."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from halfwave.sinks.merged_table import MergedTable
from halfwave.sinks.publish import is_published, publish, publish_routed
from tests.support import assert_rows_equal, make_df

SCHEMA = "key int, amount bigint"


def open_totals_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergedTable(spark, str(path), SCHEMA, sum_by_key)


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        publish(failing_df, path)
    assert not (tmp_path / "table").exists()
    assert publish(spark.range(8), path).count() == 8 and is_published(spark, path)


def test_publish_does_not_overwrite_existing_files(spark, tmp_path):
    existing_file = tmp_path / "table" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(existing_file.parent))
    with pytest.raises(FileExistsError):
        publish_routed(spark.range(1), lit("table"), ["table"], str(tmp_path))
    assert list(existing_file.parent.iterdir()) == [existing_file]


@pytest.mark.parametrize("compact_at", [None, 3])
def test_merge_is_idempotent_at_every_version(spark, tmp_path, compact_at):
    assert open_totals_table(spark, tmp_path).read().count() == 0
    for load_id in range(1, 8):
        load_df = make_df(spark, SCHEMA, [(0, 2**load_id), (load_id, 1)])
        open_totals_table(spark, tmp_path).merge(
            f"load{load_id}", load_df, compact=load_id == compact_at
        )
        open_totals_table(spark, tmp_path).merge(f"load{load_id}", load_df)
        expected = [
            (0, 2 ** (load_id + 1) - 2),
            *((key, 1) for key in range(1, load_id + 1)),
        ]
        assert_rows_equal(open_totals_table(spark, tmp_path).read(), expected)


def test_deleting_superseded_files_preserves_rows_and_idempotency(spark, tmp_path):
    load_df = make_df(spark, SCHEMA, [(0, 1)])
    for load_id in [*range(6), 0]:
        table = open_totals_table(spark, tmp_path)
        table.merge(f"load{load_id}", load_df)
        for folder in table.superseded():
            for file in Path(folder).iterdir():
                file.unlink()
    assert len({file.parent for file in tmp_path.glob("*/*")}) == 2
    assert_rows_equal(open_totals_table(spark, tmp_path).read(), [(0, 6)])


def test_concurrent_writers_are_detected(spark, tmp_path):
    load_df = make_df(spark, SCHEMA, [(0, 1)])
    writer_a = open_totals_table(spark, tmp_path)
    writer_b = open_totals_table(spark, tmp_path)
    writer_a.merge("a", load_df)
    writer_b.merge("b", load_df)
    with pytest.raises(RuntimeError, match="another writer"):
        open_totals_table(spark, tmp_path)


def test_merge_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        open_totals_table(spark, tmp_path).merge(
            "../elsewhere", make_df(spark, SCHEMA, [])
        )


def test_merge_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="columns"):
        open_totals_table(spark, tmp_path).merge(
            "a", make_df(spark, "key int, amount double", [(0, 1.5)])
        )
    assert not list(tmp_path.iterdir())
