"""Tests for session defaults, task counts and run output folders."""

from types import SimpleNamespace

import pytest

from halfwave import session
from halfwave.session import new_run_folder, task_count


def test_defaults_apply_only_to_unset_config_keys(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert (
        spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
        == "1024"
    )


def test_task_count_uses_available_cores_and_is_capped():
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=1000))
    counts = [
        task_count(fake_spark, n_values) for n_values in (0, 6, 10**9, 2**40, 10**15)
    ]
    assert counts == [1, 1, 1000, 2**15, 200_000]


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_mode_without_checkpoint_dir_warns_and_uses_temp_folder(caplog):
    session._temporary_folder.cache_clear()
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = new_run_folder(SimpleNamespace(conf={}, sparkContext=context), "job")
    assert folder.rpartition("/")[0] in caplog.text and "removed at exit" in caplog.text
