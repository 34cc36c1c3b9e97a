"""Spark session defaults, shared run directories, and helpers for sizing job parallelism."""

import atexit
import logging
import math
import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Tasks keep this many layers' sketches in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# 32 million floats fill a Parquet file of about 128 MB.
_MAX_VALUES_PER_TASK = 1 << 25
_MIN_VALUES_PER_TASK = 1 << 14
# Beyond this many tasks in a stage, scheduling is the bottleneck, so task size grows instead.
_MAX_TASKS = 200_000


def build_session(
    app_name: str = "halfwave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``.

    The defaults do not affect results, so the library works with any session.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Name a fresh folder for one run of ``job`` under the shared ``spark.checkpoint.dir``.

    Without that setting, a session on one machine warns and uses a temporary folder, which lasts
    until the program ends. A cluster is refused, because each executor would see a different one.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _temporary_folder()
    return f"{base_dir.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def task_count(spark: SparkSession, n_values: float) -> int:
    """Choose a task count for ``n_values`` floats, balancing core utilization and task size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_values / _MIN_VALUES_PER_TASK
    )
    return min(
        math.ceil(max(1, parallelism, n_values / _MAX_VALUES_PER_TASK)), _MAX_TASKS
    )


def salt_count(spark: SparkSession) -> int:
    """Choose the number of salt values to spread a hot key evenly across shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 8 * max(n_partitions, spark.sparkContext.defaultParallelism)


@cache
def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="halfwave-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    _log.warning(
        "spark.checkpoint.dir is not set: outputs go to %s and are removed at exit",
        temp_dir.name,
    )
    return temp_dir.name
