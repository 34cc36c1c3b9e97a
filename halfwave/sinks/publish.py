"""Atomic table writes.

Rows are written to a hidden staging directory, which is renamed once every task has finished. An
interrupted write is invisible to readers, and no existing path is ever overwritten or removed. Like
Spark's streaming checkpoints, this requires a file system with atomic directory renames.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from halfwave import files
from halfwave.session import new_run_folder

_log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for float and double arrays.

    Floats rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
    """
    vector_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype in ("array<float>", "array<double>")
    )
    return {
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in vector_cols
    }


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at ``path``."""
    return files.exists(spark, f"{path}/{_SUCCESS_MARKER}")


def publish(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str | int | bool] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as a new Parquet table with the given writer ``options``, and return it."""
    spark = rows.sparkSession
    files.require_path_absent(spark, path)
    staging_dir = _staging_folder(posixpath.dirname(path.rstrip("/")))
    writer = rows.write.options(**{**parquet_options(rows), **(options or {})})
    writer.parquet(staging_dir, partitionBy=list(partition_by) or None)
    _commit_staged_table(spark, staging_dir, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint directory and read it back.

    This truncates its lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    with releasing_shuffles(rows.sparkSession):
        return publish(rows, new_run_folder(rows.sparkSession, name))


def materialize_bucketed(
    rows: DataFrame, name: str, n_buckets: int, keys: list[str]
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so joins and aggregations on them skip a shuffle.

    Spark only supports bucketing for catalog tables. The entry is dropped once it is resolved.
    """
    spark = rows.sparkSession
    table = f"halfwave_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(**parquet_options(rows))
    with releasing_shuffles(spark):
        writer.bucketBy(n_buckets, keys).saveAsTable(
            table, path=new_run_folder(spark, name)
        )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up a table's shuffle files as soon as it is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def publish_once(
    spark: SparkSession, path: str, schema: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, publishing ``build()`` there if it is not yet committed."""
    if is_published(spark, path):
        _log.warning("%s is already complete and is kept", path)
        return spark.read.schema(schema).parquet(path)
    return publish(build(), path)


def publish_routed(
    rows: DataFrame, route: Column, tables: Sequence[str], output_dir: str
) -> list[DataFrame]:
    """Write each row to the table in ``tables`` named by ``route``, computing the rows once.

    Tables that an earlier run committed in ``output_dir`` are left unchanged. Returns the
    stored tables in the order given.
    """
    spark = rows.sparkSession
    missing = [
        table for table in tables if not is_published(spark, f"{output_dir}/{table}")
    ]
    if missing:
        staging_dir = _staging_folder(output_dir)
        writer = rows.withColumn("route", route).write.options(**parquet_options(rows))
        writer.partitionBy("route").parquet(staging_dir)
        for table in missing:
            staged_path = f"{staging_dir}/route={table}"
            target_path = f"{output_dir}/{table}"
            if files.exists(spark, staged_path):
                _commit_staged_table(spark, staged_path, target_path)
            else:
                publish(rows.limit(0), target_path)
    else:
        _log.warning("%s is already complete and is kept", output_dir)
    return [
        spark.read.schema(rows.schema).parquet(f"{output_dir}/{table}")
        for table in tables
    ]


def _staging_folder(parent_dir: str) -> str:
    return posixpath.join(parent_dir, f"_staging-{uuid.uuid4().hex}")


def _commit_staged_table(
    spark: SparkSession, staged_path: str, target_path: str
) -> None:
    files.touch(spark, f"{staged_path}/{_SUCCESS_MARKER}")
    files.rename(spark, staged_path, target_path)
