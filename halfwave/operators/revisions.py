"""Deduplicate ingested vectors, which may contain duplicate rows and multiple revisions.

All reductions use map-side partial aggregation, so even a heavily duplicated vector is shuffled
only once per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

REVISION_KEY = ["vec_id", "revision"]


def deduplicate_revisions(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors by ``vec_id`` and ``revision``."""
    return vectors.dropDuplicates(REVISION_KEY)


def latest_revisions(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, keeping the highest revision."""
    value_columns = [column for column in vectors.columns if column != "vec_id"]
    return (
        vectors.groupBy("vec_id")
        .agg(max_by(struct(*value_columns), "revision").alias("latest"))
        .select("vec_id", "latest.*")
    )


def superseded_keys(vectors: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the ``vec_id``, ``revision`` and ``tie_breakers`` of rows that have a newer version.

    Only key columns are read and shuffled. Revisions are rare, so the result is much smaller than
    the table. Anti join against it to get the current rows.
    """
    version = struct("revision", *tie_breakers)
    keys = vectors.select(*REVISION_KEY, *tie_breakers).distinct()
    with_latest = keys.withColumn(
        "highest", F.max(version).over(Window.partitionBy("vec_id"))
    )
    return with_latest.filter(version < col("highest")).drop("highest")
