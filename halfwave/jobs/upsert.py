"""Incrementally upsert loads into a table holding the latest revision of each vector, rectified."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from halfwave.functions.rectifier import relu
from halfwave.operators.revisions import REVISION_KEY, latest_revisions, superseded_keys
from halfwave.sinks.merged_table import MergedTable
from halfwave.sinks.publish import materialize

_SCHEMA = "vec_id bigint, revision int, layer_id bigint, received_at timestamp, embedding array<float>"


def latest_vectors_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table at ``path``; it is empty until the first load is merged."""
    return MergedTable(spark, path, _SCHEMA, latest_revisions, _get_latest_rows)


def upsert_load(
    table: MergedTable, load_name: str, vectors: DataFrame, compact: bool = False
) -> None:
    """Upsert one load, inserting new ids and replacing lower revisions.

    The highest revision is always kept, so the upsert is idempotent and independent of load order.
    """
    rectified_df = vectors.select(
        "vec_id",
        "revision",
        "layer_id",
        "received_at",
        relu("embedding").alias("embedding"),
    )
    table.merge(load_name, rectified_df, compact)


def split_loads_by_arrival(
    vectors: DataFrame, period: timedelta
) -> list[tuple[str, DataFrame]]:
    """Split ``vectors`` into one named load per ``period`` of ``received_at``, oldest first.

    Each name combines the period's start time with a checksum of its keys. Names are therefore
    stable across restarts, while different or additional keys in a period produce a new load.
    """
    period_seconds = period // timedelta(seconds=1)
    if period_seconds < 1:
        raise ValueError(f"period must be at least one second, got {period}")
    received_at = col("received_at")
    arrival_seconds = unix_seconds(received_at)
    key_checksum = F.sum(xxhash64(*REVISION_KEY).cast("decimal(20)"))
    periods_df = vectors.groupBy(
        arrival_seconds - pmod(arrival_seconds, lit(period_seconds))
    ).agg(key_checksum)
    checksums = dict(periods_df.collect())
    if None in checksums:
        raise ValueError("received_at must not be null")

    loads = []
    for start, checksum in sorted(checksums.items()):
        start_ts, end_ts = (
            timestamp_seconds(lit(bound)) for bound in (start, start + period_seconds)
        )
        load_df = vectors.filter((received_at >= start_ts) & (received_at < end_ts))
        loads.append((f"from{start}-{int(checksum) % 2**64:016x}", load_df))
    return loads


def upsert_by_arrival(
    vectors: DataFrame,
    path: str,
    period: timedelta = timedelta(days=1),
    compact: bool = False,
) -> DataFrame:
    """Upsert each period not yet merged into the table at ``path``, and return the table.

    Each load is committed separately, so a restart resumes from the first uncommitted load. With
    ``compact``, the table is compacted into a single folder, which is cheapest to read. If the last
    period is new, compaction happens as part of its merge.
    """
    table = latest_vectors_table(vectors.sparkSession, path)
    loads = split_loads_by_arrival(vectors, period)
    for load_number, (load_name, load_df) in enumerate(loads, start=1):
        upsert_load(table, load_name, load_df, compact and load_number == len(loads))
    if compact:
        table.compact()
    return table.read()


def _get_latest_rows(folder_dfs: list[DataFrame]) -> DataFrame:
    """Drop superseded rows with an anti join, to avoid shuffling stored vectors after small loads.

    The keys are materialized first because Spark only broadcasts a table it knows to be small.
    """
    indexed_dfs = (
        df.withColumn("folder", lit(index)) for index, df in enumerate(folder_dfs)
    )
    stored_df = reduce(DataFrame.unionByName, indexed_dfs)
    superseded_df = materialize(superseded_keys(stored_df, "folder"), "replaced-keys")
    return stored_df.join(superseded_df, superseded_df.columns, "left_anti").drop(
        "folder"
    )
