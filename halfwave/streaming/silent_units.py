"""Track each unit's last positive activation to detect silent (inactive) ReLU units.

A unit's state is two maxima of ``produced_at``, so it is unaffected by duplicates, arrival order
and batch size. State is stored in a table, and each micro-batch is merged in under its batch id.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from halfwave.operators.elements import finite_activations
from halfwave.operators.layers import filter_by_layer_width
from halfwave.sinks.merged_table import MergedTable
from halfwave.streaming.runner import start

_SCHEMA = "layer_id bigint, pos int, last_seen_at timestamp, last_fired_at timestamp"


def start_unit_tracking(
    vectors: DataFrame, layers: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``output/units`` from the finite elements of vectors matching their layer's width.

    ``layers`` is static for the lifetime of the query. Restart it before a new layer sends data.
    """
    table = _units_table(vectors.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The table is bounded at one row per unit, so it is fully rewritten on every merge.
        table.merge(
            f"batch{batch_id}", _unit_observations(batch_df, layers), compact=True
        )

    timestamped_df = vectors.filter(col("produced_at").isNotNull())
    writer = timestamped_df.select("layer_id", "produced_at", "embedding").writeStream
    return start(writer.foreachBatch(merge_batch), output, interval)


def read_unit_states(
    spark: SparkSession, output: str, threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Read ``(layer_id, pos, last_seen_at, last_fired_at, silent)`` as of the last committed batch.

    A unit is silent if it never fired, or last fired ``threshold`` or more before it was last seen.
    """
    idle_micros = unix_micros("last_seen_at") - unix_micros("last_fired_at")
    is_silent = isnull("last_fired_at") | (
        idle_micros >= threshold // timedelta(microseconds=1)
    )
    return _units_table(spark, output).read().withColumn("silent", is_silent)


def _units_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/units", _SCHEMA, _latest_timestamps)


def _unit_observations(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    produced_at = col("produced_at")
    return finite_activations(filter_by_layer_width(vectors, layers)).select(
        "layer_id",
        "pos",
        produced_at.alias("last_seen_at"),
        when(col("value") > 0, produced_at).alias("last_fired_at"),
    )


def _latest_timestamps(observations: DataFrame) -> DataFrame:
    return observations.groupBy("layer_id", "pos").agg(
        F.max("last_seen_at").alias("last_seen_at"),
        F.max("last_fired_at").alias("last_fired_at"),
    )
