"""Monitor ReLU sparsity and exploding activations per layer and hour.

Arbitrarily late rows are counted, so a watermark could never finalize an hourly window. Totals are
therefore kept in the result table rather than in Spark's state store: each micro-batch is
aggregated independently and merged into the table under its batch id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from halfwave.reports.layers import activation_totals
from halfwave.sinks.merged_table import MergedTable
from halfwave.streaming.runner import start

_KEY_COLUMNS = ("layer_id", "hour_start")
_COUNT_COLUMNS = ("n_vectors", "n_values", "n_zero", "n_skipped")
_SCHEMA = (
    "layer_id bigint, hour_start timestamp, n_vectors bigint, n_values bigint, n_zero bigint,"
    " n_skipped bigint, max_value double"
)


def start_hourly_sparsity(
    vectors: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``output/hours``, ignoring rows with a null ``layer_id`` or ``produced_at``."""
    table = _hours_table(vectors.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(f"batch{batch_id}", _hourly_totals(batch_df))

    return start(vectors.writeStream.foreachBatch(merge_batch), output, interval)


def read_hourly_sparsity(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals across all committed micro-batches, one row per layer and UTC hour."""
    return _hours_table(spark, output).read()


def _hours_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/hours", _SCHEMA, _merge_totals)


def _hourly_totals(vectors: DataFrame) -> DataFrame:
    # Avoid date_trunc: it uses the session time zone, which may have a half-hour UTC offset.
    epoch_seconds = unix_seconds("produced_at")
    hour_start = timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(3600)))
    valid_df = vectors.filter(
        col("layer_id").isNotNull() & col("produced_at").isNotNull()
    )
    totals = activation_totals(
        valid_df.withColumn("hour_start", hour_start), _KEY_COLUMNS
    )
    return totals.select(*_KEY_COLUMNS, *_COUNT_COLUMNS, "max_value")


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("max_value").alias("max_value"),
    )
