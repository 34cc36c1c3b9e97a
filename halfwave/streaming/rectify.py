"""Apply ReLU to a stream of vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfwave.functions.rectifier import relu
from halfwave.sinks.publish import parquet_options
from halfwave.streaming.runner import start

_SCHEMA = "vec_id bigint, revision int, layer_id bigint, produced_at timestamp, embedding array<float>"


def start_rectifying(
    vectors: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Apply ReLU to each incoming row and append it to ``output/vectors``.

    The query is stateless and needs no shuffle. Spark's file sink logs the files of each committed
    micro-batch, so Spark readers see every row exactly once across restarts.
    """
    rectified_df = vectors.select(
        "vec_id",
        "revision",
        "layer_id",
        "produced_at",
        relu("embedding").alias("embedding"),
    )
    writer = rectified_df.writeStream.format("parquet").options(
        **parquet_options(rectified_df)
    )
    return start(writer.option("path", f"{output}/vectors"), output, interval)


def read_rectified(spark: SparkSession, output: str) -> DataFrame:
    """Read the rectified vectors from all committed micro-batches."""
    return spark.read.schema(_SCHEMA).parquet(f"{output}/vectors")
