"""Process a stream of draw requests exactly once, recording a receipt for each request.

Duplicates can arrive arbitrarily late, so every request id must be retained. Deduplicating against
the receipts table keeps those ids on disk instead of in an unbounded state store.
"""

from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from halfwave.functions.elements import float_literal
from halfwave.operators.requests import (
    MATRIX_ROW_SCHEMA,
    draw_requested_rows,
    rejection_reason,
)
from halfwave.sinks.merged_table import MergedTable
from halfwave.sinks.publish import publish_once
from halfwave.sources.tables import SCHEMAS
from halfwave.streaming.runner import start

_RECEIPT_SCHEMA = "request_id bigint, status string, n_values bigint, n_zero bigint"
_N_ID_BUCKETS = 4096
_MAX_ID_RANGES = 32


def start_serving(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append to the ``requests``, ``matrices`` and ``receipts`` tables under ``output``.

    Each micro-batch writes its new requests, then their matrices, then receipts aggregated from
    those. Each step reads the previous step's output, and a restart skips completed steps.
    """
    spark = requests.sparkSession
    receipts = _receipts_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = publish_once(
            spark,
            f"{output}/requests/batch={batch_id}",
            SCHEMAS["draw_requests"],
            lambda: _filter_unprocessed_requests(batch_df, receipts),
        )
        matrices = publish_once(
            spark,
            f"{output}/matrices/batch={batch_id}",
            MATRIX_ROW_SCHEMA,
            lambda: draw_requested_rows(new_requests),
        )
        receipts.merge(f"batch{batch_id}", _build_receipts(new_requests, matrices))

    return start(requests.writeStream.foreachBatch(process_batch), output, interval)


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(request_id, status, n_values, n_zero)``, where ``status`` is 'drawn' or 'refused'."""
    return _receipts_table(spark, output).read()


def read_matrices(spark: SparkSession, output: str) -> DataFrame:
    """Read all stored matrices as ``(request_id, row_no, dim, embedding)``."""
    return (
        spark.read.schema(MATRIX_ROW_SCHEMA).parquet(f"{output}/matrices").drop("batch")
    )


def _receipts_table(spark: SparkSession, output: str) -> MergedTable:
    """Open the receipts table. Ids are unique, so merging only sorts into one id range per file."""
    return MergedTable(
        spark,
        f"{output}/receipts",
        _RECEIPT_SCHEMA,
        combine=lambda receipts: receipts.orderBy("request_id"),
        resolve=partial(reduce, DataFrame.unionByName),
    )


def _filter_unprocessed_requests(
    batch_df: DataFrame, receipts: MergedTable
) -> DataFrame:
    requests = batch_df.dropDuplicates(["request_id"])
    if not receipts.version:
        return requests
    processed_df = receipts.read().filter(_id_range_predicate(batch_df))
    return requests.join(processed_df, "request_id", "left_anti")


def _id_range_predicate(batch_df: DataFrame) -> Column:
    """Build a predicate that covers a batch's ids with a few ranges, excluding the largest gaps.

    This enables data skipping: a late duplicate adds only its own receipt file to the scan,
    rather than every file written since.
    """
    request_id = col("request_id")
    bounds = F.min(request_id), F.max(request_id)
    min_id, max_id = batch_df.agg(*bounds).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(request_id, ((max_id - min_id) // _N_ID_BUCKETS).bit_length())
    _, mins, maxes = zip(*sorted(batch_df.groupBy(bucket).agg(*bounds).collect()))
    indices_by_gap = sorted(range(1, len(mins)), key=lambda i: maxes[i - 1] - mins[i])
    ranges = pairwise([0, *sorted(indices_by_gap[: _MAX_ID_RANGES - 1]), len(mins)])
    return reduce(
        or_,
        (request_id.between(mins[start], maxes[stop - 1]) for start, stop in ranges),
    )


def _build_receipts(requests: DataFrame, matrices: DataFrame) -> DataFrame:
    length = array_size("embedding")
    n_nonzero = array_size(array_remove("embedding", float_literal(0)))
    counts_df = matrices.groupBy("request_id").agg(
        F.sum(length).alias("n_values"), F.sum(length - n_nonzero).alias("n_zero")
    )
    return requests.join(counts_df, "request_id", "left").select(
        "request_id",
        when(rejection_reason().isNull(), "drawn").otherwise("refused").alias("status"),
        *(coalesce(column, lit(0)).alias(column) for column in ("n_values", "n_zero")),
    )
