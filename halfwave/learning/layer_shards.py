"""Store each layer's vectors in shards of bounded size, for jobs that need a model per layer.

A layer's shards are assigned to logical partitions (the ``lane`` column), whose number follows the
layer's share of the cluster's tasks. All shards in a partition are processed with one copy of the
model, so the number of copies doesn't grow with the data. The table is bucketed by
``PARTITION_KEY``, so each pass over it shuffles only the models.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfwave.functions.batches import regroup_by_key
from halfwave.functions.elements import all_finite
from halfwave.operators.layers import with_layer_scalars
from halfwave.operators.revisions import REVISION_KEY
from halfwave.session import salt_count, task_count
from halfwave.sinks.publish import materialize, materialize_bucketed

PARTITION_KEY = ["layer_id", "lane"]
#: Maps a layer's model and the shards of one partition to output batches.
PartitionFunc = Callable[
    [pa.Scalar, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

_MAX_VALUES_PER_SHARD = 1 << 22
# Layers below that limit are still split into a few shards, to avoid straggler tasks.
_SMALL_SHARD_ROWS = 2048
_MAX_SMALL_SHARDS = 8


class LayerShards(NamedTuple):
    """Vectors in ``n_tasks`` buckets. ``sizes`` has each layer's ``n_shards`` and ``n_lanes``."""

    rows: DataFrame
    sizes: DataFrame
    n_tasks: int
    most_lanes: int

    def widths(self) -> DataFrame:
        """Return each layer's width as its ``model`` column, for use in a first pass."""
        return self.sizes.select("layer_id", col("width").alias("model"))

    def apply(
        self, models: DataFrame, func: PartitionFunc, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each partition of the layers in ``models`` (``layer_id``, ``model``).

        Shards and their rows are passed in a fixed order, so that retries are deterministic.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first = next(batches)
            vectors = (batch.drop_columns("model") for batch in chain([first], batches))
            return func(first["model"][0], regroup_by_key(vectors, "shard"))

        partition_id = explode(sequence(lit(0), col("n_lanes") - 1)).alias("lane")
        replicas = models.join(self.sizes, "layer_id").select(
            "layer_id", partition_id, "model"
        )
        partition_keys = replicas.drop("model").repartition(
            self.n_tasks, *PARTITION_KEY
        )
        replicas = replicas.toDF("of_layer", "of_lane", "model")
        replicas = replicas.repartition(self.n_tasks, "of_layer", "of_lane")
        join_condition = expr("layer_id = of_layer AND lane = of_lane AND opens_lane")
        return (
            self.rows.join(partition_keys.hint("merge"), PARTITION_KEY, "left_semi")
            .join(replicas.hint("merge"), join_condition, "left")
            .drop("of_layer", "of_lane", "opens_lane")
            .sortWithinPartitions(*PARTITION_KEY, "shard", *REVISION_KEY)
            .groupBy(*PARTITION_KEY)
            .applyInArrow(process_partition, schema)
        )


def shard_by_layer(
    vectors: DataFrame, layers: DataFrame, *extra_columns: str
) -> LayerShards:
    """Deduplicate and store the revisions that have their layer's width and only finite elements.

    Duplicates hash to the same shard, so a single shuffle both partitions and deduplicates.
    ``extra_columns`` names additional columns to keep.
    """
    spark = vectors.sparkSession
    n_values = col("n_rows") * greatest("width", lit(1))
    n_shards = greatest(
        ceil(n_values / _MAX_VALUES_PER_SHARD),
        least(ceil(col("n_rows") / _SMALL_SHARD_ROWS), lit(_MAX_SMALL_SHARDS)),
    )
    length = array_size("embedding")
    finite_vectors = vectors.filter(all_finite("embedding"))
    # An approximate count is sufficient, and excludes duplicates without shuffling any vectors.
    estimates = materialize(
        finite_vectors.groupBy("layer_id", length.alias("width"))
        .agg(approx_count_distinct(xxhash64(*REVISION_KEY)).alias("n_rows"))
        .join(layers, ["layer_id", "width"], "left_semi")
        .select(
            "layer_id", "width", n_values.alias("n_values"), n_shards.alias("n_shards")
        ),
        "shard-sizes",
    )
    total_values, max_shards = estimates.agg(
        F.sum("n_values"), F.max("n_shards")
    ).first()
    n_tasks = min(task_count(spark, total_values or 0), salt_count(spark))
    layer_tasks = ceil(col("n_values") / (total_values or 1) * n_tasks)
    sizes = estimates.withColumn("n_lanes", least("n_shards", layer_tasks))

    columns = [*REVISION_KEY, "layer_id", "embedding", *extra_columns]
    shard = pmod(xxhash64(*REVISION_KEY), col("n_shards"))
    sharded = (
        with_layer_scalars(
            finite_vectors.select(columns), sizes, "width", "n_shards", "n_lanes"
        )
        .filter(length == col("width"))
        .select(*columns, shard.alias("shard"), (shard % col("n_lanes")).alias("lane"))
    )
    partition_window = Window.partitionBy(PARTITION_KEY).orderBy("shard", *REVISION_KEY)
    rows = (
        sharded.mapInArrow(_deduplicate_within_batches, sharded.schema)
        .repartition(n_tasks, *PARTITION_KEY)
        .dropDuplicates([*PARTITION_KEY, "shard", *REVISION_KEY])
        .withColumn("opens_lane", row_number().over(partition_window) == 1)
    )
    bucketed = materialize_bucketed(rows, "lanes", n_tasks, PARTITION_KEY)
    return LayerShards(bucketed, sizes, n_tasks, min(max_shards or 0, n_tasks))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per revision in each batch, so that heavy duplication can't skew the shuffle."""
    for batch in batches:
        keys = pa.table(batch.select(REVISION_KEY)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = keys.group_by(REVISION_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].combine_chunks())
