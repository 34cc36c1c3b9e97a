"""Find each unit's top-k activations among the latest vector revisions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc

from halfwave.functions.batches import split_by
from halfwave.operators.layers import filter_by_layer_width
from halfwave.operators.revisions import REVISION_KEY, superseded_keys
from halfwave.reports.units import UNIT_KEY, values_and_flags

_CANDIDATE_SCHEMA = "layer_id long, pos int, vec_id long, value double"


def top_k_activations(vectors: DataFrame, layers: DataFrame, k: int = 10) -> DataFrame:
    """Find each unit's ``k`` largest finite, positive values.

    Returns ``(layer_id, pos, place, vec_id, value)``. Only the latest revision of an id is
    considered, and only if it matches its layer's width. Ties are broken by ascending id.

    Superseded revisions are identified from the key columns alone. Each task then emits only
    top-k candidates, which keeps the sort small.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    revisions = vectors.select(*REVISION_KEY, "layer_id", "embedding")
    latest_revisions = revisions.join(
        superseded_keys(vectors), REVISION_KEY, "left_anti"
    )
    rank_window = Window.partitionBy(*UNIT_KEY).orderBy(desc("value"), "vec_id")
    return (
        filter_by_layer_width(latest_revisions, layers)
        .mapInArrow(partial(_top_k_candidates, k=k), _CANDIDATE_SCHEMA)
        # Duplicates share a rank. Spark limits each task's output to k ranks before the shuffle.
        .select(
            *UNIT_KEY, dense_rank().over(rank_window).alias("place"), "vec_id", "value"
        )
        .filter(col("place") <= k)
        .distinct()
    )


def _top_k_candidates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the active elements above their unit's k-th largest value, plus the first k ties."""
    for layer_id, layer_batch in split_by(batches, "layer_id", "vec_id"):
        ids = layer_batch["vec_id"].to_numpy()
        # Deduplicate by vec_id so that duplicates don't displace other ids from the top k.
        deduplicated = layer_batch.filter(np.append(ids[1:] != ids[:-1], True))
        values, active_mask = values_and_flags(deduplicated)
        kth = -min(k, len(values))
        threshold = np.partition(np.where(active_mask, values, 0), kth, axis=0)[kth]
        tied = values == threshold
        is_candidate = (values > threshold) | (
            tied & (tied.cumsum(axis=0, dtype=np.int32) <= k)
        )
        rows, positions = np.nonzero(active_mask & is_candidate)
        yield pa.record_batch(
            {
                "layer_id": np.full(len(rows), layer_id),
                "pos": positions.astype(np.int32),
                "vec_id": deduplicated["vec_id"].to_numpy()[rows],
                "value": values[rows, positions].astype(np.float64),
            }
        )
