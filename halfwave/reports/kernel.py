"""Class similarity estimated with random ReLU features.

For a standard normal w, the expected product of max(0, w.x) and max(0, w.y) is the arc-cosine
kernel of Cho and Saul (2009). It is a dot product of features, so its mean over all pairs from two
classes is the dot product of the classes' mean features, which avoids a self-join of the examples.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from halfwave.functions.batches import split_by, to_matrix
from halfwave.functions.elements import is_complete

_BLOCK_ROWS = 128
_SIMILARITY_SCHEMA = "label_a int, label_b int, n_a long, n_b long, similarity double"


def class_similarity(
    examples: DataFrame,
    dim: int,
    n_directions: int = 1024,
    seed: int = 0,
    n_blocks: int = 16,
) -> DataFrame:
    """Estimate the mean kernel for every pair of labels, in one scan of the complete vectors.

    Returns ``(label_a, label_b, n_a, n_b, similarity)`` with ``label_a <= label_b``. By default,
    the standard error is below 1% of the geometric mean of the two labels' self-similarities.
    Labels are hashed into ``n_blocks``, and a task multiplies the mean features of two blocks.
    """
    sum_features = partial(
        _feature_sums, directions=_sample_orthogonal_directions(dim, n_directions, seed)
    )
    means = (
        examples.filter(col("label").isNotNull() & is_complete("embedding", dim))
        .select("label", "embedding")
        .mapInArrow(sum_features, "label int, feature long, n long, total double")
        .groupBy("feature", "label")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
        .groupBy("label", "n")
        .agg(sort_array(collect_list(struct("feature", "mean")))["mean"].alias("means"))
    )
    return (
        means.withColumn("block", pmod(F.hash("label"), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .groupBy(least("block", "partner"), greatest("block", "partner"))
        .applyInArrow(_pair_labels, _SIMILARITY_SCHEMA)
    )


def _pair_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each label's similarity to the equal or greater labels in its partner block."""
    block_pair = pa.concat_batches(list(batches))
    means = to_matrix(block_pair["means"], len(block_pair["means"][0]))
    labels, counts, blocks = (
        block_pair[name].to_numpy() for name in ("label", "n", "block")
    )
    for row, partner_block in enumerate(block_pair["partner"].to_numpy()):
        right_indices = np.flatnonzero(
            (blocks == partner_block) & (labels >= labels[row])
        )
        left_indices = np.full(len(right_indices), row)
        yield pa.record_batch(
            {
                "label_a": labels[left_indices],
                "label_b": labels[right_indices],
                "n_a": counts[left_indices],
                "n_b": counts[right_indices],
                "similarity": means[right_indices] @ means[row],
            }
        )


def _sample_orthogonal_directions(dim: int, n_directions: int, seed: int) -> np.ndarray:
    """Sample columns forming orthogonal frames, for far lower variance than i.i.d. sampling."""
    n_frames = math.ceil(n_directions / dim)
    frames, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_frames, dim, dim))
    )
    return np.hstack(frames) / math.sqrt(n_frames)


def _feature_sums(
    batches: Iterator[pa.RecordBatch], directions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the features of each label's vectors.

    max(0, z) is (z + |z|) / 2, and the two terms are uncorrelated. The linear term needs no
    sampling, so the features are x / 2 and |w.x| / 2.
    """
    counts = defaultdict(int)
    totals = defaultdict(float)
    for label, label_batch in split_by(batches, "label"):
        vectors = to_matrix(label_batch["embedding"], len(directions))
        counts[label] += len(vectors)
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = vectors[start : start + _BLOCK_ROWS]
            totals[label] += np.append(
                block.sum(axis=0), np.abs(block @ directions).sum(axis=0)
            )
    for label, total in totals.items():
        yield pa.record_batch(
            {
                "label": np.full(total.size, label, np.int32),
                "feature": np.arange(total.size),
                "n": np.full(total.size, counts[label]),
                "total": total / 2,
            }
        )
