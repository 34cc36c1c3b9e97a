"""Connected components over an edge DataFrame, or over in-memory edges within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from halfwave.sinks.publish import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has columns ``high`` and ``low`` of any orderable type, with ``high > low``. In each
    iteration, a node picks its smallest neighbor as its parent and points to its grandparent, while
    its other edges move to the parents of their endpoints (Liu and Tarjan, 2019). Paths shrink
    geometrically until every component is a star. Each iteration is materialized. To limit skew,
    a high-degree node's edges are only combined in partial aggregates and a join Spark can split.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    new_src = when(low == parent, high).otherwise(parent)
    new_dst = coalesce("parent_of_low", "low")
    has_changed = (new_src != high) | (new_dst != low)

    edges = materialize(edges.select("high", "low").distinct(), "links")
    changed_edges = edges
    while not changed_edges.isEmpty():
        # Spark only splits a skewed join if neither side comes directly from an aggregate.
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        next_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "parent_of_low"), "low", "left")
            .filter(new_src != new_dst)
            .groupBy(
                greatest(new_src, new_dst).alias("high"),
                least(new_src, new_dst).alias("low"),
            )
            .agg(F.max(has_changed).alias("moved"))
        )
        edges = materialize(next_edges, "links")
        changed_edges = edges.filter("moved")
    return edges.select(high.alias("node"), low.alias("root"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into ``labels``, which maps each node to the smallest in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
