"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level, every child is scored ``-ln(u) / weight``, where u is a hash of its name and the
document id. Picking the lowest score selects a child with probability proportional to its weight
(Weil et al., "CRUSH", 2006). Scores don't depend on siblings, so adding, removing or reweighting a
node only moves documents into or out of that node, and never affects those outside its parent.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    from_json,
    lit,
    log,
    row_number,
    struct,
    transform,
    xxhash64,
)

from halfwave.llm.columns import unused_column_name, uniform_draw
from halfwave.llm.lookups import lookup
from halfwave.session import salt_count
from halfwave.sinks.publish import publish

_SHARDS_TYPE = "array<struct<name: int, weight: double>>"
_RACKS_TYPE = f"array<struct<name: string, weight: double, shards: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name: string, weight: double, racks: {_RACKS_TYPE}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf node. ``name`` is the shard number, and ``weight`` sets its share of the rack."""

    name: int
    weight: float = 1.0


@dataclass(frozen=True)
class Rack:
    """A group of shards. ``weight`` sets its share of the region, regardless of shard count."""

    name: str
    shards: Sequence[Shard]
    weight: float = 1.0


@dataclass(frozen=True)
class Region:
    """A group of racks. ``weight`` sets its share of all documents, regardless of rack count."""

    name: str
    racks: Sequence[Rack]
    weight: float = 1.0


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> list[Region]:
    """Build equally weighted regions and racks, and assign shards round-robin starting from 0.

    Adding a shard only moves that shard's share of one rack. Shards are balanced whenever all
    racks have the same number of shards.
    """
    n_racks = n_regions * racks_per_region
    if n_shards < n_racks:
        raise ValueError(f"{n_racks} racks need at least as many shards")
    racks = [
        Rack(f"rack-{rack}", [Shard(shard) for shard in range(rack, n_shards, n_racks)])
        for rack in range(n_racks)
    ]
    return [
        Region(f"region-{region}", racks[region::n_regions])
        for region in range(n_regions)
    ]


def shard_of(key: Column | str, tree: Sequence[Region]) -> Column:
    """Return the shard for an integer ``key``. Null keys are also assigned a shard."""
    _validate_tree(tree)
    long_key = (col(key) if isinstance(key, str) else key).cast("long")

    def select_child(level: str, children: Column) -> Column:
        def score_child(child: Column) -> Column:
            draw = (
                -log(uniform_draw(lit(level), child["name"], long_key))
                / child["weight"]
            )
            return struct(draw.alias("draw"), child.alias("child"))

        return array_min(transform(children, score_child))["child"]

    regions = from_json(
        lit(json.dumps([asdict(region) for region in tree])), _REGIONS_TYPE
    )
    rack = select_child("rack", select_child("region", regions)["racks"])
    return select_child("shard", rack["shards"])["name"]


def assign_shards(documents: DataFrame, tree: Sequence[Region]) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in pseudorandom order.

    To avoid numbering a whole shard in one task, the order is split into range buckets. Bucket
    sizes are computed from the ids alone, and the documents are then shuffled once, by bucket.

    Rows with the same id, including null, get the same shard and adjacent slots. The text is only
    used to break ties between them.
    """
    n_shards = sum(len(rack.shards) for region in tree for rack in region.racks)
    buckets_per_shard = math.ceil(salt_count(documents.sparkSession) / n_shards)
    bucket_col = unused_column_name(documents, "stretch")
    offset_col = unused_column_name(documents, "first_slot")
    sort_key = uniform_draw(lit("slot"), col("doc_id").cast("long"))
    bucketed = documents.withColumn("shard", shard_of("doc_id", tree)).withColumn(
        bucket_col,
        col("shard").cast("long") * buckets_per_shard
        + floor(sort_key * buckets_per_shard),
    )

    bucket_sizes = bucketed.groupBy("shard", col(bucket_col).alias("key")).count()
    n_preceding = F.sum("count").over(Window.partitionBy("shard").orderBy("key")) - col(
        "count"
    )
    bucket_offsets = bucket_sizes.withColumn("value", n_preceding)
    bucket_window = Window.partitionBy(bucket_col).orderBy(
        sort_key, "doc_id", xxhash64("text")
    )
    return (
        lookup(
            bucketed, offset_col, col(bucket_col), bucket_offsets, spread=col("doc_id")
        )
        .withColumn("slot", col(offset_col) + row_number().over(bucket_window) - 1)
        .drop(bucket_col, offset_col)
    )


def write_shards(documents: DataFrame, tree: Sequence[Region], path: str) -> DataFrame:
    """Write the result of ``assign_shards`` partitioned by ``shard``, and return it."""
    sharded = assign_shards(documents, tree).sortWithinPartitions("shard", "slot")
    return publish(sharded, path, {"compression": "zstd"}, partition_by=["shard"])


def _validate_tree(tree: Sequence[Region]) -> None:
    for siblings in _iter_sibling_groups(tree):
        if not siblings or not all(0 < node.weight < math.inf for node in siblings):
            raise ValueError("every branch needs children, each with a positive weight")
        if len({node.name for node in siblings}) < len(siblings):
            raise ValueError("siblings, and all shards, need distinct names")


def _iter_sibling_groups(
    tree: Sequence[Region],
) -> Iterator[Sequence[Region | Rack | Shard]]:
    racks = [rack for region in tree for rack in region.racks]
    yield tree
    yield from (region.racks for region in tree)
    yield from (rack.shards for rack in racks)
    yield [shard for rack in racks for shard in rack.shards]
