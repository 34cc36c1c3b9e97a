"""Find near duplicates using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Fingerprints are deduplicated first. The 64 bits are then split into ``max_distance + 2`` blocks, so
matching fingerprints are identical in at least one pair of blocks. For each pair of blocks, the
fingerprints are hash-partitioned into shards by those bits. Each shard is indexed in a BK-tree,
which is joined to the fingerprints that must probe it.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from halfwave.functions.batches import from_ragged
from halfwave.llm.bk_tree import build_tree, search_tree
from halfwave.llm.columns import MISSING_ID, unused_column_name, row_key
from halfwave.llm.components import connected_components, merge_labels
from halfwave.llm.lookups import lookup, salted_lookup
from halfwave.llm.words import text_chunks, to_bytes
from halfwave.sinks.publish import materialize

# Broadcast the trees up to 8 MB in total (20 bytes per node). Above that, use a shuffle join.
MAX_BROADCAST_NODES = 400_000

_SEED = 42
_CHUNK_BYTES = 1 << 22
_HASHES_PER_BATCH = 1 << 15
_NODE_TYPE = "struct<id: bigint, fingerprint: bigint>"


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased shingles.
    Text shorter than ``shingle_words`` is a single shingle. Null text or text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, _CHUNK_BYTES):
            yield pa.array(
                [_compute_simhash(t, shingle_words) for t in to_bytes(texts)],
                pa.int64(),
            )

    return fingerprint(text)


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 1024,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each connected
    component is labeled with its minimum id. A shard with more than ``tree_size`` fingerprints is
    split into several trees that are searched against each other, so no link is missed.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A component with only null ids gets a null label. Other columns are dropped.
    """
    rows = materialize(_fingerprints(documents, shingle_words), "simhash")
    min_ids = _assign_components(rows, max_distance, tree_size).select(
        col("fingerprint").alias("key"), coalesce("root_id", "id").alias("value")
    )
    labeled = salted_lookup(
        rows, "least_id", col("fingerprint"), min_ids, spread=col("key")
    )
    component_id = coalesce(nullif("least_id", lit(MISSING_ID)), "doc_id")
    return labeled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per component of ``near_duplicate_classes``.

    The texts are shuffled once. Each task drops its exact duplicates before the shuffle.
    """
    key_columns = {
        unused_column_name(documents, field): row_key()[field]
        for field in ("id", "digest")
    }
    nodes = _assign_components(
        _fingerprints(documents, shingle_words), max_distance, tree_size
    )
    root_keys = (
        nodes.filter(col("root_id").isNull()).select("id", "digest").toDF(*key_columns)
    )
    # Top-level key columns let the join reuse the partitioning from dropDuplicates.
    deduplicated = documents.withColumns(key_columns).dropDuplicates(list(key_columns))
    return deduplicated.join(root_keys, list(key_columns), "left_semi").drop(
        *key_columns
    )


def link_fingerprints(nodes: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` must be materialized, with an ``id`` and a unique ``fingerprint``. Each search reduces
    its matches to one edge per node, so a dense cluster doesn't emit all of its pairs.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError("max_distance must be between 0 and 30")
    masks = _block_masks(max_distance)
    n_nodes = nodes.count()
    trees = materialize(_build_trees(nodes, masks, n_nodes, tree_size), "trees")
    probes = trees.select(
        "shard",
        explode(sequence(lit(0), "piece")).alias("piece"),
        col("nodes").alias("probes"),
    )
    if n_nodes * len(masks) <= MAX_BROADCAST_NODES:
        trees = broadcast(trees)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["parents"], batch["probes"]):
                yield _find_links(*(cell.values for cell in row), max_distance)

    joined = probes.join(trees, ["shard", "piece"])
    return joined.mapInArrow(search_partition, f"high {_NODE_TYPE}, low {_NODE_TYPE}")


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return documents.select("doc_id", row_key().alias("key"), fingerprint)


def _assign_components(rows: DataFrame, max_distance: int, tree_size: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the ``id`` and ``digest`` of its minimum row key.

    ``root_id`` is the id of the component's minimum node, and is null for that node itself.
    """
    min_keys = rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    nodes = materialize(min_keys.select("key.*", "fingerprint"), "nodes")
    roots = connected_components(link_fingerprints(nodes, max_distance, tree_size))
    root_ids = roots.select("node.fingerprint", col("root.id").alias("root_id"))
    return nodes.join(root_ids, "fingerprint", "left")


def _block_masks(max_distance: int) -> list[int]:
    blocks = np.array_split(np.int64(1) << np.arange(64), max_distance + 2)
    return [
        int(first.sum() | second.sum()) for first, second in combinations(blocks, 2)
    ]


def _build_trees(
    nodes: DataFrame, masks: list[int], n_nodes: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree: ``shard``, ``piece`` (sub-shard), ``nodes`` and ``parents``."""
    n_shards = max(1, math.ceil(2 * n_nodes / tree_size))
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        + i * n_shards
        for i, mask in enumerate(masks)
    ]
    sharded = nodes.withColumn("shard", explode(array(*shard_ids)))
    n_pieces = ceil(count("*") / tree_size).alias("value")
    oversized_shards = (
        sharded.groupBy(col("shard").alias("key")).agg(n_pieces).filter("value > 1")
    )
    piece = pmod(xxhash64("fingerprint", "shard"), coalesce("n_pieces", lit(1)))

    @arrow_udf("array<int>")
    def build_bk_trees(node_lists: pa.Array) -> pa.Array:
        trees = [build_tree(_fingerprint_bits(tree.values)) for tree in node_lists]
        return from_ragged(np.concatenate(trees), [len(tree) for tree in trees])

    return (
        lookup(
            sharded,
            "n_pieces",
            col("shard"),
            oversized_shards,
            spread=col("fingerprint"),
        )
        .groupBy("shard", piece.alias("piece"))
        .agg(collect_list(struct("id", "fingerprint")).alias("nodes"))
        .withColumn("parents", build_bk_trees("nodes"))
    )


def _find_links(
    tree: pa.Array, parents: pa.Array, probes: pa.Array, radius: int
) -> pa.RecordBatch:
    """Probe the tree and link each matched node to the minimum node of its local component."""
    all_nodes = pa.concat_arrays([tree, probes])
    order = np.lexsort(
        [all_nodes.field(name).to_numpy() for name in ("fingerprint", "id")]
    )
    # When a tree probes itself, every node appears twice. Both copies get the same dense rank.
    is_first = np.append(True, np.diff(_fingerprint_bits(all_nodes)[order]) != 0)
    ranks = np.empty_like(order)
    ranks[order] = is_first.cumsum() - 1
    unique_nodes = all_nodes.take(order[is_first])

    initial_labels = np.arange(len(unique_nodes))
    labels = initial_labels.copy()
    for probe, node in search_tree(
        _fingerprint_bits(tree), parents.to_numpy(), _fingerprint_bits(probes), radius
    ):
        labels = merge_labels(labels, ranks[len(tree) + probe], ranks[node])
    is_merged = labels != initial_labels
    return pa.record_batch(
        {
            "high": unique_nodes.filter(is_merged),
            "low": unique_nodes.take(labels[is_merged]),
        }
    )


def _fingerprint_bits(nodes: pa.Array) -> np.ndarray:
    return nodes.field("fingerprint").to_numpy().view(np.uint64)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()
