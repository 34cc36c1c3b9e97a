"""Merkle trees stored as append-only logs in post-order (every node follows its children).

Each group of ``fan_out`` nodes is hashed into a parent until one node remains; the last group of a
level may be smaller. A node's position in its tree's log is the number of nodes completed before
it, which can be computed from the sizes of the subtrees to its left. Subtrees can therefore be
built independently, and proofs locate siblings without pointers. A log directory has two tables:

- ``segments`` has one row per aligned block of leaves: the contiguous range of the log that holds
  the block's subtree, starting at ``position``, with 32 bytes per node;
- ``spine`` has one row for each segment root and each node above, keyed by ``position``.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from halfwave.llm.lookups import salted_lookup
from halfwave.sinks.publish import materialize, publish

_BLOCK_SCHEMA = "tree bigint, n_leaves bigint, block bigint"
_SEGMENT_SCHEMA = f"{_BLOCK_SCHEMA}, nodes binary, position bigint"
_SPINE_SCHEMA = (
    "tree bigint, n_leaves bigint, position bigint, level int, digest string"
)
_NODE_BYTES = 32


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fan_out`` children per node, built ``builder_levels`` levels at once."""

    fan_out: int = 3
    builder_levels: int = 5

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.builder_levels < 1:
            raise ValueError(
                "fan_out must be at least 2, and builder_levels at least 1"
            )

    @property
    def block_size(self) -> int:
        """The number of input nodes per subtree. The last block of a tree may be smaller."""
        return self.fan_out**self.builder_levels

    def spans(self) -> Column:
        """Return the number of leaves under a full node at each level, within the 64-bit range."""
        powers = (self.fan_out**level for level in range(62))
        return expr(
            f"array({', '.join(f'{power}L' for power in powers if power < 2**62)})"
        )

    def height(self, n_leaves: Column) -> Column:
        """Return the level of the root, where leaves are at level 0."""
        return array_size(F.filter(self.spans(), lambda span: span < n_leaves))

    def position(
        self, level: Column, index: Column, n_leaves: Column, height: Column
    ) -> Column:
        """Return the log position of the node at ``index`` within ``level``.

        Up to that position, the log holds every node at or below ``level`` through the node's last
        leaf. From higher levels, it holds the full nodes that end before the node's first leaf.
        """
        node_span = self.spans()[level]
        start = index * node_span
        stop = least((index + 1) * node_span, n_leaves)

        def add_level(acc: Column, span: Column) -> Column:
            return acc + _div(
                when(span <= node_span, stop + span - 1).otherwise(start), span
            )

        return aggregate(
            F.slice(self.spans(), 1, height + 1), lit(-1).cast("long"), add_level
        )


@dataclass(frozen=True)
class PostorderLog:
    """Reader for the Merkle trees stored in the log at ``path``."""

    spark: SparkSession
    path: str
    shape: TreeShape

    def nodes(self) -> DataFrame:
        """Return every node's ``tree``, ``position`` (consecutive from 0) and ``digest``."""
        non_root_offsets = _range_array(lit(0), _n_nodes() - 1)
        segment_nodes = self._segments().select(
            "tree", "position", posexplode(transform(non_root_offsets, _digest_at))
        )
        spine = self._spine().select("tree", "position", "digest")
        return spine.union(
            segment_nodes.select("tree", col("position") + col("pos"), "col")
        )

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its ``n_leaves`` and ``root`` digest."""
        root_nodes = self._spine().filter(
            col("level") == self.shape.height(col("n_leaves"))
        )
        return root_nodes.select("tree", "n_leaves", col("digest").alias("root"))

    def blocks(self) -> DataFrame:
        """Return the ``root`` and the ``upper`` proof steps for each ``tree`` and ``block``.

        These are fetched from the spine once per block rather than per leaf. Siblings near the
        root are still hot keys, as most blocks need them, so the lookup is salted.
        """
        shape = self.shape
        n_leaves = col("n_leaves")
        height = col("height")
        root_pos = shape.position(height, lit(0), n_leaves, height)

        def build_upper_proof(read_node: Callable[[Column], Column]) -> Column:
            first_leaf = col("block") * shape.block_size
            return _proof_steps(
                shape,
                first_leaf,
                n_leaves,
                lit(shape.builder_levels),
                height,
                read_node,
            )

        sibling_positions = flatten(
            transform(build_upper_proof(lambda pos: pos), siblings_of)
        )
        required_nodes = (
            self._segments()
            .select("tree", "block", n_leaves, shape.height(n_leaves).alias("height"))
            .withColumn("position", explode(array_append(sibling_positions, root_pos)))
        )
        join_key = struct("tree", "position")
        spine = self._spine().select(
            join_key.alias("key"), col("digest").alias("value")
        )
        digests = col("found")
        return (
            salted_lookup(
                required_nodes, "digest", join_key, spine, spread=col("block")
            )
            .groupBy("tree", "block", n_leaves, height)
            .agg(
                map_from_entries(collect_list(struct("position", "digest"))).alias(
                    "found"
                )
            )
            .withColumns(
                {
                    "root": digests[root_pos],
                    "upper": build_upper_proof(lambda pos: digests[pos]),
                }
            )
            .select("tree", "block", "root", "upper")
        )

    def prove(self, leaves: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add ``proof`` and the other columns of ``blocks`` to leaves (``tree``, ``index``).

        An inclusion proof has one step per level, holding the ``left`` and ``right`` siblings. It
        is assembled after the last shuffle. A leaf with a null ``tree`` gets nulls.
        """
        shape = self.shape
        block_size = self.shape.block_size
        n_leaves = col("n_leaves")
        segments = self._segments().select(
            "tree",
            "block",
            "nodes",
            least(n_leaves - col("block") * block_size, lit(block_size)).alias("n_own"),
            least(shape.height(n_leaves), lit(shape.builder_levels)).alias("height"),
        )
        # The segment of an aligned block has the same layout as a standalone tree.
        local_index = col("index") % block_size
        lower_proof = _proof_steps(
            shape, local_index, col("n_own"), lit(0), col("height"), _digest_at
        )
        return (
            leaves.withColumn("block", _div(col("index"), lit(block_size)))
            .join(
                segments.join(blocks, ["tree", "block"]).hint("merge"),
                ["tree", "block"],
                "left",
            )
            .withColumn("proof", concat(lower_proof, "upper"))
            .drop("block", "nodes", "n_own", "height", "upper")
        )

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{self.path}/segments")

    def _spine(self) -> DataFrame:
        return self.spark.read.schema(_SPINE_SCHEMA).parquet(f"{self.path}/spine")


def write_log(leaves: DataFrame, path: str, shape: TreeShape) -> PostorderLog:
    """Build and write each ``tree`` from its ``n_leaves`` leaves (``index``, hex ``digest``).

    The subtree roots of one tier are the leaves of the next, so a task builds only one block at a
    time, and the number of shuffles is logarithmic in the size of the largest tree.
    """
    n_leaves = col("n_leaves")
    height = shape.height(col("n_leaves"))
    start_pos = shape.position(
        lit(0), col("block") * shape.block_size, n_leaves, height
    )
    segments = publish(
        _build_subtrees(leaves, shape, 0).withColumn("position", start_pos),
        f"{path}/segments",
    )
    max_height = segments.agg(F.max(height)).first()[0] or 0

    tiers = [_explode_nodes(segments, shape, 0, only_top=True)]
    for base_level in range(shape.builder_levels, max_height, shape.builder_levels):
        subtree_roots = tiers[-1].filter(
            (col("level") == base_level) & (height > base_level)
        )
        tiers.append(
            materialize(
                _explode_nodes(
                    _build_subtrees(subtree_roots, shape, base_level), shape, base_level
                ),
                "spine",
            )
        )
    publish(reduce(DataFrame.union, tiers).drop("index"), f"{path}/spine")
    return PostorderLog(leaves.sparkSession, path, shape)


def siblings_of(step: Column) -> Column:
    """Return the siblings in one proof step, from left to right."""
    return concat(step["left"], step["right"])


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["left"], digest, step["right"]), 256)

    return aggregate(proof, leaf, hash_with_siblings)


def append_nodes(leaves: list[str], n_levels: int, fan_out: int) -> Iterator[str]:
    """Yield the digests of the leaves and of the ``n_levels`` levels above them in post-order."""
    pending_by_level: list[list[str]] = [[] for _ in range(n_levels)]
    for n_appended, node in zip(count(1), leaves):
        yield node
        for children in pending_by_level:
            children.append(node)
            if len(children) < fan_out and n_appended < len(leaves):
                break
            node = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield node


def _build_subtrees(nodes: DataFrame, shape: TreeShape, base_level: int) -> DataFrame:
    """Build a subtree over each aligned block of nodes at ``base_level``."""
    fan_out = shape.fan_out

    @arrow_udf("binary")
    def build_segments(blocks: pa.Array, heights: pa.Array) -> pa.Array:
        logs = (
            append_nodes(digests.as_py(), n.as_py(), fan_out)
            for digests, n in zip(blocks, heights)
        )
        return pa.array((bytes.fromhex("".join(log)) for log in logs), pa.binary())

    ordered_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    block = _div(col("index"), lit(shape.block_size)).alias("block")
    blocks = nodes.groupBy("tree", "n_leaves", block).agg(
        ordered_digests.alias("nodes")
    )
    return blocks.withColumn(
        "nodes", build_segments("nodes", _levels_built(shape, base_level))
    )


def _explode_nodes(
    subtrees: DataFrame, shape: TreeShape, base_level: int, only_top: bool = False
) -> DataFrame:
    """Return one row per node above ``base_level``, or one per subtree root if ``only_top``."""
    n_leaves, block, local_level, local_index = map(
        col, ("n_leaves", "block", "step", "own")
    )
    n_levels = col("n_levels")
    n_inputs = col("n_inputs")
    n_base_nodes = _div(n_leaves - 1, shape.spans()[base_level]) + 1
    level = local_level + base_level
    index = (
        block * _div(lit(shape.block_size), shape.spans()[local_level]) + local_index
    )
    size_columns = {
        "n_levels": _levels_built(shape, base_level),
        "n_inputs": least(
            n_base_nodes - block * shape.block_size, lit(shape.block_size)
        ),
    }
    return (
        subtrees.withColumns(size_columns)
        .withColumn(
            "step", explode(sequence(n_levels if only_top else lit(1), n_levels))
        )
        .withColumn(
            "own",
            explode(sequence(lit(0), _div(n_inputs - 1, shape.spans()[local_level]))),
        )
        .select(
            "tree",
            n_leaves,
            index.alias("index"),
            shape.position(level, index, n_leaves, shape.height(n_leaves)).alias(
                "position"
            ),
            level.alias("level"),
            _digest_at(
                shape.position(local_level, local_index, n_inputs, n_levels)
            ).alias("digest"),
        )
    )


def _proof_steps(
    shape: TreeShape,
    leaf_index: Column,
    n_leaves: Column,
    start_level: Column,
    height: Column,
    read_node: Callable[[Column], Column],
) -> Column:
    """Build a leaf's proof from ``start_level`` up; ``read_node`` resolves sibling positions."""

    def build_step(level: Column) -> Column:
        ancestor, last_index = (
            _div(i, shape.spans()[level]) for i in (leaf_index, n_leaves - 1)
        )
        start = ancestor - ancestor % shape.fan_out
        left = _range_array(start, ancestor)
        right = _range_array(ancestor + 1, least(start + shape.fan_out, last_index + 1))

        def read_sibling(index: Column) -> Column:
            return read_node(shape.position(level, index, n_leaves, height))

        return struct(
            transform(left, read_sibling).alias("left"),
            transform(right, read_sibling).alias("right"),
        )

    return transform(_range_array(start_level, height), build_step)


def _levels_built(shape: TreeShape, base_level: int) -> Column:
    return least(shape.height(col("n_leaves")) - base_level, lit(shape.builder_levels))


def _n_nodes() -> Column:
    return _div(length("nodes"), lit(_NODE_BYTES))


def _digest_at(offset: Column) -> Column:
    start = (offset * _NODE_BYTES + 1).cast("int")
    return lower(F.hex(substring("nodes", start, _NODE_BYTES)))


def _range_array(start: Column, stop: Column) -> Column:
    """Return an array like ``range``: ``stop`` is exclusive, and it is empty if start >= stop."""
    return F.filter(sequence(start, greatest(start, stop)), lambda i: i < stop)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
