"""A Merkle manifest: one root digest for a corpus, and a short inclusion proof for each document.

Each source's documents are the leaves of a tree, ordered by id. The roots of those trees, the
*subroots*, are the leaves of a top-level tree, ordered by source. A manifest is a directory:

- ``entries`` maps each document to its leaf (``tree``, ``index``);
- ``source-log`` and ``top-log`` store the trees, as described in ``halfwave.llm.postorder_log``;
- ``head`` has one row, with the ``root`` and the shape of the trees. It is written last.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
)

from halfwave import files
from halfwave.llm.lookups import salted_lookup
from halfwave.llm.numbering import add_group_row_number, store_sorted
from halfwave.llm.postorder_log import (
    PostorderLog,
    TreeShape,
    compute_root_from_proof,
    write_log,
)
from halfwave.sinks.publish import materialize, publish

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ENTRIES_SCHEMA = (
    "doc_id bigint, source string, turn bigint, tree bigint, index bigint, leaf string"
)
_HEAD_SCHEMA = "root string, fields array<string>, fan_out int, builder_levels int"


class Manifest:
    """Reads the manifest at ``path``. Its ``root`` is None if the corpus was empty."""

    def __init__(self, spark: SparkSession, path: str):
        head = spark.read.schema(_HEAD_SCHEMA).parquet(f"{path}/head").first()
        shape = TreeShape(head.fan_out, head.builder_levels)
        self.root: str | None = head.root
        self.source_log = PostorderLog(spark, f"{path}/source-log", shape)
        self.top_log = PostorderLog(spark, f"{path}/top-log", shape)
        self._entries = spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{path}/entries")
        self._fields = head.fields

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of every document.

        Output columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``. A
        proof has one step per level from the leaf through the subroot to the root, each with the
        ``left`` and ``right`` siblings.
        """
        return self._prove(self._entries).drop("turn")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify any number of documents, returning the columns of ``proofs`` plus two more.

        ``folded_root`` is the root recomputed from the row's current content and its proof, and
        ``verified`` is true if it matches the manifest root. A row whose source and id match no
        leaf gets nulls and fails verification. Rows with the same source and id are matched to
        leaves in digest order, so an extra duplicate fails, and modifying one of them may cause the
        others to fail as well.
        """
        join_key = struct("doc_id", "source", "turn").alias("key")
        sorted_leaves = _sorted_leaves(documents, self._fields)
        claimed_leaves = _number_duplicate_ids(sorted_leaves).select(
            join_key, col("leaf").alias("claimed"), "place"
        )
        # Give unmatched rows distinct indices, so they don't all shuffle to one task.
        index = coalesce("index", "place").alias("index")
        joined = claimed_leaves.join(
            self._entries.select(join_key, "tree", "index", "leaf"), "key", "left"
        )
        return (
            self._prove(
                joined.select(
                    "key.doc_id", "key.source", "tree", index, "leaf", "claimed"
                )
            )
            .withColumn("folded_root", compute_root_from_proof("claimed", "proof"))
            .withColumn(
                "verified", (col("folded_root") == col("root")).eqNullSafe(True)
            )
            .drop("claimed")
        )

    def _prove(self, leaves: DataFrame) -> DataFrame:
        subroot_proofs = self.top_log.prove(
            _source_roots_as_leaves(self.source_log), self.top_log.blocks()
        )
        proofs_by_tree = subroot_proofs.select(
            col("index").alias("key"), col("proof").alias("value")
        )
        source_blocks = materialize(self.source_log.blocks(), "blocks")
        blocks = salted_lookup(
            source_blocks, "onward", col("tree"), proofs_by_tree, col("block")
        ).select(
            "tree",
            "block",
            col("root").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            concat("upper", "onward").alias("upper"),
        )
        return self.source_log.prove(leaves, blocks).drop("tree", "index")


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash the ``fields`` of every row, and write a new manifest at ``path``.

    Texts are read once, hashed in full regardless of length, and never shuffled. Numbering the rows
    of a large source and building its tree are distributed across tasks.

    Null and the empty string hash differently in every field. Null sources and ids sort first.
    Duplicate rows each get a leaf, and rows with the same id are ordered by digest. Other columns
    are ignored. Empty input produces a manifest without a root.
    """
    spark = documents.sparkSession
    files.require_path_absent(spark, path)
    sorted_leaves = _sorted_leaves(documents, fields)
    source_key = struct("source")
    source_sizes = store_sorted(
        sorted_leaves.groupBy("source").agg(count("*").alias("n_leaves")), "source"
    )
    trees = add_group_row_number(source_sizes, "tree").select(
        source_key.alias("key"), struct("tree", "n_leaves").alias("value")
    )
    numbered = materialize(
        _number_duplicate_ids(add_group_row_number(sorted_leaves, "index", "source")),
        "numbered",
    )
    entries = salted_lookup(numbered, "own", source_key, trees, spread=col("index"))
    entries = entries.select("doc_id", "source", "turn", "own.*", "index", "leaf")
    leaves = publish(entries, f"{path}/entries").withColumnRenamed("leaf", "digest")

    subroots = _source_roots_as_leaves(write_log(leaves, f"{path}/source-log", shape))
    n_sources = lit(source_sizes.count()).cast("long")
    top_log = write_log(
        subroots.withColumn("n_leaves", n_sources), f"{path}/top-log", shape
    )
    settings = {"fields": list(fields), **asdict(shape)}
    head = top_log.roots().agg(F.max("root").alias("root"))
    publish(
        head.withColumns({name: lit(value) for name, value in settings.items()}),
        f"{path}/head",
    )
    return Manifest(spark, path)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(field).cast("string") for field in fields)
    encoded = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def _sorted_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    leaves = documents.select("source", col("doc_id").cast("long"), leaf_digest(fields))
    return store_sorted(
        leaves.toDF("source", "doc_id", "leaf"), "source", "doc_id", "leaf"
    )


def _number_duplicate_ids(sorted_leaves: DataFrame) -> DataFrame:
    return add_group_row_number(sorted_leaves, "turn", "source", "doc_id")


def _source_roots_as_leaves(source_log: PostorderLog) -> DataFrame:
    """Return the roots of the per-source trees as the leaves of a single tree."""
    roots = source_log.roots().select(
        col("tree").alias("index"), col("root").alias("digest")
    )
    return roots.withColumn("tree", lit(0).cast("long"))
