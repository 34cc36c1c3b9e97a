"""Exact BM25 ranking of documents for text queries, using sparse ball trees.

A *term* is an ASCII-lowercased run of ASCII letters, digits and non-ASCII characters.
BM25 (Robertson and Zaragoza, 2009) is an inner product: a document vector holds saturated term
frequencies, and a query vector holds each term's IDF times its frequency. Both are integers here,
so scores don't depend on summation order.

An index is a table with one row per shard: a few megabytes of documents read by a single task,
stored with their term counts in tree order. Building the index requires no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    floor,
    format_string,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sha2,
    translate,
)

from halfwave.functions.batches import from_ragged
from halfwave.llm.leaders import HITS_SCHEMA, TopKCandidates, rank_hits
from halfwave.llm.lookups import salted_lookup
from halfwave.llm.sparse_tree import SparseRows, search_tree, tree_order
from halfwave.llm.token_codes import dictionary_encode_tokens, rebatch_by_text_bytes
from halfwave.llm.packing import LARGE_ROW_WRITE_OPTIONS, compress, decompress
from halfwave.session import new_run_folder
from halfwave.sinks.publish import materialize, publish

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SHARDS_SCHEMA = (
    "n_documents bigint, n_terms bigint, leaf_size bigint, terms array<binary>,"
    " n_holders array<bigint>, doc_ids array<bigint>, sizes binary, columns binary, counts binary"
)
_RANKING_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be a percentage")

    def saturate(
        self, term_counts: SparseRows, n_documents: int, n_terms: int
    ) -> SparseRows:
        """Convert the term counts of complete documents to saturated weights below one million."""
        # Use Python integers, since this product overflows 64 bits on a very large corpus.
        doc_lengths = term_counts.sums(term_counts.values).astype(object)
        relative_lengths = (
            self.b_percent * doc_lengths * n_documents // max(n_terms, 1)
        ).astype(np.int64)
        length_norms = self.k1_tenths * (100 - self.b_percent + relative_lengths)
        weights = (
            10**9
            * term_counts.values
            // (1000 * term_counts.values + length_norms[term_counts.owners])
        )
        return term_counts._replace(values=weights)


class _Scoring(NamedTuple):
    k: int
    bm25: Bm25
    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class LexicalIndex:
    """Reads the index at ``path``."""

    spark: SparkSession
    path: str

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        block_terms: int = 1 << 16,
    ) -> DataFrame:
        """Return the top ``k`` documents for each query (``item_id``, ``text``).

        Output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive
        scores are returned, and ties go to the smaller id. Queries are broadcast one block of about
        ``block_terms`` terms at a time, so the shards are never shuffled. Each task reuses a
        query's k-th best score as the pruning threshold for its next shard.

        A query without terms, such as a null text, returns no rows, and long queries are not
        truncated. Identical rows are deduplicated. Rows with the same id, or a null id, are ranked
        separately if their texts differ. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        totals = self._shards().agg(F.sum("n_documents"), F.sum("n_terms")).first()
        scoring = _Scoring(k, bm25, *(total or 0 for total in totals))
        term_weights = self._weigh(queries, scoring.n_documents)
        n_entries, n_bytes = term_weights.agg(count("*"), F.sum(length("term"))).first()
        n_blocks = max(1, math.ceil(max(n_entries, (n_bytes or 0) / 64) / block_terms))

        run_dir = new_run_folder(self.spark, "lexical-search")
        with_block_id = term_weights.withColumn(
            "block", pmod(F.hash("item"), lit(n_blocks))
        )
        blocks = publish(
            with_block_id.repartition("block"),
            f"{run_dir}/items",
            partition_by=["block"],
        )
        for block in range(n_blocks):
            entries = blocks.filter(col("block") == block).toArrow()
            self._search_block(entries, scoring, f"{run_dir}/ranking/block={block}")
        return (
            self.spark.read.schema(_RANKING_SCHEMA)
            .parquet(f"{run_dir}/ranking")
            .drop("block")
        )

    def _weigh(self, queries: DataFrame, n_documents: int) -> DataFrame:
        """Return the TF-IDF ``weight`` of each (``item``, ``term``) pair whose term is indexed."""
        distinct_queries = (
            queries.select(col("item_id").cast("long"), "text")
            .toDF("item_id", "text")
            .distinct()
        )
        lower_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
        terms = regexp_extract_all(lower_text, lit(TERM_PATTERN), 0).cast(
            "array<binary>"
        )
        query_key = sha2(format_string("%s:%s", "item_id", "text"), 256)
        term_counts = materialize(
            distinct_queries.withColumn("item", query_key)
            .select("item", "item_id", explode(terms).alias("term"))
            .groupBy("item", "item_id", "term")
            .count(),
            "item-terms",
        )
        idf = floor(1000 * log((2 * n_documents + 2) / (2 * F.sum("n_holders") + 1)))
        idf_by_term = (
            self._shards()
            .select(inline(arrays_zip(col("terms").alias("term"), "n_holders")))
            .join(term_counts.select("term").distinct(), "term", "left_semi")
            .groupBy(col("term").alias("key"))
            .agg(idf.alias("value"))
        )
        with_idf = salted_lookup(
            term_counts, "rarity", col("term"), idf_by_term, spread=col("item")
        )
        weight = (col("count") * col("rarity")).alias("weight")
        entries = with_idf.select("item", "item_id", "term", weight).filter(
            "weight > 0"
        )
        return materialize(entries, "item-weights")

    def _search_block(self, entries: pa.Table, scoring: _Scoring, path: str) -> None:
        queries_broadcast = self.spark.sparkContext.broadcast(
            _to_sparse_vectors(entries)
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, terms, *vectors = queries_broadcast.value
            top_k = TopKCandidates(scoring.k, np.ones(len(item_ids), np.int64))
            for batch in batches:
                for i in range(len(batch)):
                    _search_shard(
                        batch[i : i + 1], terms, SparseRows(*vectors), scoring, top_k
                    )
            yield top_k.hits(item_ids)

        hits = self._shards().drop("n_holders").mapInArrow(search_shards, HITS_SCHEMA)
        publish(
            rank_hits(hits, scoring.k).toDF("item_id", "rank", "doc_id", "score"), path
        )
        queries_broadcast.destroy()

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(self.path)


def write_lexical_index(
    documents: DataFrame, path: str, shard_bytes: int = 1 << 22, leaf_size: int = 32
) -> LexicalIndex:
    """Count the terms in each document's full text and write a new index at ``path``.

    A null or empty text has no terms and doesn't count as a document; a very long one may fill an
    entire shard. Duplicate rows are counted and indexed separately. A row with a null id counts in
    the corpus statistics but is never returned. Other columns are ignored. Searching an empty index
    returns no rows.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard(batch, leaf_size)
            for batch in rebatch_by_text_bytes(batches, shard_bytes)
        )

    input_df = documents.select(col("doc_id").cast("long"), "text").toDF(
        "doc_id", "text"
    )
    publish(
        input_df.mapInArrow(build_shards, _SHARDS_SCHEMA), path, LARGE_ROW_WRITE_OPTIONS
    )
    return LexicalIndex(documents.sparkSession, path)


def _build_shard(documents: pa.RecordBatch, leaf_size: int) -> pa.RecordBatch:
    terms, term_ids, doc_lengths = dictionary_encode_tokens(
        documents["text"], _SEPARATORS
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    doc_term_keys, counts = np.unique(doc_indices << 32 | term_ids, return_counts=True)
    row_sizes = np.bincount(doc_term_keys >> 32, minlength=len(doc_lengths))
    term_counts = SparseRows.of(row_sizes, doc_term_keys & 0xFFFFFFFF, counts)

    has_id = documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    searchable = np.flatnonzero(has_id & (doc_lengths > 0))
    order = searchable[tree_order(term_counts.take(searchable), len(terms), leaf_size)]
    ordered_rows = term_counts.take(order)
    array_columns = {
        "terms": terms,
        "n_holders": np.bincount(term_counts.columns, minlength=len(terms)),
        "doc_ids": documents["doc_id"].take(order),
    }
    binary_columns = {
        "sizes": row_sizes[order],
        "columns": ordered_rows.columns,
        "counts": ordered_rows.values,
    }
    return pa.record_batch(
        {
            "n_documents": [np.count_nonzero(doc_lengths)],
            "n_terms": [len(term_ids)],
            "leaf_size": [leaf_size],
            **{
                name: from_ragged(values, [len(values)])
                for name, values in array_columns.items()
            },
            **{name: [compress(values)] for name, values in binary_columns.items()},
        }
    )


def _to_sparse_vectors(entries: pa.Table) -> tuple:
    """Return a query block's item ids, its distinct terms, and the fields of its ``SparseRows``."""
    entries = entries.sort_by("item")
    items, terms = (
        entries[name].combine_chunks().dictionary_encode() for name in ("item", "term")
    )
    row_sizes = np.bincount(items.indices.to_numpy())
    vectors = SparseRows.of(
        row_sizes, terms.indices.to_numpy(), entries["weight"].to_numpy()
    )
    return (
        entries["item_id"].combine_chunks().take(vectors.starts[:-1]),
        terms.dictionary,
        *vectors,
    )


def _search_shard(
    shard: pa.RecordBatch,
    query_terms: pa.Array,
    queries: SparseRows,
    scoring: _Scoring,
    top_k: TopKCandidates,
) -> None:
    """Search one shard and update ``top_k`` in place.

    Documents are projected onto ``query_terms``: other terms can't contribute to a score, and
    dropping them tightens the ball tree's bounds.
    """
    compressed = (shard[name][0].as_py() for name in ("sizes", "columns", "counts"))
    term_counts = SparseRows.of(*map(decompress, compressed))
    term_mapping = (
        pc.index_in(shard["terms"].flatten(), query_terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    doc_vectors = scoring.bm25.saturate(
        term_counts, scoring.n_documents, scoring.n_terms
    ).project(term_mapping)
    doc_ids = shard["doc_ids"].flatten().to_numpy()
    search_tree(doc_ids, doc_vectors, queries, top_k, shard["leaf_size"][0].as_py())
