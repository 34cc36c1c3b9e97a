"""Queries that run the corpus operators on a directory of tables, with production settings.

Each query takes ``(spark, sf_dir)`` and summarizes its operator's output as counts and digests, so
that runs can be compared. Where the result can be expressed in SQL, a reference DuckDB statement
follows the query, and the tests compare the two.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from halfwave.llm import bpe
from halfwave.llm.classifier import NeighborModel, fit_neighbors, score_documents
from halfwave.llm.columns import text_or_empty, split_words
from halfwave.llm.language_model import score_with_language_model
from halfwave.llm.lexical import write_lexical_index
from halfwave.llm.main_text import extract_main_text
from halfwave.llm.manifest import write_manifest
from halfwave.llm.mixing import plan_mix, rotating_weights
from halfwave.llm.pieces import tokenizer_path
from halfwave.llm.postorder_log import siblings_of
from halfwave.llm.quality_rules import apply_quality_rules
from halfwave.llm.search import quantize, top_inner_products
from halfwave.llm.sharding import build_balanced_tree, shard_of, write_shards
from halfwave.llm.simhash import near_duplicate_classes
from halfwave.llm.substrings import remove_repeated_passages
from halfwave.llm.tables import read_corpus_table
from halfwave.llm.token_store import write_token_store
from halfwave.session import new_run_folder
from halfwave.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
N_SHARDS = 24
WINDOW_WORDS = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_QUALITY_SCORE = 0.3


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a token store and return each document's stored offset, token count and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    store = write_token_store(
        read_corpus_table(spark, sf_dir, "documents"),
        new_run_folder(spark, "token-store"),
        tokenizer_path(BYTE_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return store.documents().mapInArrow(compute_checksums, schema)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return bpe.round_trip(documents, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_of_words(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 24 shards, and return their assignments for both 24 and 25 shards."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    sharded = write_shards(
        documents, build_balanced_tree(N_SHARDS), new_run_folder(spark, "shards")
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", build_balanced_tree(N_SHARDS + 1)).alias("grown_shard"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=1024)
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more, and summarize each remaining text."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return remove_repeated_passages(documents, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256_of_words(split_words(text_or_empty())).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS pos
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), counted AS (
    SELECT doc_id, pos, word,
           pos + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), kept AS (
    SELECT doc_id, pos, word
    FROM counted
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 34 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    clusters = near_duplicate_classes(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using ``source`` as the host."""
    return apply_quality_rules(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
    )


def plan_training_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix: source weights cycle 3, 1, 2; 150% word budget; at most 2 copies per document."""
    return plan_mix(documents, rotating_weights([3, 1, 2]), budget=1.5, max_copies=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_training_mix(read_corpus_table(spark, sf_dir, "documents"))
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    detail_cols = "source", "copies", "chance"
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, *detail_cols
    )


def fit_quality_model(spark: SparkSession, sf_dir: str) -> NeighborModel:
    """Fit the quality classifier on the labels of the training split (80% of documents)."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_neighbors(read_corpus_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return score_documents(documents, fit_quality_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return score_with_language_model(documents, trains=_id_checksum() % 7 != 2).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    index = write_lexical_index(documents, new_run_folder(spark, "lexical-index"))
    return index.search(read_corpus_table(spark, sf_dir, "benchmark"), k=10)


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT false, item_id, text FROM benchmark
), counts AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM (SELECT is_document, id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counts WHERE is_document
), scores AS (
    SELECT q.id AS item_id, doc_id,
           sum(q.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * n * n_documents // n_terms)))
           )::BIGINT AS score
    FROM counts q JOIN postings p USING (term)
    WHERE NOT q.is_document
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a manifest of all documents, and verify each of them against it."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return audit_copy(documents, documents)


def audit_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Write a manifest of ``documents``, and verify each row of ``copy`` against it."""
    manifest = write_manifest(
        documents, new_run_folder(documents.sparkSession, "manifest")
    )
    siblings = flatten(transform("proof", siblings_of))
    return manifest.verify(copy).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def _is_held_out() -> Column:
    return _id_checksum() % 5 == 0


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string"))


def _sha256_of_words(words: Column) -> Column:
    return sha2(array_join(words, " "), 256)
