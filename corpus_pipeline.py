"""Turn raw documents into a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
All but the last return the ``documents`` schema. Every stage processes texts without truncation,
ignores and drops extra columns regardless of name, and returns no rows for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from halfwave.llm import bpe, queries
from halfwave.llm.classifier import score_documents
from halfwave.llm.mixing import repeat_copies
from halfwave.llm.pieces import tokenizer_path
from halfwave.llm.simhash import drop_near_duplicates
from halfwave.llm.substrings import remove_repeated_passages
from halfwave.llm.tables import read_corpus_table
from halfwave.session import new_run_folder
from halfwave.sinks.publish import is_published, publish, releasing_shuffles

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Spark's default batch sizes suit small rows. With full documents, buffers exceed 100 MB per task.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on the tables in ``sf_dir``.

    Texts with no words, including null and empty ones, are dropped. Duplicate rows are treated
    identically.
    """
    docs = _with_small_batch_session(docs)
    scored_df = score_documents(docs, queries.fit_quality_model(spark, sf_dir))
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select(
        *_DOCUMENT_COLUMNS
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts form a single group. Identical rows are also deduplicated.
    """
    docs = _with_small_batch_session(docs)
    deduplicated_df = drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return deduplicated_df.select(*_DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop documents left with no words.

    Documents without repeated passages, including null and empty ones, pass through unchanged.
    Any remaining text is kept, however short, without another quality check. Duplicate rows count
    as repeats of each other, so all are dropped if they reach the minimum passage length.
    """
    docs = _with_small_batch_session(docs)
    is_unchanged = col("n_removed") == 0
    return (
        remove_repeated_passages(docs, queries.WINDOW_WORDS)
        .filter(is_unchanged | (col("text") != ""))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*_DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each zero, one or two times.

    Copies keep their original id. Texts with no words, including null and empty ones, are dropped.
    Duplicate rows are treated identically.
    """
    return repeat_copies(queries.plan_training_mix(docs)).select(*_DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ``ids``, token count and a hash of the decoded text.

    Null and empty texts produce no tokens. Each copy of a document produces its own row.
    """
    docs = _with_small_batch_session(docs)
    return bpe.round_trip(docs, tokenizer_path(queries.WORD_TOKENIZER)).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes a table named after it under ``output``, which the next stage reads. A rerun
    with the same directory skips completed stages, so use a new directory for new input.
    ``output`` defaults to a new directory under the shared checkpoint directory.
    """
    output = output or new_run_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not is_published(spark, path):
            result_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(result_df.sparkSession):
                publish(result_df, path)
        docs = spark.read.parquet(path)
    return docs


def _with_small_batch_session(docs: DataFrame) -> DataFrame:
    """Rebind ``docs`` to a new small-batch session, leaving the caller's config unchanged."""
    spark = docs.sparkSession
    view_name = f"documents_{uuid.uuid4().hex}"
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (_SMALL_BATCH_CONF | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    docs.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
