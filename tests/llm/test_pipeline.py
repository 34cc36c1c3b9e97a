"""Tests that each pipeline stage applies its transformation and each query handles empty tables."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfwave.llm import queries
from halfwave.llm.pieces import tokenizer_path
from halfwave.llm.tables import read_corpus_table
from halfwave.sinks.publish import materialize
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import Stop, assert_rows_equal, read_records, crash_before_rename

EXPECTED_SCHEMAS = {
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.sharded_documents: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.deduplicated_passages: (
        "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string"
    ),
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.benchmark_matches: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    queries.manifest_proofs: (
        "doc_id:bigint,leaf:string,subroot:string,root:string,proof_sha256:string,"
        "folded_root:string,verified:boolean"
    ),
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_tokens:bigint,ids:array<int>",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_tables_return_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result_df = query(spark, empty_corpus_dir)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


def test_stage_uses_small_batches_without_changing_session_config(spark, small_dir):
    conf_keys = (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    )
    session = spark.newSession()
    session.conf.set(conf_keys[0], "77")
    result_df = corpus_pipeline.encode_texts(
        session, documents(session, [(1, "text")]), small_dir
    )
    assert [session.conf.get(key, None) for key in conf_keys] == ["77", None]
    assert [result_df.sparkSession.conf.get(key) for key in conf_keys] == [
        "77",
        "4000000",
    ]


def test_rerun_skips_completed_stages(spark, small_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_before_rename(patch, "/source_mixing")
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    stages = corpus_pipeline.STAGES
    completed_stubs = [
        (name, lambda *_: pytest.fail("ran again")) for name, _ in stages[:3]
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stubs + stages[3:])
    encoded_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert (
        encoded_df.count()
        == spark.read.parquet(f"{tmp_path}/source_mixing").count()
        > 100
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_as_documented(spark, small_dir, name):
    rows = make_edge_case_rows()
    empty_doc_ids = {0, 1, 2}
    docs_df = documents(
        spark, rows, "score key n_removed copies ids size fingerprint decoded"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir).collect()
    input_counts, output_counts = (
        Counter(row[0] for row in records) for records in (rows, result)
    )
    if name != "bpe_encoding":
        assert set(map(tuple, result)) <= {(*row, None, None, None)[:5] for row in rows}
    if name == "quality_classifier":
        assert not empty_doc_ids & output_counts.keys() and output_counts[101] in (0, 2)
    elif name == "simhash_near_dedup":
        assert output_counts == input_counts - Counter([1, 2, 101])
    elif name == "substring_dedup":
        assert output_counts == input_counts - Counter([101, 101])
    elif name == "source_mixing":
        assert (
            input_counts.keys() - output_counts.keys() == empty_doc_ids
            and output_counts[101] in (2, 4)
        )
    else:
        assert (
            output_counts == input_counts
            and {row.doc_id for row in result if not row.ids} == empty_doc_ids
        )


def test_each_stage_transforms_injected_rows(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_records(sample_dir, "labels") if row["quality"]
    }
    texts = {
        row["text"]
        for row in read_records(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    }
    first, second, third = sorted(texts, key=len)[-30::10]
    passage = prose("passage", 40)
    # Inject synthetic cases: a low-quality document, duplicates and a shared passage.
    rows = make_edge_case_rows() + [
        (
            500,
            first.replace(" ", "$$$ ").replace("e$$$", "e&&&").replace("n$$$", "n%%%"),
        ),
        *((501 + i, first, "en", "a", len(first)) for i in range(3)),
        (510, f"{second} {passage}", "en", "a"),
        (511, f"{passage} {third}", "en", "a"),
    ]

    docs_df, outputs = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == read_corpus_table(spark, sample_dir, "documents").dtypes
        )
        extra_columns_df = docs_df.selectExpr(
            "*", "1 score", "2 key", "3 n_removed", "4 copies", "5 ids"
        )
        docs_df = materialize(stage(spark, extra_columns_df, sample_dir), name)
        outputs.append(docs_df.collect())
    _, _, deduplicated, mixed, encoded = outputs

    injected_ids = [
        sorted(row.doc_id for row in output if row.doc_id in range(500, 600))
        for output in outputs
    ]
    assert injected_ids[:3] == [
        [501, 502, 503, 510, 511],
        [501, 510, 511],
        [501, 510, 511],
    ]
    deduplicated_by_id = {row.doc_id: (row.text, row.n_chars) for row in deduplicated}
    assert [deduplicated_by_id[doc_id] for doc_id in injected_ids[2]] == [
        (text, len(text)) for text in (first, second, third)
    ]
    assert Counter(injected_ids[3]) == {501: 2, 510: 2, 511: 2} and set(mixed) <= set(
        deduplicated
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert_rows_equal([(row.doc_id, row.ids) for row in encoded], expected)
