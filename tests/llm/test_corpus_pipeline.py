"""Test that the pipeline applies each stage in order and leaves clean documents unchanged."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, replace_words, prose, with_clashing_columns
from topicshelf.execution import create_local_df
from topicshelf.llm import queries
from topicshelf.llm.byte_pairs import decode_documents, encode_documents
from topicshelf.llm.fingerprints import sketch_documents
from topicshelf.llm.tables import SCHEMAS, default_ranks, read_table

LEAKED_TEXT = prose(900, 15)


def write_test_tables(spark, tables_dir, rows):
    documents(spark, rows).write.parquet(str(tables_dir / "documents.parquet"))
    benchmark_df = create_local_df(
        spark, [{"item_id": 0, "text": LEAKED_TEXT}], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(str(tables_dir / "benchmark.parquet"))
    return str(tables_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {i: prose(i, 80) for i in range(12)}
    texts = {
        i: f"{text}\nviewed {i} times this week" for i, text in clean_texts.items()
    }
    texts |= {
        20: "12345",
        21: None,
        22: clean_texts[3],
        23: replace_words(clean_texts[4], [9], "e"),
    }
    texts |= {24: f"{prose(24, 50)} {LEAKED_TEXT}"}
    tables_dir = write_test_tables(
        spark, tmp_path, [(i, text, "en") for i, text in texts.items()]
    )
    corpus_pipeline.main([tables_dir, f"{tables_dir}/tokens"], spark)
    decoded_df = decode_documents(
        spark.read.parquet(f"{tables_dir}/tokens"), default_ranks()
    )
    expected = {**clean_texts, 0: texts[0]}
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
        (i, t.encode()) for i, t in expected.items()
    ]


def test_encoding_stage_round_trips_text(spark, tmp_path):
    rows = [(1, prose(1, 40)), (2, "naïve 山\n🙂"), (3, ""), (4, None)]
    docs = documents(spark, rows)
    result_df = corpus_pipeline.encode_as_tokens(spark, docs, str(tmp_path))
    digests = [(i, sha256((text or "").encode()).hexdigest()) for i, text in rows]
    assert collect_sorted_tuples(result_df, "doc_id", "decoded_sha256") == digests
    assert collect_sorted_tuples(
        result_df.drop("decoded_sha256")
    ) == collect_sorted_tuples(encode_documents(docs, default_ranks()))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_test_tables(spark, tmp_path, [])))
        == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("byte_pair_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept):
    duplicate_row = (3, prose(3, 30), "en")
    long_row = (4, prose(4, 50_000))
    rows = [
        (None, prose(0, 30)),
        (1, None, "en"),
        (2, ""),
        duplicate_row,
        duplicate_row,
        long_row,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_test_tables(spark, tmp_path, [])
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")] == kept
    assert name == "byte_pair_encoding" or result_df.dtypes == docs.dtypes


def test_sketch_shard_and_secret_scan_plans_have_no_python_operators(spark, sample_dir):
    sketches_df = sketch_documents(read_table(spark, sample_dir, "documents"))
    shards_df = queries.document_shards(spark, sample_dir)
    for result_df in (
        sketches_df,
        shards_df,
        queries.document_secrets(spark, sample_dir),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )
