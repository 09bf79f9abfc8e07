"""Tests for bottom-k sketches: exact small-set results, large-set estimates and lossless merges."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    spark_hash,
    stored_rows,
    with_clashing_columns,
)
from topicshelf.execution import create_local_df
from topicshelf.llm.fingerprints import (
    BottomKSketcher,
    from_fingerprint,
    merge_sketches,
    sketch_documents,
    to_fingerprint,
)
from topicshelf.llm.tables import read_table


def compute_sketch_estimates(spark, sketcher, *pairs):
    pairs_df = create_local_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    a, b = col("a"), col("b")
    sketches_df = pairs_df.withColumns(
        {"a": sketcher.of_text(a), "b": sketcher.of_text(b)}
    )
    metrics = (
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def test_sample_corpus_sketches_contain_smallest_shingle_hashes(spark, sample_dir):
    def compute_sketch(text):
        word_hashes = [
            spark_hash(word.encode())
            for word in re.findall(r"\S+", text.lower(), re.ASCII)
        ]
        shingles = (word_hashes[i : i + 5] for i in range(max(len(word_hashes) - 4, 1)))
        return sorted(
            {spark_hash(*shingle) % 2**64 >> 1 for shingle in shingles if shingle}
        )[:64]

    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    result_df = sketch_documents(read_table(spark, sample_dir, "documents"))
    assert collect_sorted_tuples(result_df, "doc_id", "sketch") == sorted(
        (i, compute_sketch(text)) for i, text in rows
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    pairs = [
        ("a b c d e f", "A b\tc d e  f g h"),
        ("a b c d e f g h", "a b c d e f"),
        ("one two", "one two"),
        ("one two", "two one"),
        ("la " * 9000, "la " * 5),
        (None, " "),
        ("", "word"),
    ]
    expected = [
        (0.5, 1, 2),
        (0.5, 0.5, 4),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
    ]
    assert compute_sketch_estimates(spark, BottomKSketcher(), *pairs) == expected


def test_estimates_for_long_texts_cover_all_words(spark):
    words = prose(1, 150_000).split()
    pair = " ".join(words[:100_000]), " ".join(words[50_000:])
    [(resemblance, containment, distinct_count)] = compute_sketch_estimates(
        spark, BottomKSketcher(k=1024), pair
    )
    assert resemblance == pytest.approx(1 / 3, abs=0.05)
    assert containment == pytest.approx(1 / 2, abs=0.05)
    assert distinct_count == pytest.approx(100_000, rel=0.1)


def test_sketch_is_independent_of_chunk_size_and_round_trips_as_fingerprint(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(None, prose(2, 700)), (1, None), (1, None)])
    )
    unchunked_df = sketch_documents(docs_df, BottomKSketcher(shingles_per_part=10_000))
    chunked_df = sketch_documents(unchunked_df, BottomKSketcher(shingles_per_part=7))
    assert chunked_df.columns == [*docs_df.columns, "sketch"]
    restored_df = chunked_df.select(from_fingerprint(to_fingerprint(col("sketch"))))
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(
        unchunked_df, "sketch"
    )
    assert [len(sketch) for (sketch,) in collect_sorted_tuples(restored_df)] == [
        0,
        0,
        64,
    ]


def test_merged_sketches_match_full_text_sketch(spark):
    words = prose(3, 1000).split()
    chunks = [
        (i, " ".join(words[i : i + 104]), None, "book") for i in range(0, 1000, 100)
    ]
    rows = [*chunks, (-1, " ".join(words), None, None), (-2, "", None, "blank")]
    merged = dict(
        collect_sorted_tuples(
            merge_sketches(sketch_documents(documents(spark, rows)), ["source"])
        )
    )
    assert merged["book"] == merged[None] and len(merged["book"]) == 64
    assert merged["blank"] == []


def test_empty_input_returns_no_rows(spark):
    assert (
        records(merge_sketches(sketch_documents(documents(spark, [])), ["source"]))
        == []
    )
