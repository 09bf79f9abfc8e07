"""Tests that packed chunks reproduce the tokenizer's IDs and that no sequence needs padding."""

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.errors import InvalidRequestError
from topicshelf.llm import queries, word_tokens
from topicshelf.llm.packing import PackingSettings, pack_documents, write_buckets
from topicshelf.llm.tables import TOKENIZER_FILE, default_tokenizer
from topicshelf.llm.word_tokens import TextEncoder

CHUNK_COLUMNS = ("doc_id", "start", "length", "ids", "doc_tokens")


def packed(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def brute_force_chunks(rows, max_length=4096):
    tokenizer = Tokenizer.from_str(default_tokenizer())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start, length = 0, max_length
        while start < len(token_ids):
            while start + length > len(token_ids):
                length //= 2
            yield doc_id, start, length, packed(token_ids[start : start + length]), len(
                token_ids
            )
            start += length


def test_sample_corpus_matches_brute_force(spark, sample_dir, distributed):
    chunks = brute_force_chunks(stored_rows(sample_dir, "documents", "doc_id", "text"))
    sorted_chunks = sorted(chunks, key=lambda chunk: (-chunk[2], *chunk[:2]))
    expected = [
        (doc_id, start, length, zlib.crc32(token_ids), doc_tokens, sequence_id, 0)
        for sequence_id, (doc_id, start, length, token_ids, doc_tokens) in enumerate(
            sorted_chunks
        )
    ]
    assert collect_sorted_tuples(
        queries.packed_sequences(spark, sample_dir).drop("batch")
    ) == sorted(expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(word_tokens, "CHARS_AT_ONCE", 3)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    edge_cases = [
        "'s",
        "'LL",
        "e\u0301",
        "İ",
        "ΟΔΟΣ",
        "中，",
        "😀",
        "\u2028",
        "<|endoftext|>",
        "a" * 47,
    ]
    fragments = [
        *map(chr, range(0x180)),
        *edge_cases * 5,
        *prose(1, 300).split(),
        *" " * 200,
        *".,%" * 20,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    encoder = TextEncoder(tokenizer_json)
    assert encoder.encode(pa.array(["skipped", *texts, None])[1:]).tolist() == [
        *expected,
        b"",
    ]
    assert encoder.encode(pa.array([None], pa.string())).tolist() == [b""]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "a " * 4094,
        "a " * 4095,
        "a " * 4096,
        "x" * 9000,
        prose(1, 100_000),
    ]
    rows = [
        (None, "no id"),
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (20, "one more text"),
    ]
    result_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), default_tokenizer()
    )
    expected = Counter(brute_force_chunks(rows))
    assert Counter(collect_sorted_tuples(result_df, *CHUNK_COLUMNS)) == expected
    assert collect_sorted_tuples(result_df, "sequence_id") == [
        (i,) for i in range(expected.total())
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately contains invalid UTF-8.
    docs_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"one \xff").cast("string")
    )
    result_df = pack_documents(docs_df, default_tokenizer())
    assert collect_sorted_tuples(result_df, *CHUNK_COLUMNS) == list(
        brute_force_chunks([(1, "one \ufffd")])
    )


def test_buckets_are_partitioned_by_length_and_split_into_full_batches(
    spark, tmp_path, distributed
):
    rows = [(i, prose(i, i % 13)) for i in range(100)]
    settings = PackingSettings(max_length=8, batch_tokens=32)
    write_buckets(
        pack_documents(documents(spark, rows), default_tokenizer(), settings), tmp_path
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), *CHUNK_COLUMNS
    ) == list(brute_force_chunks(rows, 8))
    for length in (1, 2, 4, 8):
        bucket_df = spark.read.parquet(str(tmp_path / f"length={length}"))
        batches = [
            batch
            for _, batch in collect_sorted_tuples(bucket_df, "sequence_id", "batch")
        ]
        assert batches == [i * length // 32 for i in range(len(batches))]


def test_empty_input_returns_no_rows(spark):
    assert records(pack_documents(documents(spark, []), default_tokenizer())) == []


@pytest.mark.parametrize(
    "options", [{"max_length": 0}, {"max_length": 96}, {"batch_tokens": 5000}]
)
def test_rejects_lengths_that_require_padding(options):
    with pytest.raises(InvalidRequestError):
        PackingSettings(**options)
