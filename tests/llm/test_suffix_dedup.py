"""Tests that sparse suffix array deduplication matches a brute-force sliding-window reference."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.llm import queries, repeats, suffix_dedup
from topicshelf.llm.multikey_sort import multikey_quicksort
from topicshelf.llm.suffix_dedup import remove_repeated_substrings


def brute_force_dedup(rows, length=50):
    seen_windows = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + length] = b"\1" * length
        seen_windows.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(rows)
    ]
    assert (
        collect_sorted_tuples(queries.repeated_substrings(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("length", [2, 13, 20])
def test_deduplicates_binary_alphabet_texts_across_buckets(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "KEYS_PER_BUCKET", 300)
    rng = random.Random(length)
    char_lists = (rng.choices("a\0", [4, 1], k=rng.randint(0, 90)) for _ in range(150))
    rows = list(enumerate(map("".join, char_lists)))
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, suffixes_per_bucket=150
    )
    assert collect_sorted_tuples(result_df) == list(brute_force_dedup(rows, length))


def test_deduplicates_frequent_passage_across_buckets(spark):
    passage = prose(0, 9)
    rows = [
        (i, f"{prose(i, 3)}{passage[i % 7 :]}{prose(-i, 3)}") for i in range(1, 300)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), suffixes_per_bucket=60
    )
    assert collect_sorted_tuples(result_df) == list(brute_force_dedup(rows))


def test_handles_edge_case_texts(spark):
    text, long_text = prose(1, 40), prose(2, 200_000)
    texts = [
        None,
        "",
        text[:50] + "#" + text[:50],
        text[:49],
        text[:50],
        text[50:80],
        text[80:110],
    ]
    texts += [
        text[50:110],
        "é" * 40 + "ä",
        "ö" + "é" * 30 + "ü",
        long_text,
        f"x{long_text[9:-9]}y",
    ]
    rows = list(enumerate([*texts, "a" * 20_000, "a" * 30_000], -3))
    result_df = remove_repeated_substrings(
        with_clashing_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(result_df) == list(brute_force_dedup(rows))


@pytest.mark.parametrize("length", [3, 50])
def test_deduplicates_partially_matching_periodic_runs_across_chunks(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 200)
    rng = random.Random(length)
    patterns = ["-", "ab", "abc", "aab", prose(1, 1), prose(2, 3), prose(3, 5)]

    def make_periodic_run():
        start = rng.randrange(9)
        return (rng.choice(patterns) * 400)[
            start : start + length + rng.choice([0, 1, 4, 300])
        ]

    texts = sorted(
        (f"{make_periodic_run()}{prose(i, 1)}{make_periodic_run()}" for i in range(60)),
        key=len,
    )
    rows = list(enumerate(texts))
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, suffixes_per_bucket=200
    )
    assert collect_sorted_tuples(result_df) == list(brute_force_dedup(rows, length))


def test_removes_exact_span_of_large_single_byte_run(spark):
    size = 4 * 2**20
    rows = [(1, "a" * size), (2, f"b{'a' * size}c{'a' * 49}")]
    result_df = remove_repeated_substrings(documents(spark, rows)).filter("doc_id = 2")
    expected_spans = [{"start": 1, "end": size + 1}]
    assert collect_sorted_tuples(result_df) == [
        (2, size + 51, expected_spans, b"bc" + b"a" * 49)
    ]


@pytest.mark.parametrize("unit", ["a", prose(1, 1000)], ids=["one byte", "prose"])
def test_long_text_stays_within_documented_memory_limit(unit):
    text = unit * (4 * 2**20 // len(unit))
    positions = suffix_dedup._prefix_keys(pa.array([text]), 50).places
    full_span = pa.record_batch({"start": [0], "end": [len(text)]}).to_struct_array()
    columns = {"doc_id": [1], "text_hash": [1], "text": [text], "places": [positions]}
    batch = pa.record_batch(
        {**columns, "cuts": pa.ListArray.from_arrays([0, 1], full_span)}
    )
    tracemalloc.start()
    num_suffixes = sum(map(len, suffix_dedup._extract_suffixes([batch], 50)))
    list(suffix_dedup._remove_spans([batch]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 0 < num_suffixes < len(text) / 10 and peak_bytes < 40 * len(text)


def test_handles_null_and_duplicate_ids(spark):
    text, other_text = prose(3, 20), prose(4, 20)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, other_text)]
    actual = collect_sorted_tuples(
        remove_repeated_substrings(documents(spark, rows)), "doc_id", "kept"
    )
    text_bytes = text.encode()
    assert actual == [
        (None, text_bytes),
        (1, text_bytes),
        (1, text_bytes),
        (2, b""),
        (2, other_text.encode()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_substrings(documents(spark, []))) == []


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_multikey_quicksort_orders_bytes(count):
    strings = np.random.default_rng(count).choice([0, 255], (count, 19), p=[0.9, 0.1])
    sort_indices, run_starts = multikey_quicksort(strings.astype(np.uint8))
    ordered = strings[sort_indices].tolist()
    assert ordered == sorted(strings.tolist())
    assert run_starts.tolist() == [
        i for i in range(count) if i == 0 or ordered[i] != ordered[i - 1]
    ]
