"""Test that winnowing finds the same matches as a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.execution import create_local_df
from topicshelf.llm import queries
from topicshelf.llm.arrays import mix64
from topicshelf.llm.decontamination import drop_contaminated, find_contamination
from topicshelf.llm.tables import SCHEMAS
from topicshelf.llm.winnowing import winnow


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def benchmark(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_local_df(spark, rows, SCHEMAS["benchmark"])


def collect_contaminated_words(df):
    for row in sorted(records(df), key=lambda row: row["doc_id"]):
        spans = row["spans"]
        assert all(
            left["end"] < right["start"] for left, right in zip(spans, spans[1:])
        )
        positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        yield row["doc_id"], row["n_words"], positions, row["item_ids"]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    items = stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, positions, item_ids in brute_force_contamination(
        rows, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, num_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, sample_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("filter_bits", [64, 2**26])
def test_matches_brute_force_with_tied_hashes_and_varied_item_lengths(
    spark, filter_bits
):
    rng = random.Random(filter_bits)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(200)]
    items = [(n, ",".join(rng.choices("AB", k=n))) for n in range(5, 25)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 10, filter_bits
    )
    assert list(collect_contaminated_words(result_df)) == list(
        brute_force_contamination(rows, items)
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    item_words = prose(1, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words)),
        (2, " ".join(item_words)),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Zürich"), (None, "no id"), (6, "la " * 40)]
    texts = [
        None,
        "",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "_".join(item_words[20:]).upper(),
    ]
    texts += [
        "ZÜRICH zürich",
        "has no ID.",
        "la " * 5000,
        f"{prose(2, 200_000)} {' '.join(item_words)}",
    ]
    rows = list(enumerate(texts))
    docs = with_clashing_columns(documents(spark, rows))
    actual = list(
        collect_contaminated_words(find_contamination(docs, benchmark(spark, items)))
    )
    assert actual == list(brute_force_contamination(rows, items))
    assert [len(positions) for _, _, positions, _ in actual] == [
        0,
        0,
        0,
        0,
        10,
        1,
        2,
        5000,
        30,
    ]


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    leaked_text = prose(3, 12)
    clean_text = prose(4, 12)
    rows = [
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, clean_text),
        (2, None),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, leaked_text)]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
        (2, None),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    rows = [(1, "a few words")]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert (
        records(find_contamination(documents(spark, []), benchmark(spark, rows))) == []
    )


def test_winnow_selects_minimum_ngram_hash_in_every_window():
    hashes = mix64(np.random.default_rng(0).integers(50, size=70_000).astype(np.uint64))
    fingerprints = winnow(
        hashes, 3, 9, np.array([0, 100, 105]), np.array([100, 105, 70_002])
    )
    position_by_window = {
        window: position
        for position, start, end in zip(
            fingerprints.positions, fingerprints.starts, fingerprints.ends
        )
        for window in range(start, end - 8)
    }
    windows = [*range(92), *range(105, 69_994)]
    assert position_by_window == {
        window: window + hashes[window : window + 7].argmin() for window in windows
    }
