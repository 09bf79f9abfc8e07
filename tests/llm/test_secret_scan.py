"""Tests that detected secrets match a Python regex reference and are classified by ownership."""

import hashlib
import random
import re

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.llm import queries
from topicshelf.llm.secret_scan import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "Q7W2" * 4


def brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_finding_fields(result_df, *fields):
    rows = sorted(records(result_df), key=lambda row: row["doc_id"] or 0)
    return [
        [tuple(finding[field] for field in fields) for finding in row["findings"]]
        for row in rows
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force(text)
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    result_df = queries.document_secrets(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(result_df, *result_df.columns[:6]) == sorted(expected)


def test_random_and_edge_case_texts_match_brute_force(spark):
    fragments = [
        "token",
        "ToKeN",
        "api_key",
        "=",
        ": ",
        '"',
        "😀",
        "\n",
        "ab12" * 3,
        "ſecret",
    ]
    fragments += [ACCESS_KEY]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        f"{prose(1, 100_000)} " + "secret:abcdef " * 5000,
    ]
    result_df = scan_secrets(with_clashing_columns(documents(spark, enumerate(texts))))
    spans = collect_finding_fields(result_df, "kind", "start", "end")
    non_opaque_spans = [[span for span in row if span[0] != "opaque"] for row in spans]
    assert non_opaque_spans == list(map(brute_force, texts))


def test_ownership_separates_examples_from_live_credentials(spark):
    example_token = "token=k3j4h5g6f7."
    live_token = "token=z9y8x7w6v5"
    opaque_token = "Zx9Qw8Er7Ty6Ui5Op4As3"
    rows = [
        (i, f"{example_token} {opaque_token}", None, f"owner{i}") for i in range(1, 6)
    ]
    rows += [(i, live_token, None, "one owner") for i in range(6, 12)]
    rows += [
        (12, "password=changeme"),
        (13, opaque_token[::-1]),
        (13, opaque_token[::-1]),
    ]
    rows += [
        (14, "secret=m1n2b3v4", None, "a"),
        (15, "secret=m1n2b3v4", None, "b"),
        (None, None),
    ]
    result_df = scan_secrets(documents(spark, rows))
    assert collect_finding_fields(
        result_df, "kind", "owners", "repositories", "verdict"
    ) == [
        [],
        *[[("assign", 5, 5, "example")]] * 5,
        *[[("assign", 1, 6, "live")]] * 6,
        [("assign", 1, 1, "placeholder")],
        *[[("opaque", 1, 1, "live")]] * 2,
        *[[("assign", 2, 2, "shared")]] * 2,
    ]
    assert "z9y8x7w6v5" not in str(records(result_df))


def test_empty_input_returns_no_rows(spark):
    assert records(scan_secrets(documents(spark, []))) == []
