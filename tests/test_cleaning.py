"""Tests for the cleaning rules and the order in which they are applied."""

import pytest

from tests.builders import make_paper, papers
from tests.comparison import collect_sorted_tuples
from topicshelf.operators import cleaning
from topicshelf.plans.ingest import audit_cleaning
from topicshelf.sources.corpus import publish


@pytest.fixture
def collected(spark):
    titles_and_lengths = [
        ("<b>Deep</b>  Nets\n", 100),
        ("Deep Nets", 150),
        ("deep nets", 100),
        ("Short first", 99),
        ("Short first", 200),
        (None, 200),
        ("No body", None),
        ("if a < b and c > d", 100),
        (" ", 200),
    ]
    rows = [
        make_paper(seq, title=title, summary=length and "𝔽" * length)
        for seq, (title, length) in enumerate(titles_and_lengths, start=1)
    ]
    return papers(spark, reversed(rows))


def test_deduplicates_titles_before_quality_filters(collected):
    expected = [(1, "Deep Nets"), (3, "deep nets"), (8, "if a d")]
    assert (
        collect_sorted_tuples(cleaning.clean_corpus(collected), "seq", "title")
        == expected
    )


def test_in_place_cleaning_is_idempotent(collected, tmp_path):
    path = tmp_path / "a corpus"
    published_df = publish(cleaning.clean_corpus(collected), path)
    expected = collect_sorted_tuples(published_df)
    assert (
        collect_sorted_tuples(publish(cleaning.clean_corpus(published_df), path))
        == expected
    )


def test_title_counts_sum_to_input_row_count(collected):
    title_counts = collect_sorted_tuples(
        cleaning.count_title_copies(collected), "seq", "copies"
    )
    assert title_counts == [(1, 2), (3, 1), (4, 2), (6, 2), (7, 1), (8, 1)]


def test_audit_writes_removed_rows_unchanged_with_outcome(spark, collected, tmp_path):
    funnel_df = audit_cleaning(collected, tmp_path / "removed")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "removed")), "seq", "title", "outcome"
    ) == [
        (2, "Deep Nets", "duplicate_title"),
        (4, "Short first", "short_summary"),
        (5, "Short first", "duplicate_title"),
        (6, None, "blank_title"),
        (7, "No body", "blank_summary"),
        (9, " ", "duplicate_title"),
    ]
    assert ("cs.LG", "kept", 3, pytest.approx(100 / 3)) in collect_sorted_tuples(
        funnel_df
    )
