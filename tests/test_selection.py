"""Tests for category quotas, keyword sampling and collection requests."""

import pytest

from tests.builders import day, entry, feed, make_paper, papers, table
from tests.comparison import collect_sorted_tuples
from topicshelf import defaults
from topicshelf.errors import InvalidRequestError
from topicshelf.operators import selection
from topicshelf.operators.collect_requests import run_collect_requests
from topicshelf.operators.selection import CollectRequest
from topicshelf.sources.schemas import TABLE_SCHEMAS
from topicshelf.sources.tables import TableReader

ALLOWED = ["cs.LG", "cs.AI"]


@pytest.mark.parametrize(
    ("max_results", "categories", "quota", "depth", "primary_depth"),
    [(5000, 30, 166, 332, 498), (5000, 11, 454, 908, 500), (100, 30, 10, 20, 30)],
)
def test_quota_and_depth(max_results, categories, quota, depth, primary_depth):
    codes = ["cs.LG"] * categories
    assert CollectRequest(codes, max_results).quota == quota
    assert CollectRequest(codes, max_results).depth == depth
    assert CollectRequest(codes, max_results, primary_mode=True).depth == primary_depth


def test_defaults_match_sample_tables(spark, sample_dir):
    reader = TableReader(spark, sample_dir)
    assert defaults.STOP_WORDS == reader.stop_words()
    assert defaults.ALLOWED_CATEGORIES == reader.allowed_categories()
    assert defaults.REQUESTED_CATEGORIES == reader.default_categories()


def test_quota_is_filled_only_within_candidate_depth(spark):
    primary_categories = ["cs.LG"] * 10 + ["cs.AI"] * 2 + ["econ.GN"] * 18
    papers_df = papers(
        spark,
        [
            make_paper(seq, primary_category=code)
            for seq, code in enumerate(primary_categories)
        ],
    )

    def get_sampled_seqs(primary_mode, strict=False):
        request = CollectRequest(["cs.LG"], 0, primary_mode)
        sample_df = selection.sample_by_category(papers_df, request, ALLOWED, strict)
        return [seq for _, seq in collect_sorted_tuples(sample_df, "rank", "seq")]

    assert get_sampled_seqs(primary_mode=False) == [11, 10]
    assert get_sampled_seqs(primary_mode=True) == list(range(11, 1, -1))
    assert get_sampled_seqs(primary_mode=True, strict=True) == list(range(9, -1, -1))


def test_large_quota_is_exact_with_ties_on_cutoff_date(spark, distributed):
    rows = [
        make_paper(n, id=f"{n:04}", published=day(-(n // 70)) if n < 2500 else None)
        for n in range(3000)
    ]
    sample_df = selection.sample_by_category(
        papers(spark, rows), CollectRequest(["cs.LG"], 1100), ALLOWED
    )
    assert collect_sorted_tuples(sample_df, "rank", "seq") == [
        (n + 1, n) for n in range(1100)
    ]


def test_papers_appear_once_per_category_with_null_dates_last(spark):
    rows = [
        make_paper(1, categories="cs.LG, cs.AI, cs.LG"),
        make_paper(2, published=None),
        make_paper(3, categories=None),
    ]
    sample_df = selection.sample_by_category(
        papers(spark, rows), CollectRequest(ALLOWED), ALLOWED
    )
    expected = [("cs.AI", 1, 1), ("cs.LG", 1, 1), ("cs.LG", 2, 2)]
    assert (
        collect_sorted_tuples(sample_df, "requested_category", "rank", "seq")
        == expected
    )


def test_keyword_scoring_uses_first_row_per_id(spark):
    rows = [
        make_paper(1, title="Graph GRAPH", authors="A. Graphson"),
        make_paper(2, summary="graph"),
        make_paper(3, summary="graph"),
        make_paper(4),
        make_paper(5, id="p4", title="graph " * 9),
    ]
    sample_df = selection.sample_by_keyword(
        papers(spark, rows), ["Graph", "absent"], max_results=4
    )
    assert collect_sorted_tuples(sample_df, "rank", "seq", "score") == [
        (1, 1, 3),
        (2, 3, 1),
    ]
    with pytest.raises(InvalidRequestError):
        selection.sample_by_keyword(papers(spark, rows), [""], 10)


def test_select_from_feed_uses_latest_fetch_per_entry(spark):
    rows = [entry(1), entry(2, entry_id="e1", categories=["cs.AI"]), entry(3), entry(3)]
    selected_df = selection.select_from_feed(
        feed(spark, rows), CollectRequest(["cs.LG"]), ALLOWED, True
    )
    assert collect_sorted_tuples(selected_df, "id") == [("e3",)]


def test_collect_requests_are_processed_independently(spark, distributed):
    entries = [entry(fetch_seq) for fetch_seq in range(30)] + [
        entry(
            40,
            title="Title 29",
            categories=["cs.AI"],
            primary_category="cs.AI",
            summary="short",
        ),
        entry(41, categories=["cs.CV"], published=day(0)),
    ]
    requests = [
        (1, ["cs.LG"], 0, None),
        (2, ["cs.LG", "cs.AI", None], 45, False),
        (3, ["cs.AI"], None, False),
        (4, ["cs.CV"], 10, False),
        (5, ["cs.CV"], 10, True),
        (6, [], 10, False),
        (7, ["cs.LG"] * 36, 10, False),
    ]
    requests = table(spark, TABLE_SCHEMAS["collect_requests"], requests)
    assert collect_sorted_tuples(
        run_collect_requests(requests, feed(spark, entries), ALLOWED)
    ) == [
        (1, "completed", 10, 10, 1, []),
        (2, "completed", 15, 14, 1, ["cs.AI"]),
        (3, "completed", 1000, 0, 0, ["cs.AI"]),
        (4, "no_papers", 10, 0, 0, ["cs.CV"]),
        (5, "completed", 10, 1, 1, ["cs.CV"]),
        (6, "no_categories", None, None, None, None),
        (7, "too_many_categories", None, None, None, None),
    ]
