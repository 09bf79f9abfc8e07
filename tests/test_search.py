"""Tests for search, filtering and pagination."""

import pytest

from tests.builders import make_archive_df, make_paper, table
from tests.comparison import collect_sorted_tuples
from topicshelf.errors import MissingDataError
from topicshelf.operators import saved_searches, search
from topicshelf.operators.labels import caption_clusters
from topicshelf.operators.search import Facets
from topicshelf.plans import serve
from topicshelf.sources.schemas import TABLE_SCHEMAS


@pytest.fixture
def shelf(spark):
    rows = [
        make_paper(1, title="NAÏVE C++", summary=None),
        make_paper(2, title=None, summary="a naive c", cluster=1),
        make_paper(3, title=None, summary=None, authors="Ann Naïve", cluster=2),
    ]
    return make_archive_df(spark, rows)


def get_matching_seqs(papers_df, condition):
    return [seq for (seq,) in collect_sorted_tuples(papers_df.filter(condition), "seq")]


def test_regex_search_ignores_authors_and_term_search_is_literal(shelf):
    assert get_matching_seqs(shelf, search.matches_pattern("naïve")) == [1]
    assert get_matching_seqs(shelf, search.matches_pattern(r"na\wve c")) == [1, 2]
    assert get_matching_seqs(shelf, search.matches_term("naÏve")) == [1, 3]
    assert get_matching_seqs(shelf, search.matches_term("c++")) == [1]


@pytest.mark.parametrize("matches", [search.matches_pattern, search.matches_term])
def test_empty_search_matches_all_rows(shelf, matches):
    assert (
        get_matching_seqs(shelf, matches(""))
        == get_matching_seqs(shelf, matches(None))
        == [1, 2, 3]
    )


PERL_TITLES = [r"a \mathbb{R} graph", "42", "aa [x&y]", "1+1", "Ωμ", "漢"]
PERL_MATCHES = {
    "mathbb{R}": [0],
    "(?P<w>graph)": [0],
    "(?#c)graph": [0],
    "[[:digit:]]+": [1, 3],
    "^[[:^alpha:]]{,2}$": [1],
    "[[:word:]][[:punct:]]1": [3],
    "(?<first_one>a)(?P=first_one)": [2],
    r"(\d)\+\g{1}": [3],
    "[[]x[&&]y[]]": [2],
    r"\p{L}{5} ?$|\Q{R}\E": [0],
    r"\p{Greek}": [4],
    r"\p{Han}": [5],
    r"\p{Latin}": [0, 2],
    r"a\Nh": [0],
    r"(a)\g{-1}": [2],
    r"(a)\2": None,
    "(?#open": None,
    "[[:unknown:]]": None,
    "[a": None,
}


def test_regex_search_is_perl_compatible(spark):
    archive_df = make_archive_df(
        spark, [make_paper(n, title=t, summary=None) for n, t in enumerate(PERL_TITLES)]
    )
    rows = [
        (search_id, pattern, True) for search_id, pattern in enumerate(PERL_MATCHES)
    ]
    searches = table(spark, TABLE_SCHEMAS["saved_searches"], rows)
    results_df = saved_searches.run_saved_searches(searches, archive_df).join(
        searches, "search_id"
    )
    assert dict(collect_sorted_tuples(results_df, "term", "seqs")) == PERL_MATCHES
    for pattern, seqs in list(PERL_MATCHES.items())[:4]:
        assert get_matching_seqs(archive_df, search.matches_pattern(pattern)) == seqs


@pytest.mark.parametrize("pattern", [r"first(.|\n)*last", r"first(?:\w|\s|[,.])+?last"])
def test_repeated_alternation_matches_very_long_summary(spark, pattern):
    archive_df = make_archive_df(
        spark,
        [make_paper(1, summary="first" + " word,\n" * 50_000 + "last"), make_paper(2)],
    )
    assert get_matching_seqs(archive_df, search.matches_pattern(pattern)) == [1]


@pytest.mark.parametrize(
    "pattern", [".*last.*", r"(\w+\s)+last", r"(\w+\s?)*last", "(?=.*last)(?=.*word)"]
)
def test_unbounded_quantifiers_avoid_excessive_backtracking_on_long_summaries(
    spark, pattern
):
    words = "word " * 200_000
    archive_df = make_archive_df(
        spark, [make_paper(1, summary=words + "last"), make_paper(2, summary=words)]
    )
    assert get_matching_seqs(archive_df, search.matches_pattern(pattern)) == [1]


def test_saved_searches_materialize_only_blocks_for_requested_pages(spark, monkeypatch):
    monkeypatch.setattr(saved_searches, "PAPERS_PER_BLOCK", 10)
    row_counts = []
    number_rows = saved_searches.number_rows

    def number_rows_spy(df, *args):
        row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(saved_searches, "number_rows", number_rows_spy)
    archive_df = make_archive_df(spark, [make_paper(3 * n) for n in range(-500, 500)])
    rows = [
        (1, "", False, None, 1, 7),
        (2, "", False, None, 72, 7),
        (3, "", False, None, 143, 7),
    ]
    results_df = saved_searches.run_saved_searches(
        table(spark, TABLE_SCHEMAS["saved_searches"], rows), archive_df
    )
    seqs = list(range(-1500, 1500, 3))
    assert collect_sorted_tuples(results_df, "total", "seqs") == [
        (1000, seqs[n : n + 7]) for n in (0, 497, 994)
    ]
    assert row_counts[0] <= 60


def test_name_facet_matches_caption_or_default_cluster_name(spark, shelf):
    captions_df = table(
        spark, TABLE_SCHEMAS["cluster_captions"], [(0, "Cluster 1"), (1, "Other")]
    )
    captioned_df = caption_clusters(shelf, captions_df)
    assert get_matching_seqs(captioned_df, Facets(name="Cluster 1").condition()) == [
        1,
        2,
    ]
    assert get_matching_seqs(
        captioned_df, Facets(cluster=0, category="cs.LG").condition()
    ) == [1]
    assert get_matching_seqs(captioned_df, Facets().condition()) == [1, 2, 3]


def test_saved_searches_run_across_multiple_scans(
    spark, shelf, distributed, monkeypatch
):
    monkeypatch.setattr(saved_searches, "SEARCHES_PER_SCAN", 2)
    searches = [
        (1, "(", True, None, 1, 1),
        (2, "[", True, None, 1, 1),
        (3, "(", True, None, 0, 1),
        (4, None, None, None, 2, 2),
        (5, "NAÏVE", False, 2, None, None),
        (6, "^a", True, None, 2, 1),
        (7, "(", False, None, 1, 1),
    ]
    searches = table(spark, TABLE_SCHEMAS["saved_searches"], searches)
    assert collect_sorted_tuples(
        saved_searches.run_saved_searches(searches, shelf)
    ) == [
        (1, "bad_pattern", None, None, None),
        (2, "bad_pattern", None, None, None),
        (3, "bad_page", None, None, None),
        (4, "ok", 3, 2, [3]),
        (5, "ok", 1, 1, [3]),
        (6, "ok", 1, 1, []),
        (7, "ok", 0, 0, []),
    ]


def test_browse_papers_raises_without_clustered_papers(spark, tmp_path):
    with pytest.raises(MissingDataError):
        serve.browse_papers(spark, tmp_path / "absent")
