"""Operator tests on five synthetic papers, with hand-computed expected results."""

import math

import pytest

from tests.builders import make_archive_df, day, make_paper, make_features_df, table
from tests.comparison import collect_sorted_tuples
from topicshelf.operators import (
    labels,
    profiles,
    reports,
    search,
    selection,
    vocabulary,
)
from topicshelf.operators.features import FeatureSettings
from topicshelf.operators.search import Facets
from topicshelf.plans import serve


@pytest.fixture
def shelf(spark):
    rows = [
        (0, "cs.LG", "Ant ant bee", "Ann, Bob"),
        (0, "cs.LG", "Ant", "Cem"),
        (0, "cs.AI", "The bee", None),
        (1, "cs.LG", "Cat", None),
        (2, None, None, None),
    ]
    fields = ("cluster", "primary_category", "title", "authors")
    papers = [
        make_paper(i, summary="", **dict(zip(fields, row)))
        for i, row in enumerate(rows)
    ]
    captions_df = table(
        spark, "cluster long, caption string", [(0, "Animals"), (1, "Animals")]
    )
    return labels.caption_clusters(make_archive_df(spark, papers), captions_df)


@pytest.fixture
def taxonomy(spark):
    return table(
        spark, "code string, label string", [("cs.LG", "Learning"), ("cs.AI", None)]
    )


def test_category_stats_exclude_nulls_and_use_sample_stddev(shelf):
    counts_df = reports.papers_per_category(shelf)
    stddev = pytest.approx(math.sqrt(2))
    assert collect_sorted_tuples(reports.rank_categories(counts_df)) == [
        ("cs.AI", 1, 2),
        ("cs.LG", 3, 1),
    ]
    assert collect_sorted_tuples(reports.category_balance(counts_df)) == [
        (2, 1, 3, 2.0, stddev)
    ]
    report_df = reports.category_report(counts_df, shown=1)
    assert collect_sorted_tuples(report_df) == [
        ("cs.LG", 1, 3, 4, 2, 1, 3, 2.0, stddev)
    ]


def test_category_label_falls_back_to_code(shelf, taxonomy):
    labelled = collect_sorted_tuples(
        labels.label_categories(shelf, taxonomy), "seq", "category_label"
    )
    assert labelled == list(
        enumerate(["Learning", "Learning", "cs.AI", "Learning", None])
    )


def test_facet_values_are_distinct(shelf):
    assert collect_sorted_tuples(search.facet_values(shelf)) == [
        ("category", "cs.AI"),
        ("category", "cs.LG"),
        ("cluster", "Animals"),
        ("cluster", "Cluster 2"),
    ]


def test_bucket_share_is_proportional_to_term_frequency(shelf):
    vocabulary_df = vocabulary.build_bucket_vocabulary(
        shelf, FeatureSettings(["the"], num_features=1)
    )
    assert collect_sorted_tuples(vocabulary_df) == [
        ("ant", 0, 3, 2, 3, 1, 3 / 6),
        ("bee", 0, 2, 2, 3, 2, 2 / 6),
        ("cat", 0, 1, 1, 3, 3, 1 / 6),
    ]


def test_centroid_top_terms_are_ranked_by_tfidf_weight(shelf):
    top_terms_df = vocabulary.get_centroid_top_terms(shelf, FeatureSettings(["the"]))
    idf = math.log((5 + 1) / (2 + 1))
    assert collect_sorted_tuples(top_terms_df, "cluster", "rank", "word", "weight") == [
        (0, 1, "ant", pytest.approx(3 * idf / 3)),
        (0, 2, "bee", pytest.approx(2 * idf / 3)),
    ]


def test_results_page_includes_match_and_total_counts(shelf, taxonomy):
    facets = Facets(name="Animals", category="cs.LG")
    page_df = serve.build_results_page(
        shelf, taxonomy, "ANT", facets, page=2, per_page=1
    )
    assert collect_sorted_tuples(page_df) == [
        (1, 2, "Ant", "...", "Cem", "Learning", "Animals", day(1).date(), 2, 5)
    ]


def test_nearest_titles_skips_papers_without_tokens_and_breaks_ties_by_seq(spark):
    rows = [
        (0, "far", 2.0),
        (1, "tied", 1.0 + 1e-9),
        (2, "tied too", 1.0),
        (3, "blank", 0.0),
    ]
    distances_df = table(
        spark, "seq long, title string, distance_to_center double", rows
    ).join(make_features_df(spark, [[1], [1], [1], []], [0] * 4), "seq")
    nearest_df = profiles.nearest_titles(distances_df, limit=2)
    assert collect_sorted_tuples(nearest_df, "rank", "title") == [
        (1, "tied"),
        (2, "tied too"),
    ]


def test_union_batches_keeps_duplicates_and_resolves_columns_by_name(spark):
    category_batch_df = table(
        spark, "id string, title string", [("a", "A"), ("a", "A")]
    )
    keyword_batch_df = table(
        spark, "keyword string, title string, id string", [("k", "A", "a")]
    )
    union_df = selection.union_batches([category_batch_df, keyword_batch_df])
    assert collect_sorted_tuples(union_df) == [
        ("a", "A", None),
        ("a", "A", None),
        ("a", "A", "k"),
    ]


def test_missing_categories_are_deduplicated_and_case_sensitive(spark, shelf):
    rows = [(1, ["cs.LG", "cs.ai", "cs.ai", None]), (2, ["cs.AI"]), (3, None)]
    requests_df = table(spark, "request_id long, categories array<string>", rows)
    assert collect_sorted_tuples(selection.missing_categories(requests_df, shelf)) == [
        (1, "cs.ai")
    ]
