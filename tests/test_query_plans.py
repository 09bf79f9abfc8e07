"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from topicshelf.queries import (
    cleaning,
    clustering,
    features,
    loading,
    profiles,
    scoring,
    search,
    selection,
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_text,
        features.tokenize,
        loading.flatten_paper_records,
        search.search_regex,
        search.search_literal,
        search.filter_by_facets,
        search.paper_listing,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert count_plan_nodes(plan, "Exchange") == 0
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


def test_category_filter_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(selection.filter_relevant_categories)
    assert "PushedFilters: [In(primary_category" in plan
    assert "summary" not in plan


@pytest.mark.parametrize(
    ("query", "limited_shuffles"),
    [
        (selection.sample_by_category, 2),
        (selection.sample_by_keyword, 2),
        (selection.missing_categories, 1),
        (profiles.top_words_per_cluster, 1),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query, limited_shuffles):
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan_of(query)))
        >= limited_shuffles
    )


@pytest.mark.parametrize(
    "query", [selection.sample_by_category, selection.sample_by_keyword]
)
def test_sampling_does_not_shuffle_summary_column(plan_of, query):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_of(query), re.MULTILINE
    )
    assert shuffle_inputs and not any(
        "summary" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "query",
    [clustering.assign_clusters, scoring.distance_to_center, scoring.misfiled_papers],
)
def test_distance_queries_use_one_arrow_pass_and_no_shuffle(plan_of, query):
    plan = plan_of(query)
    assert count_plan_nodes(plan, "ArrowEvalPython") == 1
    assert (
        count_plan_nodes(plan, "Exchange")
        == count_plan_nodes(plan, "BatchEvalPython")
        == 0
    )


def test_collect_requests_join_on_category_and_rank_band(plan_of):
    plan = plan_of(selection.run_collect_requests)
    assert re.search(r"Left keys \[2\]: \[requested_category#\d+, band#\d+\]", plan)


def test_all_candidates_are_scored_in_one_scan(plan_of):
    plan = plan_of(scoring.select_best_k)
    assert (
        count_plan_nodes(plan, "Scan parquet")
        == count_plan_nodes(plan, "ArrowEvalPython")
        == 1
    )
