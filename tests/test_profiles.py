"""Tests for cluster profiles, names, reports and chart data."""

import pytest
from pyspark.sql.functions import col

from tests.builders import make_archive_df, make_paper, table
from tests.comparison import records, collect_sorted_tuples
from topicshelf.operators import profiles, reports, sketches
from topicshelf.operators.features import tokens

PROFILE_SCHEMA = """
    cluster long, percentage double, top_words array<struct<word:string>>,
    top_categories array<struct<category:string>>
"""


def sizes(spark, *counts):
    return table(spark, "cluster long, size long", enumerate(counts))


def test_profiles_cluster_without_words_or_categories(spark):
    rows = [
        make_paper(seq, title=title, summary=None, primary_category=None)
        for seq, title in enumerate([None, "a", "b", "c"])
    ]
    assert collect_sorted_tuples(
        profiles.profile_clusters(make_archive_df(spark, rows), tokens(()))
    ) == [(0, 4, 100.0, [], [], [None, "a", "b"], "Unknown", 0.0, 0, 0.0, 0)]


def test_top_words_fall_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    rows = [(0, [f"w{n:04}" for n in range(3000)]), (1, ["a", "b", "b"]), (2, [])]
    words_df = table(spark, "cluster long, words array<string>", rows)
    assert collect_sorted_tuples(
        sketches.estimate_top_words(words_df, col("words"), limit=2, tracked=20)
    ) == [
        (0, 1, "w0000", 1, 3000),
        (0, 2, "w0001", 1, 3000),
        (1, 1, "b", 2, 3),
        (1, 2, "a", 1, 3),
    ]


def test_balance_metrics_for_skewed_cluster_sizes(spark):
    (actual,) = collect_sorted_tuples(
        reports.cluster_balance(sizes(spark, 417, 85, 60, 48, 29))
    )
    ratios = (pytest.approx(1.140344, abs=1e-6), pytest.approx(0.069544, abs=1e-6))
    assert actual == ([417, 85, 60, 48, 29], 417, 29, 127.8, *ratios, False)


def test_shares_are_rounded_half_up_before_cumulative_sum(spark):
    assert collect_sorted_tuples(reports.cumulative_shares(sizes(spark, 1, 14, 1))) == [
        (0, 2, 1, 6.3, 87.5, 93.8),
        (1, 1, 14, 87.5, 0.0, 87.5),
        (2, 3, 1, 6.3, 93.8, 100.1),
    ]


@pytest.mark.parametrize(
    ("counts", "second", "verdict"),
    [
        ((7,), None, "dominated"),
        ((6004, 3996), 1, "balanced"),
        ((2, 1, 2), 2, "very balanced"),
    ],
)
def test_concentration_verdict_uses_rounded_share(spark, counts, second, verdict):
    concentration_df = reports.concentration(sizes(spark, *counts))
    assert collect_sorted_tuples(concentration_df, "second_cluster", "verdict") == [
        (second, verdict)
    ]
