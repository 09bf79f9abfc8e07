"""Tests that results are independent of file layout and parallelism, and that work is bounded."""

import numpy as np
import pytest
from pyspark.sql.functions import array, format_string, lit

from tests.builders import papers, make_features_df
from tests.comparison import records, collect_sorted_tuples
from topicshelf.operators import kmeans, sketches
from topicshelf.operators.cleaning import clean_corpus
from topicshelf.operators.features import tokens
from topicshelf.operators.kmeans import KMeansSettings
from topicshelf.sources.corpus import write_table


def test_seeded_fit_is_independent_of_partitioning(spark):
    features_df = make_features_df(
        spark, np.random.default_rng(0).uniform(size=(300, 4))
    )
    settings = KMeansSettings(k=6, max_iterations=3)
    partitioned_dfs = features_df.coalesce(1), features_df.repartition(7)
    first, second = (
        kmeans.fit_kmeans(df, 4, settings).centres.weights for df in partitioned_dfs
    )
    np.testing.assert_allclose(first, second)


def test_long_tail_vocabulary_is_pruned_before_counting(spark, capsys):
    words = array(lit("common"), format_string("w%06d", "id"))
    df = spark.range(200_000, numPartitions=4).withColumn("cluster", lit(0))
    top_words_df = sketches.estimate_top_words(df, words)
    actual = collect_sorted_tuples(top_words_df, "rank", "word", "occurrences")
    assert [word for _, word, _ in actual] == [
        "common",
        *(f"w{n:06d}" for n in range(14)),
    ]
    assert [count for _, _, count in actual] == pytest.approx(
        [200_000] + [1] * 14, abs=200
    )
    top_words_df.explain()
    assert (
        "dense_rank(word" in (plan := capsys.readouterr().out) and "15, Partial" in plan
    )


def test_empty_table_returns_zero_overall_distinct_counts(spark):
    (row,) = records(sketches.estimate_distinct_counts(papers(spark, []), tokens(())))
    assert list(row.values()) == ["all", "*", 0, 0, 0]
