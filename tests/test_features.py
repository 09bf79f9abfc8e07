"""Tests for hashed TF-IDF vectors and saved models."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import IDF

from tests.builders import make_paper, papers, table
from tests.comparison import collect_sorted_tuples
from topicshelf.operators import features
from topicshelf.operators.features import FeatureSettings
from topicshelf.operators.kmeans import KMeansSettings, fit_kmeans


def make_papers_with_titles(spark, titles):
    return papers(
        spark,
        [make_paper(n, title=title, summary=None) for n, title in enumerate(titles)],
    )


def test_words_hash_to_expected_buckets(spark):
    expected = [("data", 2695), ("learning", 1072), ("model", 102), ("net", 2077)]
    words_df = table(spark, "word string", [(word,) for word, _ in expected])
    assert collect_sorted_tuples(features.with_bucket(words_df)) == expected


@pytest.mark.parametrize(("min_doc_freq", "rare_weight"), [(1, math.log(2)), (2, 0)])
def test_idf_weights_match_mllib(spark, min_doc_freq, rare_weight):
    term_counts_df = features.count_terms(
        make_papers_with_titles(spark, ["data model net", "data model model", "data"]),
        (),
    )
    idf = features.fit_features(
        term_counts_df, FeatureSettings(min_doc_freq=min_doc_freq)
    ).idf
    assert idf[[2695, 102, 2077]] == pytest.approx([0, math.log(4 / 3), rare_weight])
    mllib_model = IDF(minDocFreq=min_doc_freq, inputCol="term_counts").fit(
        term_counts_df
    )
    assert idf == pytest.approx(mllib_model.idf.toArray())
