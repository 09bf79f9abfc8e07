"""Check that results are unaffected by task retries or the loss of cached data."""

import numpy as np
import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.builders import make_paper, papers, make_features_df
from tests.comparison import collect_sorted_tuples
from topicshelf.functions.geometry import make_centres
from topicshelf.operators import kmeans, ranking
from topicshelf.plans.incremental import IncrementalCorpus


def failing_once(df):
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_rows_are_numbered_without_gaps_when_tasks_are_retried(spark, distributed):
    numbered_df = ranking.number_rows(
        failing_once(spark.range(999, -1, -1, 4)), [], ["id"]
    )
    assert collect_sorted_tuples(numbered_df) == [(n, n + 1) for n in range(1000)]


def test_batch_is_written_exactly_once_when_tasks_are_retried(spark, tmp_path):
    corpus = IncrementalCorpus(spark, tmp_path)
    corpus.add_papers(failing_once(papers(spark, [make_paper(n) for n in range(40)])))
    assert collect_sorted_tuples(corpus.read(), "origin_seq") == [
        (n,) for n in range(40)
    ]


def test_refine_centres_recovers_from_cache_eviction(spark):
    vectors = np.arange(12.0).reshape(-1, 1)
    initial_fit = kmeans.KMeansFit(make_centres(enumerate([[0], [1]]), 1))
    for fit in kmeans.refine_centres(
        make_features_df(spark, vectors), initial_fit, kmeans.KMeansSettings()
    ):
        spark.catalog.clearCache()
    expected, iterations = brute_force.run_lloyd_kmeans(
        vectors, initial_fit.centres.weights
    )
    assert (fit.centres.weights, fit.iterations) == (
        pytest.approx(expected),
        iterations,
    )
