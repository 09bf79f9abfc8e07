"""Tests for k-means fitting, assignment, distances, outliers and scores on small datasets."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests import brute_force
from tests.builders import make_features_df, table
from tests.comparison import records, collect_sorted_tuples
from topicshelf.errors import InvalidRequestError
from topicshelf.functions import geometry
from topicshelf.functions.geometry import make_centres
from topicshelf.operators import embeddings, kmeans, means, routing
from topicshelf.operators.kmeans import KMeansSettings
from topicshelf.plans.refine import refine_with_checkpoints

COLLINEAR_POINTS = [[0], [2], [10], [12]]


def centres_from_weights(*weights):
    return make_centres(enumerate(weights), len(weights[0]))


@pytest.fixture(params=["together", "in blocks"])
def labelled(request, spark, monkeypatch):
    """Return random points in five clusters, one of which is a singleton."""
    if request.param == "in blocks":
        monkeypatch.setattr(geometry, "MAX_CENTRE_WEIGHTS", 6)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(41, 3))
    clusters = np.append(rng.integers(0, 4, 40), 2**40)
    return make_features_df(spark, vectors, clusters), vectors, clusters


def test_assignment_handles_sparse_dense_and_null_vectors_and_breaks_ties_by_lowest_id(
    spark,
):
    vectors = [
        Vectors.sparse(2, {1: 4.0}),
        Vectors.dense(3, 1),
        None,
        Vectors.sparse(2, {}),
    ]
    features_df = spark.createDataFrame(
        list(enumerate(vectors)), ["seq", "features"]
    ).coalesce(1)
    centres = make_centres([(9, [3, 0]), (7, [0, 3]), (8, [0, 3])], 2)
    assert collect_sorted_tuples(
        kmeans.assign_clusters(features_df, centres).drop("features")
    ) == [
        (0, 7, 1.0),
        (1, 9, 1.0),
        (2, None, float("inf")),
        (3, 7, 3.0),
    ]


@pytest.mark.parametrize(
    "numbered",
    [[(0, [1.0])], [(0, None)], [(0, [1.0, None])], [(0, [1.0, 2.0]), (0, [3.0, 4.0])]],
)
def test_rejects_invalid_centres(numbered):
    with pytest.raises(InvalidRequestError):
        make_centres(numbered, 2)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], 0), ([1, 1, 1], 1), ([1, 1, 2], 2), ([0, 1, 1e2, 1e4, 1e6], 5)],
)
def test_fit_returns_k_centres_capped_at_distinct_vector_count(spark, values, expected):
    fit = kmeans.fit_kmeans(
        make_features_df(spark, [[value] for value in values]), 1, KMeansSettings(k=5)
    )
    assert len(np.unique(fit.centres.weights)) == len(fit.centres) == expected


def test_random_seeding_finds_k_centres_when_sample_is_all_duplicates(spark):
    settings = KMeansSettings(k=3, seeding=kmeans.SEED_AT_RANDOM)
    fit = kmeans.fit_kmeans(
        make_features_df(spark, [[0]] * 200 + [[5], [9]]), 1, settings
    )
    assert sorted(fit.centres.weights.ravel()) == [0, 5, 9]


def test_refinement_resumes_from_checkpoint_with_same_result(
    spark, tmp_path, monkeypatch
):
    vectors = np.arange(40.0).reshape(-1, 1)
    initial_centres = centres_from_weights([0], [1], [1000])
    expected, iterations = brute_force.run_lloyd_kmeans(
        vectors, initial_centres.weights
    )
    calls = []
    original_move_centres = kmeans.move_centres

    def fail_on_fourth_call(*args):
        calls.append(args)
        if len(calls) == 4:
            raise InterruptedError
        return original_move_centres(*args)

    monkeypatch.setattr(kmeans, "move_centres", fail_on_fourth_call)
    with pytest.raises(InterruptedError):
        refine_with_checkpoints(
            make_features_df(spark, vectors), initial_centres, tmp_path, save_every=2
        )
    for _ in range(2):
        fit = refine_with_checkpoints(
            make_features_df(spark, vectors), initial_centres, tmp_path, save_every=2
        )
        assert fit.centres.weights == pytest.approx(expected)
        assert fit.iterations == iterations == len(calls) - 2
    assert fit.centres.weights[2] == 1000


def test_distances_to_cluster_means_match_brute_force(labelled):
    features_df, vectors, clusters = labelled
    cluster_ids = np.unique(clusters)
    distances = brute_force.compute_distances(
        vectors,
        [vectors[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids],
    )
    expected_distances = distances[
        np.arange(len(vectors)), np.searchsorted(cluster_ids, clusters)
    ]
    actual = collect_sorted_tuples(
        means.distance_to_mean(features_df, 3), "seq", "distance_to_center"
    )
    assert [distance for _, distance in actual] == pytest.approx(expected_distances)
    nearest = cluster_ids[distances.argmin(axis=1)]
    expected = [(seq, nearest[seq]) for seq in np.flatnonzero(nearest != clusters)]
    assert (
        collect_sorted_tuples(
            means.find_misassigned_papers(features_df, 3), "seq", "nearest_cluster"
        )
        == expected
    )


def test_all_rows_are_outliers_when_no_embedding_is_valid(spark):
    embeddings_df = table(
        spark, "embedding array<float>", [(None,), ([1.0],), ([1.0, None],)]
    )
    clustered_df = embeddings.cluster_embeddings(embeddings_df, 2, KMeansSettings())
    assert (
        collect_sorted_tuples(clustered_df)
        == [(False, None, float("inf"), True, 5)] * 3
    )


def test_prediction_uses_cluster_direction_and_ignores_existing_label(spark):
    training_df = make_features_df(
        spark, [[9, 0], [0, 1], [0, 1], [0, 0]], [4, 6, 6, 1]
    )
    new_df = make_features_df(spark, [[0.2, 0.1], [1, 5], [0, 0]], [6, 4, 4])
    predicted_df = routing.predict_clusters(training_df, new_df, 2)
    assert collect_sorted_tuples(predicted_df, "seq", "predicted_cluster") == [
        (0, 4),
        (1, 6),
        (2, 6),
    ]
    untrained_df = routing.predict_clusters(training_df.limit(0), new_df, 2)
    assert collect_sorted_tuples(untrained_df, "predicted_cluster") == [(None,)] * 3
