"""Tests comparing related papers with an all-pairs search and the topic map with a full SVD."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_features_df
from tests.comparison import records, collect_sorted_tuples
from tests.test_resilience import failing_once
from topicshelf.errors import InvalidRequestError, NotConvergedError
from topicshelf.operators.neighbours import NeighbourSettings, nearest_neighbours
from topicshelf.operators.projection import principal_axes
from topicshelf.queries import exploring, profiles


def normalize_rows(vectors):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def make_topic_vectors(count, num_topics=20, dimension=200):
    """Generate synthetic word-count vectors, each sampled from one topic's word distribution."""
    rng = np.random.default_rng(count)
    word_probs = rng.dirichlet(np.full(dimension, 0.1), num_topics)
    return np.array(
        [rng.multinomial(25, word_probs[row % num_topics]) for row in range(count)]
    )


def compute_exact_quality(picks, seqs, vectors):
    """Validate each paper's neighbours and return the ratio of total to optimal similarity."""
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    index_by_seq = {s: i for i, s in enumerate(seqs)}
    np.fill_diagonal(cosines, -1)
    k = min(5, len(seqs) - 1)
    pairs_by_seq = defaultdict(list)
    for pair in sorted(
        picks, key=lambda pair: (-pair["similarity"], pair["related_seq"])
    ):
        pairs_by_seq[pair["seq"]].append(pair)
        cosine = cosines[index_by_seq[pair["seq"]], index_by_seq[pair["related_seq"]]]
        assert 0 <= pair["similarity"] <= 1 and abs(pair["similarity"] - cosine) < 1e-9
    assert set(pairs_by_seq) == set(seqs)
    for paper_pairs in pairs_by_seq.values():
        assert [pair["rank"] for pair in paper_pairs] == list(range(1, k + 1))
        assert len({pair["related_seq"] for pair in paper_pairs}) == k
    return sum(pair["similarity"] for pair in picks) / np.sort(cosines)[:, -k:].sum()


def test_related_papers_approximate_exact_neighbours(spark, data_dir, tmp_path):
    rows = brute_force.read_table(data_dir, "archive_papers")
    vectors = brute_force.compute_tfidf(rows, data_dir)
    first_index_by_id = {
        row["id"]: index for index, row in reversed(list(enumerate(rows)))
    }
    valid_indices = sorted(
        index for index in first_index_by_id.values() if vectors[index].any()
    )
    assert len(valid_indices) < len(first_index_by_id) < len(rows)

    pairs = records(exploring.related_papers(spark, data_dir, tmp_path))
    assert (
        compute_exact_quality(
            pairs,
            [rows[index]["seq"] for index in valid_indices],
            vectors[valid_indices],
        )
        > 0.95
    )
    cluster_by_seq = {row["seq"]: row["cluster"] for row in rows}
    assert all(pair["cluster"] == cluster_by_seq[pair["seq"]] for pair in pairs)
    assert all(
        pair["related_cluster"] == cluster_by_seq[pair["related_seq"]] for pair in pairs
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(pairs)


def test_small_blocks_use_enough_orderings_to_reach_target_quality(spark, distributed):
    vectors = make_topic_vectors(1500)
    result = nearest_neighbours(
        make_features_df(spark, vectors), 200, NeighbourSettings(5, 0.97, 12, 300)
    )
    quality = compute_exact_quality(records(result.picks), range(1500), vectors)
    assert 4 < result.orders < 30
    assert result.quality >= 0.97 and quality == pytest.approx(result.quality, abs=0.01)


def test_neighbours_are_robust_to_duplicates_task_retries_and_repartitioning(spark):
    vectors = make_topic_vectors(300)
    vectors[::3] = vectors[0]
    features_df = make_features_df(spark, vectors)
    settings = NeighbourSettings(block_size=40)
    neighbours_df = nearest_neighbours(features_df, 200, settings).picks
    assert compute_exact_quality(records(neighbours_df), range(300), vectors) >= 0.95
    assert set(
        collect_sorted_tuples(neighbours_df.filter("seq % 3 = 0"), "similarity")
    ) == {(1.0,)}
    flaky_df = features_df.join(
        failing_once(features_df.select("seq").repartition(3)), "seq"
    )
    assert collect_sorted_tuples(
        nearest_neighbours(flaky_df, 200, settings).picks
    ) == collect_sorted_tuples(neighbours_df)


def test_small_input_returns_all_pairs_excluding_zero_vectors(spark):
    result = nearest_neighbours(
        make_features_df(spark, [[3, 4, 0], [0, 0, 0], [1, 0, 0], [0, 0, 2]]), 3
    )
    assert collect_sorted_tuples(
        result.picks, "seq", "rank", "related_seq", "similarity"
    ) == [
        (0, 1, 2, 0.6),
        (0, 2, 3, 0.0),
        (2, 1, 0, 0.6),
        (2, 2, 3, 0.0),
        (3, 1, 0, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert (
        records(nearest_neighbours(make_features_df(spark, [[1, 0], [0, 0]]), 2).picks)
        == []
    )


def test_raises_when_target_quality_is_unreachable(spark):
    settings = NeighbourSettings(block_size=6, max_orders=1)
    with pytest.raises(NotConvergedError):
        nearest_neighbours(
            make_features_df(spark, make_topic_vectors(200)), 200, settings
        )
    with pytest.raises(InvalidRequestError):
        NeighbourSettings(picks=5, block_size=5)


def test_topic_map_matches_full_svd(spark, data_dir, tmp_path):
    rows = brute_force.read_table(data_dir, "archive_papers")
    vectors = normalize_rows(brute_force.compute_tfidf(rows, data_dir))
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    names = dict(
        collect_sorted_tuples(
            profiles.name_clusters(spark, data_dir), "cluster", "name"
        )
    )

    actual = records(exploring.topic_map(spark, data_dir, tmp_path).orderBy("seq"))
    labels = [(row["seq"], row["cluster"], names[row["cluster"]]) for row in rows]
    assert [
        (row["seq"], row["cluster"], row["cluster_name"]) for row in actual
    ] == labels
    for index, axis in enumerate("xy"):
        coords = np.array([row[axis] for row in actual])
        expected = left_vectors[:, index] * singular_values[index]
        assert coords == pytest.approx(expected * np.sign(coords @ expected), abs=1e-3)
        assert coords.mean() == pytest.approx(0, abs=1e-12)
        (variance_ratio,) = {row[f"{axis}_share"] for row in actual}
        assert variance_ratio == pytest.approx(coords.var() / vectors.var(axis=0).sum())
        assert variance_ratio == pytest.approx(
            singular_values[index] ** 2 / np.square(singular_values).sum(), rel=1e-4
        )

    markers = records(spark.read.parquet(str(tmp_path / "layer=markers")))
    assert {marker["cluster"]: marker["cluster_name"] for marker in markers} == names
    for marker in markers:
        cluster_points = [
            (row["x"], row["y"])
            for row in actual
            if row["cluster"] == marker["cluster"]
        ]
        assert marker["size"] == len(cluster_points)
        assert [marker["x"], marker["y"]] == pytest.approx(
            np.mean(cluster_points, axis=0)
        )


def test_pca_resolves_close_eigenvalues_after_restarts(spark, distributed):
    vectors = np.random.default_rng(0).normal(5, 1, (400, 300))
    pca = principal_axes(make_features_df(spark, vectors).repartition(3), 300, count=3)
    variances = np.linalg.eigvalsh(np.cov(vectors.T))[::-1]
    assert pca.passes > 4
    assert pca.shares == pytest.approx(variances[:3] / variances.sum(), rel=1e-4)
    assert pca.axes @ pca.axes.T == pytest.approx(np.eye(3))


@pytest.mark.parametrize(
    ("vectors", "shares", "xs"),
    [
        ([[0.1] * 40] * 3, [0, 0], [0, 0, 0]),
        ([[0] * 40] * 2, [0, 0], [0, 0]),
        ([[3, 4] + [0] * 38, [0] * 40], [1, 0], [2.5, -2.5]),
        ([[1], [3]], [1, 0], [-1, 1]),
    ],
)
def test_pca_handles_rank_deficient_input(spark, vectors, shares, xs):
    features_df = make_features_df(spark, vectors)
    pca = principal_axes(features_df, len(vectors[0]))
    _, positions = zip(
        *collect_sorted_tuples(features_df.select("seq", pca.position("features")))
    )
    assert pca.shares == pytest.approx(shares)
    assert np.array(positions) == pytest.approx(np.array([[x, 0] for x in xs]))
