"""Tests for queries with no SQL equivalent: parsing, model fitting and approximations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import assert_converged, read_table, compute_tfidf
from tests.comparison import assert_same_rows, run_sql
from topicshelf.queries import clustering, features, loading, profiles, scoring, streams
from topicshelf.queries.loading_sql import APPEND_TO_CORPUS_SQL, PARSE_JSON_DUMPS_SQL
from topicshelf.queries.scoring_sql import DISTANCE_TO_CENTER_SQL
from topicshelf.queries.selection_sql import BALANCED_SAMPLE_SQL, BUILD_CORPUS_SQL


def parametrize_query(query):
    return pytest.mark.parametrize("result", [query], indirect=True)


def columns(table, key="seq"):
    return table.sort_by(key).to_pydict()


def assert_outlier_assignment(actual, k):
    distances = np.array(actual["distance_to_center"])
    is_outlier = distances > brute_force.compute_outlier_threshold(
        distances[np.isfinite(distances)]
    )
    assert actual["is_outlier"] == is_outlier.tolist()
    assert (
        actual["cluster"]
        == np.where(is_outlier, k, actual["original_cluster"]).tolist()
    )


@pytest.fixture(scope="module")
def papers(data_dir):
    return read_table(data_dir, "papers")


@pytest.fixture(scope="module")
def vectors(papers, data_dir):
    return compute_tfidf(papers, data_dir)


@pytest.fixture(scope="module")
def five_centres(data_dir):
    rows = [row for row in read_table(data_dir, "start_centres") if row["k"] == 5]
    return np.array(
        [row["centre"] for row in sorted(rows, key=lambda row: row["cluster"])]
    )


@parametrize_query(loading.read_papers_csv)
def test_read_papers_csv(result, data_dir):
    expected = brute_force.parse_csv_papers(read_table(data_dir, "paper_files"))
    assert_same_rows(result.to_pylist(), expected)


@parametrize_query(loading.validate_paper_files)
def test_validate_paper_files(result, data_dir):
    actual = {row["file_id"]: row for row in result.to_pylist()}
    for file in read_table(data_dir, "paper_files"):
        table = brute_force.parse_csv_table(file["content"])
        validation = actual.pop(file["file_id"])
        assert (validation["status"] == "unreadable") == (table is None)
        if table is not None:
            header, *rows = table or [[]]
            assert validation["records"] == len(rows)
            assert validation["absent_columns"] == [
                c for c in brute_force.REQUIRED_COLUMNS if c not in header
            ]
    assert not actual


@parametrize_query(loading.parse_atom_dumps)
def test_parse_atom_dumps(result, data_dir):
    expected = brute_force.parse_atom_papers(read_table(data_dir, "feed_dumps"))
    assert_same_rows(result.to_pylist(), expected)


@parametrize_query(loading.import_stored_papers)
def test_import_stored_papers(result, data_dir):
    def to_imported_row(origin, row):
        origin_id, position, *_ = row.values()
        paper_columns = (
            "id",
            "title",
            "summary",
            "authors",
            "published",
            "primary_category",
        )
        keys = {"origin": origin, "origin_id": origin_id, "position": position}
        return keys | {name: row[name] for name in paper_columns}

    dump_rows = brute_force.parse_atom_papers(read_table(data_dir, "feed_dumps"))
    dump_rows += run_sql(PARSE_JSON_DUMPS_SQL, data_dir)
    csv_rows = brute_force.parse_csv_papers(read_table(data_dir, "paper_files"))
    all_rows = [to_imported_row("dump", row) for row in dump_rows] + [
        to_imported_row("file", row) for row in csv_rows
    ]
    expected = brute_force.clean_corpus(
        sorted(all_rows, key=lambda row: list(row.values())[:3])
    )
    assert_same_rows(result.to_pylist(), expected)


@parametrize_query(clustering.kmeans_fit)
def test_kmeans_fit(result, vectors):
    actual = columns(result, "cluster")
    distances = brute_force.compute_distances(vectors, np.array(actual["centre"]))
    nearest = distances.argmin(axis=1)
    assert actual["cluster"] == [0, 1, 2, 3, 4]
    assert actual["size"] == np.bincount(nearest, minlength=5).tolist()
    assert actual["cost"] == pytest.approx(
        np.bincount(nearest, distances.min(axis=1) ** 2, 5)
    )
    assert actual["rounds"][0] < 50
    assert_converged(vectors, nearest, distances.min(axis=1))


@parametrize_query(clustering.kmeans_fit_normalized)
def test_kmeans_fit_normalized(result, vectors):
    actual = columns(result)
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    assert_converged(unit_vectors, actual["cluster"], actual["distance_to_center"])


@parametrize_query(clustering.kmeans_from_start_centres)
def test_kmeans_from_start_centres(result, vectors, five_centres):
    actual = columns(result)
    centres, iterations = brute_force.run_lloyd_kmeans(vectors, five_centres)
    distances = brute_force.compute_distances(vectors, centres)
    assert set(actual["rounds"]) == {iterations}
    assert actual["cluster"] == distances.argmin(axis=1).tolist()
    assert actual["distance_to_center"] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


@parametrize_query(clustering.cluster_from_balanced_sample)
def test_cluster_from_balanced_sample(result, data_dir, papers):
    actual = columns(result)
    sample_seqs = {row["seq"] for row in run_sql(BALANCED_SAMPLE_SQL, data_dir)}
    in_sample = [paper["seq"] in sample_seqs for paper in papers]
    assert actual["in_sample"] == in_sample
    tfidf_vectors = compute_tfidf(papers, data_dir, in_sample)
    assert_converged(
        tfidf_vectors, actual["cluster"], actual["distance_to_center"], in_sample
    )


@parametrize_query(clustering.split_largest_cluster)
def test_split_largest_cluster(result, data_dir):
    actual = columns(result)
    members = [
        row for row in read_table(data_dir, "archive_papers") if row["cluster"] == 0
    ]
    assert actual["seq"] == [row["seq"] for row in members]
    assert set(actual["parent_cluster"]) == {0}
    assert_converged(
        compute_tfidf(members, data_dir),
        actual["sub_cluster"],
        actual["distance_to_center"],
    )
    tokens_by_cluster = defaultdict(list)
    for cluster, words in zip(
        actual["sub_cluster"], brute_force.tokenize_rows(members, data_dir)
    ):
        tokens_by_cluster[cluster].append(words)
    labels = {
        (key, ", ".join(brute_force.top_words(token_lists, 3)))
        for key, token_lists in tokens_by_cluster.items()
    }
    assert set(zip(actual["sub_cluster"], actual["top_words"])) == labels


@parametrize_query(clustering.cluster_stability)
def test_cluster_stability(result, vectors):
    actual = columns(result)
    assert_converged(vectors, actual["cluster_a"])
    assert_converged(vectors, actual["cluster_b"])
    (rand_index,) = set(actual["adjusted_rand"])
    assert rand_index == pytest.approx(
        brute_force.adjusted_rand(actual["cluster_a"], actual["cluster_b"])
    )


@parametrize_query(clustering.cluster_embeddings)
def test_cluster_embeddings(result, data_dir):
    actual = columns(result, "vec_id")
    rows = read_table(data_dir, "embeddings")
    invalid_count = sum(row["vec_id"] < 0 for row in rows)
    assert actual["is_usable"] == [row["vec_id"] >= 0 for row in rows]
    assert actual["original_cluster"][:invalid_count] == [None] * invalid_count
    assert (
        actual["distance_to_center"][:invalid_count] == [float("inf")] * invalid_count
    )
    assert_converged(
        np.array([row["embedding"] for row in rows[invalid_count:]]),
        actual["original_cluster"][invalid_count:],
        actual["distance_to_center"][invalid_count:],
    )
    assert_outlier_assignment(actual, 5)


def test_route_new_papers_beats_majority_baseline_on_held_out_papers(spark, sample_dir):
    actual = columns(clustering.route_new_papers(spark, sample_dir).toArrow())
    archive = read_table(sample_dir, "archive_papers")
    train_rows = [
        row for row in archive if row["published"] and row["published"].year < 2024
    ]
    assert actual["seq"] == sorted(
        {row["seq"] for row in archive} - {row["seq"] for row in train_rows}
    )
    train_label_counts = Counter(row["cluster"] for row in train_rows)
    assert set(actual["predicted_cluster"]) <= set(train_label_counts)
    true_labels = np.array(actual["filed_cluster"])
    baseline_accuracy = (true_labels == train_label_counts.most_common(1)[0][0]).mean()
    assert (
        true_labels == actual["predicted_cluster"]
    ).mean() >= baseline_accuracy + 0.3


@parametrize_query(scoring.sweep_k)
def test_sweep_k(result, vectors):
    rows = sorted(result.to_pylist(), key=lambda row: row["k"])
    assert [row["k"] for row in rows] == list(range(2, 11))
    for row in rows:
        sizes = row["sizes"]
        assert sizes == sorted(sizes, reverse=True) and len(sizes) <= row["k"]
        assert sum(sizes) == len(vectors)
        assert 0 < row["cost"] < np.square(vectors - vectors.mean(axis=0)).sum()
        assert row["balance"] == pytest.approx(sizes[-1] / sizes[0])
        expected = 0.35 * (row["silhouette"] + 1) + 0.3 * row["balance"]
        assert row["composite"] == pytest.approx(expected)
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["composite"])
    ]


@parametrize_query(streams.stream_update_centres)
def test_stream_update_centres_maintains_running_means(result, data_dir, papers):
    actual = columns(result, "cluster")
    fetches = list(
        {row["fetch_seq"]: row for row in read_table(data_dir, "feed_entries")}.values()
    )
    all_vectors = compute_tfidf(
        papers + fetches, data_dir, [True] * len(papers) + [False] * len(fetches)
    )
    assert sum(actual["arrivals"]) == len(fetches)
    assert sum(actual["weight"]) == len(all_vectors)
    assert np.array(actual["weight"]) @ np.array(actual["centre"]) == pytest.approx(
        all_vectors.sum(axis=0)
    )


@parametrize_query(scoring.outlier_threshold_approx)
def test_outlier_threshold_approx(result, data_dir):
    (actual,) = result.to_pylist()
    distances = np.array(
        [row["distance_to_center"] for row in run_sql(DISTANCE_TO_CENTER_SQL, data_dir)]
    )
    rank_error = 0.001 + 2 / len(distances)
    for percentile in (25, 75, 90, 95):
        low, high = np.quantile(
            distances, [percentile / 100 - rank_error, percentile / 100 + rank_error]
        )
        assert low - 1e-9 <= actual[f"p{percentile}"] <= high + 1e-9
    assert actual["papers"] == len(distances)
    assert actual["outliers"] == (distances > actual["threshold"] + 1e-9).sum()


@parametrize_query(profiles.top_words_approx)
def test_top_words_approx(result, data_dir):
    actual = result.to_pylist()
    archive = read_table(data_dir, "archive_papers")
    counts_by_cluster = defaultdict(Counter)
    for paper, words in zip(archive, brute_force.tokenize_rows(archive, data_dir)):
        counts_by_cluster[paper["cluster"]].update(words)
    for cluster, exact_counts in counts_by_cluster.items():
        top_words = {row["word"]: row for row in actual if row["cluster"] == cluster}
        assert len(top_words) == min(15, len(exact_counts))
        max_omitted_count = max(
            (n for word, n in exact_counts.items() if word not in top_words), default=0
        )
        for word, row in top_words.items():
            assert row["cluster_tokens"] == exact_counts.total()
            assert (
                abs(row["occurrences"] - exact_counts[word])
                <= 0.0005 * exact_counts.total()
            )
            assert (
                max_omitted_count - exact_counts[word] <= 0.001 * exact_counts.total()
            )


@parametrize_query(features.distinct_counts_approx)
def test_distinct_counts_approx(result, data_dir, papers):
    actual = result.to_pylist()
    assert len(actual) == 1 + len(
        {paper["primary_category"] for paper in papers} - {None}
    )
    for row in actual:
        category = row["primary_category"]
        members = [
            p
            for p in papers
            if row["scope"] == "all" or p["primary_category"] == category
        ]
        titles = {brute_force.clean(paper["title"]) for paper in members} - {""}
        words = set().union(*brute_force.tokenize_rows(members, data_dir))
        assert row["papers"] == len(members)
        assert row["distinct_titles"] == pytest.approx(len(titles), rel=0.05, abs=2)
        assert row["distinct_words"] == pytest.approx(len(words), rel=0.05, abs=2)
