"""Shared query inputs derived from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicshelf.functions.geometry import Centres
from topicshelf.operators import means
from topicshelf.operators.features import (
    NUM_FEATURES,
    FeatureModel,
    FeatureSettings,
    vectorize,
)
from topicshelf.operators.kmeans import KMeansSettings, read_centre_set
from topicshelf.operators.labels import caption_clusters
from topicshelf.operators.topics import TopicModel, cluster_with_outliers
from topicshelf.sources.tables import TableReader

DEFAULT_K = KMeansSettings().k


def vectorize_table(
    tables: TableReader, table_name: str, *extra_columns: str, unit_length: bool = False
) -> tuple[DataFrame, FeatureModel]:
    """Fit TF-IDF on a table; return its vectors (with ``seq`` and ``extra_columns``) and model."""
    settings = FeatureSettings(tables.stop_words(), unit_length=unit_length)
    return vectorize(tables.read_spread(table_name), settings, ("seq", *extra_columns))


def start_centres(tables: TableReader, k: int = DEFAULT_K) -> Centres:
    """Read the analyst-provided initial centroids for ``k`` topics."""
    return read_centre_set(tables.read("start_centres"), k, NUM_FEATURES)


def assign_to_initial_centroids(
    tables: TableReader,
    *extra_columns: str,
    k: int = DEFAULT_K,
    keep_features: bool = False,
) -> tuple[DataFrame, TopicModel]:
    """Return ``papers`` assigned to the initial centroids or the outlier cluster, and the model."""
    centroids = start_centres(tables, k)
    vectors, feature_model = vectorize_table(tables, "papers", *extra_columns)
    clustered, threshold = cluster_with_outliers(vectors, centroids, k, keep_features)
    return clustered, TopicModel(feature_model, centroids, k, threshold)


def compute_archive_distances(tables: TableReader, *extra_columns: str) -> DataFrame:
    """Return each archived paper's vector and its distance to its cluster mean."""
    vectors, _ = vectorize_table(tables, "archive_papers", "cluster", *extra_columns)
    return means.distance_to_mean(vectors, NUM_FEATURES)


def read_named_archive(tables: TableReader) -> DataFrame:
    """Read the archived papers with their editor-assigned ``cluster_name``."""
    return caption_clusters(
        tables.read("archive_papers"), tables.read("cluster_captions")
    )
