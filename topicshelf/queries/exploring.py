"""Related-paper and topic map queries for the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicshelf.plans import explore
from topicshelf.queries import inputs, profiles
from topicshelf.scratch import materialize, new_scratch_path
from topicshelf.sources.tables import TableReader


def related_papers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return each archived paper's five nearest neighbours from any cluster, also written to ``path``.

    The search is approximate, but each ``similarity`` is the exact cosine of two TF-IDF vectors.
    """
    papers, model = inputs.vectorize_table(
        TableReader(spark, data_dir), "archive_papers", "id", "cluster"
    )
    path = path or new_scratch_path(spark, "related")
    return explore.publish_related_papers(papers, model.num_features, path).picks


def topic_map(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Return each archived paper's 2D coordinates, also written to ``path`` with a marker per cluster."""
    papers, model = inputs.vectorize_table(
        TableReader(spark, data_dir), "archive_papers", "cluster"
    )
    cluster_names = materialize(profiles.name_clusters(spark, data_dir))
    path = path or new_scratch_path(spark, "map")
    return explore.publish_topic_map(
        papers, model.num_features, cluster_names, path
    ).papers
