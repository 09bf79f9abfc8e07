"""Queries for centroid distances, outlier thresholds and clustering quality metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from topicshelf.operators import kmeans, means, outliers, scoring
from topicshelf.operators.features import NUM_FEATURES
from topicshelf.queries import inputs
from topicshelf.scratch import materialize
from topicshelf.sources.tables import TableReader


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived paper's distance to its cluster mean."""
    return inputs.compute_archive_distances(TableReader(spark, data_dir)).drop(
        "features"
    )


def misfiled_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived papers that are closer to another cluster's mean than to their own."""
    vectors, _ = inputs.vectorize_table(
        TableReader(spark, data_dir), "archive_papers", "cluster"
    )
    return means.find_misassigned_papers(vectors, NUM_FEATURES).drop("features")


def outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's outlier distance threshold from exact quantiles."""
    return outliers.describe_threshold(materialize(distance_to_center(spark, data_dir)))


def outlier_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``outlier_threshold`` from single-pass approximate quantiles."""
    distances = materialize(distance_to_center(spark, data_dir))
    return outliers.describe_threshold(distances, exact=False).drop("used_p95")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's within-cluster sum of squares, per cluster and in total."""
    return scoring.cost_by_cluster(distance_to_center(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's silhouette score, per cluster and overall."""
    vectors, _ = inputs.vectorize_table(
        TableReader(spark, data_dir), "archive_papers", "cluster"
    )
    return scoring.silhouette_by_cluster(vectors, NUM_FEATURES)


def select_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each set of initial centroids on all papers and flag the best."""
    tables = TableReader(spark, data_dir)
    candidates = kmeans.read_centre_sets(tables.read("start_centres"), NUM_FEATURES)
    vectors, _ = inputs.vectorize_table(tables, "papers")
    scored = scoring.score_candidates(vectors, candidates)
    return scored.withColumn("sizes", size("sizes")).withColumnRenamed(
        "sizes", "clusters"
    )


def sweep_k(
    spark: SparkSession, data_dir: str, ks: Iterable[int] = range(2, 11)
) -> DataFrame:
    """Fit and score k-means on all papers for each value in ``ks`` to produce elbow plot data."""
    vectors, _ = inputs.vectorize_table(TableReader(spark, data_dir), "papers")
    return scoring.sweep_k(vectors, NUM_FEATURES, ks)
