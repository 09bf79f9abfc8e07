"""Cluster profiling and naming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicshelf.functions.text import plain_words
from topicshelf.operators import (
    features,
    naming,
    profiles,
    reports,
    scoring,
    sketches,
    vocabulary,
)
from topicshelf.operators.features import NUM_FEATURES, TEXT_COLUMNS, FeatureSettings
from topicshelf.plans import outputs
from topicshelf.queries import inputs
from topicshelf.queries.inputs import DEFAULT_K
from topicshelf.scratch import materialize, new_scratch_path
from topicshelf.sources.tables import TableReader


def top_words_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tokens in each archive cluster."""
    tables = TableReader(spark, data_dir)
    tokens = features.tokens(tables.stop_words())
    return profiles.top_words(tables.read_spread("archive_papers"), tokens)


def top_words_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each cluster's raw text, in any Unicode script."""
    archive = TableReader(spark, data_dir).read_spread("archive_papers")
    return profiles.top_words(archive, plain_words(*TEXT_COLUMNS))


def top_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15 most frequent tokens per cluster using a fixed-size sketch."""
    tables = TableReader(spark, data_dir)
    tokens = features.tokens(tables.stop_words())
    return sketches.estimate_top_words(tables.read_spread("archive_papers"), tokens)


def top_categories_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent primary categories in each archive cluster."""
    archive = TableReader(spark, data_dir).read("archive_papers")
    return profiles.top_categories(profiles.category_counts(archive))


def cluster_homogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant primary category's share of each archive cluster."""
    archive = TableReader(spark, data_dir).read("archive_papers")
    return profiles.homogeneity(profiles.category_counts(archive))


def sample_titles_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's first three titles and the three nearest to its mean."""
    tables = TableReader(spark, data_dir)
    first = profiles.first_titles(tables.read("archive_papers"))
    nearest = profiles.nearest_titles(inputs.compute_archive_distances(tables, "title"))
    samples = first.withColumn("pick", lit("first")).unionByName(
        nearest.withColumn("pick", lit("nearest"))
    )
    return samples.select("cluster", "pick", "rank", "seq", "title")


def centre_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centroid's ten highest-weighted hash buckets and their representative words."""
    tables = TableReader(spark, data_dir)
    settings = FeatureSettings(tables.stop_words())
    return vocabulary.get_centroid_top_terms(
        tables.read_spread("archive_papers"), settings
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, top words and top categories, along with archive totals."""
    return reports.cluster_report(
        _summarize_archive_clusters(TableReader(spark, data_dir))
    )


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a name, theme and keywords for each archive cluster."""
    tables = TableReader(spark, data_dir)
    named = naming.name_clusters(
        _summarize_archive_clusters(tables), tables.read("taxonomy")
    )
    return named.select("cluster", "name", "theme", "keywords")


def attach_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived paper to its cluster's generated name, theme and keywords."""
    archive = (
        TableReader(spark, data_dir)
        .read("archive_papers")
        .select("seq", "id", "cluster")
    )
    return naming.attach_cluster_names(
        archive, materialize(name_clusters(spark, data_dir))
    )


def export_clustered_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV with normalized text and generated names, and return the rows."""
    archive = TableReader(spark, data_dir).read_spread("archive_papers")
    cluster_names = materialize(name_clusters(spark, data_dir))
    return outputs.export_papers(
        archive, cluster_names, new_scratch_path(spark, "export")
    )


def cluster_profile(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Profile each cluster defined by the initial centroids, plus the outlier cluster."""
    tables = TableReader(spark, data_dir)
    columns = (*TEXT_COLUMNS, "primary_category")
    clustered, model = inputs.assign_to_initial_centroids(tables, *columns, k=k)
    return profiles.profile_clusters(
        clustered, features.tokens(model.features.stop_words)
    )


def run_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return quality metrics for the initial-centroid clustering; write them as one JSON record."""
    clustered, _ = inputs.assign_to_initial_centroids(
        TableReader(spark, data_dir), "primary_category", k=k, keep_features=True
    )
    purity = profiles.homogeneity(profiles.category_counts(clustered))
    cluster_stats = purity.join(profiles.outlier_stats(clustered), "cluster")
    silhouette = scoring.overall_silhouette(clustered, NUM_FEATURES)
    summary = materialize(reports.run_summary(cluster_stats, k, silhouette))
    outputs.write_run_summary(summary, new_scratch_path(spark, "run-summary"))
    return summary


def _summarize_archive_clusters(tables: TableReader) -> DataFrame:
    tokens = features.tokens(tables.stop_words())
    return profiles.summarize_clusters(tables.read_spread("archive_papers"), tokens)
