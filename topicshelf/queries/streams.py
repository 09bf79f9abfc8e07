"""Queries that run each streaming job until it has processed all of ``feed_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicshelf.operators.selection import CollectRequest
from topicshelf.queries import inputs
from topicshelf.queries.selection import SAMPLE_SIZE
from topicshelf.scratch import new_scratch_path
from topicshelf.sources import models
from topicshelf.sources.tables import TableReader
from topicshelf.streaming.assignment import AssignClustersJob, ClusterDriftJob
from topicshelf.streaming.centres import UpdateCentroidsJob
from topicshelf.streaming.corpus import CleanCorpusJob
from topicshelf.streaming.counts import CategoryCountsJob
from topicshelf.streaming.selection import NewestPerCategoryJob


def stream_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the cleaned corpus."""
    job = CleanCorpusJob(spark, new_scratch_path(spark, "stream"))
    corpus = job.replay(TableReader(spark, data_dir).path("feed_entries"))
    return corpus.drop("updated", "categories", "pdf_url", "doi")


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fetches and papers per publication month and primary category."""
    job = CategoryCountsJob(spark, new_scratch_path(spark, "stream"))
    return job.replay(TableReader(spark, data_dir).path("feed_entries"))


def stream_newest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest entries for each default category, up to its quota."""
    tables = TableReader(spark, data_dir)
    request = CollectRequest(tables.default_categories(), SAMPLE_SIZE)
    allowed_categories = tables.allowed_categories()
    job = NewestPerCategoryJob(
        spark, new_scratch_path(spark, "stream"), request, allowed_categories
    )
    return job.replay(tables.path("feed_entries"))


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fetch a cluster and outlier flag using a model fitted on ``papers``."""
    tables = TableReader(spark, data_dir)
    job = AssignClustersJob(
        spark, new_scratch_path(spark, "stream"), _fit_and_save_model(tables)
    )
    return job.replay(tables.path("feed_entries"))


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cluster sizes, outlier counts and distances using the ``papers`` model."""
    tables = TableReader(spark, data_dir)
    job = ClusterDriftJob(
        spark, new_scratch_path(spark, "stream"), _fit_and_save_model(tables)
    )
    return job.replay(tables.path("feed_entries"))


def stream_update_centres(
    spark: SparkSession, data_dir: str, decay: float = 1.0
) -> DataFrame:
    """Fit the initial centroids on ``papers``, then update them with each feed micro-batch."""
    tables = TableReader(spark, data_dir)
    vectors, feature_model = inputs.vectorize_table(tables, "papers")
    model_path = new_scratch_path(spark, "feature-model")
    models.save_feature_model(spark, feature_model, model_path)
    job = UpdateCentroidsJob(
        spark, new_scratch_path(spark, "stream"), model_path, decay
    )
    job.start_from(inputs.start_centres(tables), vectors)
    return job.replay(tables.path("feed_entries"))


def _fit_and_save_model(tables: TableReader) -> str:
    _, model = inputs.assign_to_initial_centroids(tables)
    path = new_scratch_path(tables.spark, "topic-model")
    models.save_topic_model(tables.spark, model, path)
    return path
