"""Assign incoming papers to the clusters of a saved topic model and monitor drift.

A job pins the model by copying it into its own folder on first creation, and reuses that copy
across restarts. To use a newer model, start a job in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from topicshelf import files
from topicshelf.execution import create_local_df
from topicshelf.functions.times import utc_month
from topicshelf.operators.topics import ASSIGNMENT_COLUMNS, TopicModel
from topicshelf.sources.feed import flatten_entries
from topicshelf.sources.models import load_topic_model, pin_model
from topicshelf.sources.versioned import KeyedTable
from topicshelf.streaming.feed_job import FeedJob, with_materialized_batch
from topicshelf.streaming.repeats import deduplicate_stream

ASSIGNMENTS_SCHEMA = """
    fetch_seq long, entry_id string, original_cluster int, distance_to_center double,
    is_outlier boolean, cluster int
"""
DRIFT_SCHEMA = """
    month date, original_cluster int, size long, outlier_count long, avg_distance double
"""
_DRIFT_GROUP_KEYS = ("month", "original_cluster")


class AssignClustersJob(FeedJob):
    """Writes each fetch's cluster and outlier flag exactly once, using a pinned model."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = load_topic_model(
            spark, pin_model(spark, model_path, self._path("model"))
        )

    def result(self) -> DataFrame:
        """Return the cluster assignments, one row per ``fetch_seq``."""
        if not files.exists(self.spark, self._path("assignments")):
            return create_local_df(self.spark, [], ASSIGNMENTS_SCHEMA)
        return self.spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(
            self._path("assignments")
        )

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        assigned = _assign_and_deduplicate(entries, self.model, "entry_id")
        return assigned.writeStream.format("parquet").option(
            "path", self._path("assignments")
        )


class ClusterDriftJob(FeedJob):
    """Maintains monthly drift metrics per cluster.

    Rising distances and outlier counts indicate that the model needs refitting.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = load_topic_model(
            spark, pin_model(spark, model_path, self._path("model"))
        )
        self.figures = KeyedTable(
            spark, self._path("drift"), DRIFT_SCHEMA, key=_DRIFT_GROUP_KEYS
        )

    def result(self) -> DataFrame:
        """Return one row per fetch month and cluster, with its ``percentage`` of that month."""
        percentage = 100 * col("size") / F.sum("size").over(Window.partitionBy("month"))
        return self.figures.read().select(
            *_DRIFT_GROUP_KEYS,
            "size",
            percentage.alias("percentage"),
            "outlier_count",
            "avg_distance",
        )

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        entries_with_month = entries.withColumn("month", utc_month("fetched_at"))
        metrics = (
            _assign_and_deduplicate(entries_with_month, self.model, "month")
            .groupBy(*_DRIFT_GROUP_KEYS)
            .agg(
                count("*").alias("size"),
                count_if("is_outlier").alias("outlier_count"),
                avg("distance_to_center").alias("avg_distance"),
            )
        )
        writer = metrics.writeStream.outputMode("update")
        return writer.foreachBatch(with_materialized_batch(self.figures.merge))


def _assign_and_deduplicate(
    entries: DataFrame, model: TopicModel, *extra_cols: str
) -> DataFrame:
    """Assign clusters, then deduplicate by ``fetch_seq``. This order avoids shuffling text."""
    papers = flatten_entries(entries, "fetch_seq", *extra_cols)
    assigned = model.assign(papers).select(
        "fetch_seq", *extra_cols, *ASSIGNMENT_COLUMNS
    )
    return deduplicate_stream(assigned, ["fetch_seq"])
