"""Count incoming papers by publication month and primary category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from topicshelf.functions.times import utc_month
from topicshelf.sources.versioned import KeyedTable
from topicshelf.streaming.feed_job import FeedJob, with_materialized_batch
from topicshelf.streaming.repeats import deduplicate_stream

GROUP = ("month", "primary_category")
COUNTS_SCHEMA = """
    month date, primary_category string, fetches long, papers long, last_fetched_at timestamp
"""


class CategoryCountsJob(FeedJob):
    """Maintains exact distinct counts of fetches and papers per month and category."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(spark, self._path("counts"), COUNTS_SCHEMA, key=GROUP)

    def result(self) -> DataFrame:
        """Return the counts, one row per month and category."""
        return self.counts.read()

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        # Streaming does not support distinct aggregates. Explode each entry into a fetch key and a
        # paper key, then deduplicate and count, so each group's aggregation state has a fixed size.
        fetch_key = struct(col("fetch_seq"), lit(None).cast("string").alias("entry_id"))
        paper_key = struct(lit(None).cast("long").alias("fetch_seq"), col("entry_id"))
        exploded = (
            entries.withColumn("month", utc_month("published"))
            .dropna(subset=GROUP)
            .select(*GROUP, "fetched_at", inline(array(fetch_key, paper_key)))
        )
        deduped = deduplicate_stream(exploded, [*GROUP, "fetch_seq", "entry_id"])
        counts = deduped.groupBy(*GROUP).agg(
            count("fetch_seq").alias("fetches"),
            count("entry_id").alias("papers"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        writer = counts.writeStream.outputMode("update")
        return writer.foreachBatch(with_materialized_batch(self.counts.merge))
