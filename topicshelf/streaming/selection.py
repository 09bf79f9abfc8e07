"""Incrementally fill per-category quotas with the newest papers from the feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from topicshelf import defaults
from topicshelf.execution import collect_with_limit
from topicshelf.operators import selection
from topicshelf.operators.selection import CollectRequest
from topicshelf.scratch import scratch_scope
from topicshelf.sources.versioned import KeyedTable, VersionedTable
from topicshelf.streaming.feed_job import FeedJob, with_materialized_batch

_ENTRY_SCHEMA = """
    id string, title string, published timestamp, primary_category string, categories array<string>
"""
_RANKED_SCHEMA = f"requested_category string, rank int, {_ENTRY_SCHEMA}"


class NewestPerCategoryJob(FeedJob):
    """Maintains the result of ``sample_by_category`` over the latest fetch of each entry.

    A batch is usually ranked against only the stored candidates. When a new fetch removes a
    candidate from a category or changes its publication date, an older entry may qualify, so only
    that category is recomputed from the full entries table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        request: CollectRequest = CollectRequest(),
        allowed_categories: Collection[str] = defaults.ALLOWED_CATEGORIES,
    ):
        super().__init__(spark, folder)
        self.request = request
        self.allowed = allowed_categories
        self.entries = KeyedTable(
            spark, self._path("entries"), _ENTRY_SCHEMA, key=["id"]
        )
        self.candidates = VersionedTable(
            spark, self._path("candidates"), _RANKED_SCHEMA
        )
        self.selection = VersionedTable(spark, self._path("selection"), _RANKED_SCHEMA)

    def result(self) -> DataFrame:
        """Return the entries that fill each requested category's quota, with their ``rank``."""
        return (
            self.selection.read().drop("categories").withColumnRenamed("id", "entry_id")
        )

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        fields = struct("title", "published", "primary_category", "categories")
        latest = entries.groupBy(col("entry_id").alias("id")).agg(
            max_by(fields, "fetch_seq").alias("latest")
        )
        writer = latest.select("id", "latest.*").writeStream.outputMode("update")
        return writer.foreachBatch(with_materialized_batch(self._apply))

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.entries.merge(updates, batch_id)
            self.candidates.replace(self._next_candidates(updates), batch_id)
            selected = selection.fill_quotas(
                self.candidates.read(), self.request, self.allowed
            )
            self.selection.replace(selected, batch_id)

    def _next_candidates(self, updates: DataFrame) -> DataFrame:
        existing = self.candidates.read().drop("rank")
        incoming = selection.explode_categories(updates, self.request.categories)
        candidates = existing.join(updates, "id", "left_anti").unionByName(incoming)

        ranking_cols = ["requested_category", "id", "published"]
        matched = existing.join(updates, "id", "left_semi")
        stale = matched.select(ranking_cols).subtract(incoming.select(ranking_cols))
        stale_rows = collect_with_limit(
            stale.select("requested_category").distinct(), "categories"
        )
        if stale_codes := [code for (code,) in stale_rows]:
            unaffected = candidates.filter(~col("requested_category").isin(stale_codes))
            candidates = unaffected.unionByName(
                selection.explode_categories(self.entries.read(), stale_codes)
            )
        return selection.newest_per_category(candidates, self.request.depth)
