"""Incrementally maintain a cleaned, deduplicated corpus from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from topicshelf.operators import cleaning
from topicshelf.sources.feed import flatten_entries
from topicshelf.sources.schemas import PAPER_COLUMNS, paper_schema
from topicshelf.sources.versioned import KeyedTable
from topicshelf.streaming.feed_job import FeedJob


class CleanCorpusJob(FeedJob):
    """Keeps the entry with the lowest ``fetch_seq`` per cleaned title, regardless of arrival order.

    A late entry can replace a stored one, so the corpus is a keyed table and the stream itself is
    stateless. The selected entry is stored even if invalid, so that it suppresses later duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"fetch_seq long, {paper_schema(PAPER_COLUMNS)}, flaw string"
        self.winners = KeyedTable(
            spark, self._path("corpus"), schema, key=["title"], lowest=["fetch_seq"]
        )

    def result(self) -> DataFrame:
        """Return the deduplicated corpus, excluding invalid papers."""
        return cleaning.drop_invalid_papers(self.winners.read())

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        return flatten_entries(entries, "fetch_seq").writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.winners.merge(
            cleaning.deduplicate_by_title(batch, ["fetch_seq"]), batch_id
        )
