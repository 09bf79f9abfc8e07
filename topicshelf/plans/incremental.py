"""Tables loaded incrementally from the feed. Each batch writes only its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicshelf.operators import cleaning, revisions
from topicshelf.sources.feed import flatten_entries
from topicshelf.sources.schemas import PAPER_COLUMNS, paper_schema
from topicshelf.sources.versioned import KeyedTable, VersionedTable


class IncrementalCorpus:
    """An append-only clean corpus, equivalent to cleaning all batches at once.

    Batches must arrive in collection order. The first paper for each title is stored even if it is
    invalid, so that later duplicates are still dropped. Loads are therefore idempotent, and an
    interrupted load can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"origin string, origin_seq long, {paper_schema(PAPER_COLUMNS)}, flaw string"
        self.firsts = VersionedTable(spark, path, schema)

    def add_papers(self, papers: DataFrame) -> None:
        """Add flat paper records, ordered by ``seq``."""
        self._add(papers, "papers", "seq")

    def add_feed(self, entries: DataFrame) -> None:
        """Add feed entries, ordered by ``fetch_seq``."""
        self._add(flatten_entries(entries, "fetch_seq"), "feed", "fetch_seq")

    def read(self) -> DataFrame:
        """Return the valid papers as of the last completed load."""
        return cleaning.drop_invalid_papers(self.firsts.read())

    def _add(self, papers: DataFrame, origin: str, order_column: str) -> None:
        batch = papers.select(
            lit(origin).alias("origin"),
            col(order_column).alias("origin_seq"),
            *PAPER_COLUMNS,
        )
        deduplicated = cleaning.deduplicate_by_title(batch, ["origin_seq"])
        existing = _get_matching_rows(self.firsts.read(), deduplicated, "title")
        new_papers = deduplicated.join(existing, "title", "left_anti")
        self.firsts.append(new_papers, self.firsts.next_version())


class RevisionTable:
    """The latest version of each paper, with the ``action`` that wrote it.

    Merges are idempotent and atomic: replaying the same entries has no effect, and an interrupted
    merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        metadata_schema = (
            "paper_key string, version long, action string, fetch_seq long"
        )
        schema = f"{metadata_schema}, {paper_schema(PAPER_COLUMNS)}"
        self.table = KeyedTable(spark, path, schema, key=["paper_key"])

    def start_from(self, papers: DataFrame) -> None:
        """Initialise the table from flat paper records. No-op if the table already exists."""
        latest = revisions.get_latest_revisions(papers, "seq").drop("seq")
        self.table.merge(latest.withColumn("action", lit("kept")), version=0)

    def merge_feed(self, entries: DataFrame) -> None:
        """Upsert feed entries, replacing a stored paper only with an equal or later version."""
        incoming = revisions.get_latest_revisions(
            flatten_entries(entries, "fetch_seq"), "fetch_seq"
        )
        existing = _get_matching_rows(self.table.read(), incoming, "paper_key")
        upserts = revisions.get_revisions_to_upsert(existing, incoming)
        self.table.merge(upserts, self.table.next_version())

    def read(self) -> DataFrame:
        """Return one row per ``paper_key``."""
        return self.table.read()


def _get_matching_rows(stored: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Return the stored rows whose join key appears in the batch.

    A small batch is broadcast, which avoids shuffling the stored rows.
    """
    return stored.join(batch.select(join_key), join_key, "left_semi")
