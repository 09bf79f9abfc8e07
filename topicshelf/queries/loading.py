"""Queries that read, write and merge papers in the supported storage formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicshelf.plans import ingest
from topicshelf.plans.incremental import IncrementalCorpus, RevisionTable
from topicshelf.plans.project import Project
from topicshelf.scratch import new_scratch_path
from topicshelf.sources import atom_dumps, corpus, csv_files, feed, json_dumps
from topicshelf.sources.schemas import ESSENTIAL_COLUMNS
from topicshelf.sources.tables import TableReader


def select_essential_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``seq`` and the columns retained for clustering from ``papers``."""
    path = TableReader(spark, data_dir).path("papers")
    return corpus.read_papers(spark, path, ("seq", *ESSENTIAL_COLUMNS))


def write_papers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all papers through CSV. Lossless except that empty strings become null."""
    path = new_scratch_path(spark, "papers-csv")
    corpus.write_table(TableReader(spark, data_dir).read("papers"), path, "csv")
    return corpus.read_papers(spark, path)


def read_papers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the essential columns from the CSV files, quarantining unreadable files."""
    parsed = csv_files.parse_paper_files(
        TableReader(spark, data_dir).read_spread("paper_files")
    )
    return ingest.quarantine(parsed, ["file_id"], new_scratch_path(spark, "quarantine"))


def validate_paper_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file for clustering and report the reason for any failure."""
    return csv_files.validate_paper_files(
        TableReader(spark, data_dir).read_spread("paper_files")
    )


def flatten_paper_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed entry into a paper record."""
    return feed.flatten_entries(
        TableReader(spark, data_dir).read("feed_entries"), "fetch_seq"
    )


def parse_atom_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse entries from the stored XML responses, quarantining malformed records."""
    parsed = atom_dumps.parse_atom_dumps(
        TableReader(spark, data_dir).read_spread("feed_dumps")
    )
    return ingest.quarantine(
        parsed, ["dump_id", "entry_no"], new_scratch_path(spark, "quarantine")
    )


def parse_json_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse entries from the stored JSON Lines responses, quarantining malformed lines."""
    parsed = json_dumps.parse_json_dumps(
        TableReader(spark, data_dir).read_spread("feed_dumps")
    )
    return ingest.quarantine(
        parsed, ["dump_id", "entry_no"], new_scratch_path(spark, "quarantine")
    )


def import_stored_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all XML, JSON and CSV files into one cleaned corpus, then write and return it."""
    tables = TableReader(spark, data_dir)
    dumps = tables.read_spread("feed_dumps")
    paper_files = tables.read_spread("paper_files")
    csv_papers = csv_files.parse_paper_files(paper_files)
    return ingest.import_papers(
        dumps, csv_papers, Project(new_scratch_path(spark, "project"))
    )


def append_to_corpus(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Write the cleaned ``papers`` corpus, append the feed in batches, and return the result."""
    tables = TableReader(spark, data_dir)
    incremental_corpus = IncrementalCorpus(spark, new_scratch_path(spark, "corpus"))
    incremental_corpus.add_papers(tables.read("papers"))
    for batch in feed.split_into_loads(tables.read("feed_entries"), loads):
        incremental_corpus.add_feed(batch)
    return incremental_corpus.read().select(
        "origin",
        "origin_seq",
        "id",
        "title",
        "summary",
        "published",
        "primary_category",
    )


def upsert_paper_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each paper's latest version, upsert the feed into that table, and return the result."""
    tables = TableReader(spark, data_dir)
    revisions = RevisionTable(spark, new_scratch_path(spark, "revisions"))
    revisions.start_from(tables.read("papers"))
    revisions.merge_feed(tables.read("feed_entries"))
    paper_columns = (
        "id",
        "version",
        "title",
        "summary",
        "updated",
        "primary_category",
        "doi",
    )
    return revisions.read().select("paper_key", "action", *paper_columns)
