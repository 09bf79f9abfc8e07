"""Cleaning queries for the ``papers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicshelf.operators import cleaning
from topicshelf.plans.ingest import audit_cleaning
from topicshelf.scratch import new_scratch_path
from topicshelf.sources.corpus import publish
from topicshelf.sources.tables import TableReader


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and normalise whitespace in each paper's title and summary."""
    papers = TableReader(spark, data_dir).read("papers")
    return cleaning.clean_texts(papers).select("seq", "title", "summary")


def drop_blank_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of papers whose title and summary are both non-empty."""
    return cleaning.drop_blank_papers(clean_text(spark, data_dir))


def filter_short_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of papers whose summary has at least 100 code points."""
    return cleaning.drop_short_summaries(clean_text(spark, data_dir))


def dedup_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first paper for each cleaned title, with the number of papers sharing that title."""
    return cleaning.count_title_copies(TableReader(spark, data_dir).read("papers"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean corpus: deduplicated by title, without blank or short papers."""
    papers = TableReader(spark, data_dir).read("papers")
    return publish(cleaning.clean_corpus(papers), new_scratch_path(spark, "corpus"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers removed by each rule per category, and write the removed rows."""
    return audit_cleaning(
        TableReader(spark, data_dir).read("papers"), new_scratch_path(spark, "removed")
    )
