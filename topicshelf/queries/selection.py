"""Queries that select papers by category or keyword and build a corpus from the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicshelf.execution import broadcast_if_small
from topicshelf.operators import cleaning, collect_requests, reports, selection
from topicshelf.operators.selection import CollectRequest
from topicshelf.plans.collect import collect_corpus
from topicshelf.plans.project import Project
from topicshelf.scratch import materialize, new_scratch_path
from topicshelf.sources.corpus import write_table
from topicshelf.sources.tables import TableReader

SAMPLE_SIZE = 1000
CORPUS_SIZE = 5000
PHRASES = ("neural network", "random walk", "language model", "time series", "vörmeth")
_SHORT_RECORD_COLUMNS = ("seq", "id", "title", "primary_category")


def filter_relevant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with an allowed primary category, flagging whether it was requested."""
    tables = TableReader(spark, data_dir)
    allowed_papers = selection.filter_by_primary_category(
        tables.read("papers"), tables.allowed_categories()
    )
    is_requested = col("primary_category").isin(*tables.default_categories())
    return allowed_papers.select(
        *_SHORT_RECORD_COLUMNS, is_requested.alias("is_requested")
    )


def filter_requested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers whose primary category is in the default request, ignoring the allowlist."""
    tables = TableReader(spark, data_dir)
    papers = tables.read("papers").select(*_SHORT_RECORD_COLUMNS)
    return selection.filter_by_primary_category(papers, tables.default_categories())


def sample_by_category(
    spark: SparkSession, data_dir: str, max_results: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample the newest relevant papers, with an equal quota for each default category."""
    tables = TableReader(spark, data_dir)
    papers = _read_deduplicated_papers(tables)
    request = CollectRequest(tables.default_categories(), max_results)
    return selection.sample_by_category(
        papers, request, tables.allowed_categories()
    ).select(
        "requested_category",
        "rank",
        "seq",
        "id",
        "title",
        "published",
        "primary_category",
    )


def sample_by_primary_category(
    spark: SparkSession, data_dir: str, max_results: int = SAMPLE_SIZE
) -> DataFrame:
    """Union the primary-mode samples with and without strict primary category matching."""
    tables = TableReader(spark, data_dir)
    papers = _read_deduplicated_papers(tables)
    request = CollectRequest(
        tables.default_categories(), max_results, primary_mode=True
    )
    columns = (
        "requested_category",
        "rank",
        "seq",
        "id",
        "published",
        "primary_category",
    )
    candidates = materialize(
        selection.category_candidates(papers, request).select(*columns)
    )
    allowed_categories = tables.allowed_categories()
    return selection.union_batches(
        selection.fill_quotas(candidates, request, allowed_categories, strict).select(
            lit(strict).alias("is_strict"), *columns
        )
        for strict in (False, True)
    )


def sample_by_keyword(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = PHRASES,
    max_results: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the top papers for each phrase, ranked by occurrence count."""
    papers = TableReader(spark, data_dir).read("papers")
    hits = selection.sample_by_keyword(
        papers, phrases, max_results, ["title", "primary_category"]
    )
    return hits.select("search_keyword", "rank", "score", *_SHORT_RECORD_COLUMNS)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full records for the category and keyword samples, without deduplicating."""
    sampled_keys = selection.union_batches(
        [
            sample_by_category(spark, data_dir).select("seq"),
            sample_by_keyword(spark, data_dir).select("seq", "search_keyword"),
        ]
    )
    papers = TableReader(spark, data_dir).read("papers")
    return papers.join(broadcast_if_small(materialize(sampled_keys)), "seq")


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's categories missing from the cleaned corpus of allowed papers."""
    tables = TableReader(spark, data_dir)
    allowed_papers = selection.filter_by_primary_category(
        tables.read("papers"), tables.allowed_categories()
    )
    corpus = cleaning.clean_corpus(allowed_papers)
    return selection.missing_categories(tables.read("collect_requests"), corpus)


def run_collect_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stored collection request and return its outcome."""
    tables = TableReader(spark, data_dir)
    return collect_requests.run_collect_requests(
        tables.read("collect_requests"),
        tables.read("feed_entries"),
        tables.allowed_categories(),
    )


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    max_results: int = CORPUS_SIZE,
    primary_mode: bool = False,
) -> DataFrame:
    """Collect, clean and store a corpus of the default categories from the feed."""
    tables = TableReader(spark, data_dir)
    request = CollectRequest(tables.default_categories(), max_results, primary_mode)
    project = Project(new_scratch_path(spark, "project"))
    feed = tables.read("feed_entries")
    return collect_corpus(feed, request, project, tables.allowed_categories())


def build_corpus_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_corpus`` in primary mode, which accepts every allowed primary category."""
    return build_corpus(spark, data_dir, primary_mode=True)


def build_corpus_report(
    spark: SparkSession, data_dir: str, max_results: int = SAMPLE_SIZE, shown: int = 15
) -> DataFrame:
    """Collect and store a small corpus, then report its top categories and distribution stats."""
    tables = TableReader(spark, data_dir)
    request = CollectRequest(tables.default_categories(), max_results)
    selected = selection.select_from_feed(
        tables.read("feed_entries"),
        request,
        tables.allowed_categories(),
        requested_only=False,
    )
    corpus = materialize(cleaning.clean_corpus(selected, selection.newest_first()))
    write_table(corpus, new_scratch_path(spark, "corpus"), "csv")
    return reports.category_report(reports.papers_per_category(corpus), shown)


def _read_deduplicated_papers(tables: TableReader) -> DataFrame:
    papers = tables.read("papers").select(
        *_SHORT_RECORD_COLUMNS, "published", "categories"
    )
    return selection.deduplicate_by_id(papers)
