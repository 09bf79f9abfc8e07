"""Serving queries for a project: paginated papers and dashboard statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topicshelf import files
from topicshelf.execution import create_local_df
from topicshelf.functions.pattern_parts import RequiredLiterals
from topicshelf.operators import paging, reports, search
from topicshelf.operators.search import Facets
from topicshelf.operators.search_index import SearchIndex, build_index
from topicshelf.plans.filing import get_classified_entries_table
from topicshelf.plans.project import Project, Results
from topicshelf.sources.corpus import read_papers
from topicshelf.sources.runs import recorded_run
from topicshelf.sources.schemas import CLUSTERED_COLUMNS

RESULTS_PER_PAGE = 25


def browse_papers(
    spark: SparkSession,
    clustered_path: str,
    pattern: str | None = None,
    cluster: int | None = None,
    page: int = 1,
    per_page: int = paging.DEFAULT_PER_PAGE,
) -> DataFrame:
    """Return one page of the stored clustered papers, filtered by pattern and cluster.

    An empty pattern or a ``None`` cluster disables that filter. Raises ``MissingDataError`` if no
    clustered papers are stored.
    """
    stored = read_papers(
        spark, clustered_path, CLUSTERED_COLUMNS, ("title", "summary", "cluster")
    )
    papers = paging.with_seq(stored)
    condition = Facets(cluster).condition() & search.matches_pattern(pattern)
    page_df = paging.fetch_page(papers, condition, page, per_page)
    return page_df.select(
        "seq", "position", *papers.drop("seq").columns, "total", "pages"
    )


def index_results(spark: SparkSession, project: Project) -> Results:
    """Build a search index for the current results if they have none.

    The export is immutable, so the index never needs rebuilding.
    """
    results = project.results(spark)
    if not files.exists(spark, results.search_index):
        with recorded_run(spark, project.runs, "index"):
            build_index(_read_exported_papers(spark, results), results.search_index)
    return results


def _read_exported_papers(spark: SparkSession, results: Results) -> DataFrame:
    return read_papers(spark, results.export, (*CLUSTERED_COLUMNS, "cluster_name"))


def browse_results(
    spark: SparkSession,
    results: Results,
    condition: Column,
    page: int = 1,
    per_page: int = paging.DEFAULT_PER_PAGE,
    required_literals: RequiredLiterals = (),
) -> DataFrame:
    """Return one page of a run's papers that match ``condition``.

    Entries classified since the run are ordered after its corpus. If the condition implies
    ``required_literals`` and the run has a search index, only candidate papers are read.
    """
    if required_literals and files.exists(spark, results.search_index):
        papers = SearchIndex(spark, results.search_index).candidates(required_literals)
    else:
        papers = _read_exported_papers(spark, results)
    classified = get_classified_entries_table(spark, results).read()
    (min_fetch_seq,) = classified.agg(F.min("fetch_seq")).first()
    if min_fetch_seq is not None:
        (max_seq,) = papers.agg(F.max("seq")).first()
        numbered = classified.withColumn(
            "seq", col("fetch_seq") - min_fetch_seq + max_seq + 1
        )
        papers = papers.union(numbered.select(papers.columns))
    page_df = paging.fetch_page(papers, condition, page, per_page)
    return page_df.select("position", *papers.columns, "total", "pages")


def build_results_page(
    papers: DataFrame,
    taxonomy: DataFrame,
    term: str | None = None,
    facets: Facets = Facets(),
    page: int = 1,
    per_page: int = RESULTS_PER_PAGE,
) -> DataFrame:
    """Return one formatted page of search results with ``matched`` and ``total`` counts.

    ``papers`` must have a ``cluster_name`` column.
    """
    page_df = paging.fetch_page(
        papers, facets.condition() & search.matches_term(term), page, per_page
    )
    formatted = search.format_search_results(
        page_df, taxonomy, keep=("seq", "position", "total")
    )
    return formatted.select(
        *formatted.drop("total").columns,
        col("total").alias("matched"),
        lit(papers.count()).cast("long").alias("total"),
    )


def compute_project_stats(
    spark: SparkSession, clustered_path: str | None, collected_path: str
) -> DataFrame:
    """Return dashboard statistics and the write time for the last stage whose table exists."""
    stages = (
        ("completed", clustered_path, ["primary_category", "cluster"]),
        ("data_collected", collected_path, ["primary_category"]),
    )
    for status, path, columns in stages:
        if path and files.exists(spark, path):
            stats = reports.corpus_stats(read_papers(spark, path, columns), status)
            return stats.withColumn(
                "last_run", lit(files.get_modification_time(spark, path))
            )
    stats = reports.corpus_stats(
        create_local_df(spark, [], "primary_category string"), "not_started"
    )
    return stats.withColumn("last_run", lit(None).cast("timestamp"))
