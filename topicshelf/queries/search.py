"""Search, filter and pagination queries over the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicshelf.operators import paging, saved_searches, search
from topicshelf.operators.labels import caption_clusters
from topicshelf.operators.search import Facets
from topicshelf.operators.search_index import build_index
from topicshelf.operators.selection import union_batches
from topicshelf.plans import serve
from topicshelf.queries.inputs import read_named_archive
from topicshelf.scratch import new_scratch_path
from topicshelf.sources.tables import TableReader

HIT_COLUMNS = ("seq", "id", "title", "authors", "primary_category", "cluster")
PATTERNS = ("(convex|random) (solver|graph)", ".*vörmeth.*", r"neural\s.*learn(ing|ed)")
FILTERS = (
    Facets(cluster=0),
    Facets(name="Methods shelf", category="math.OC"),
    Facets(name="Cluster 3"),
    Facets(cluster=9, category="quant-ph"),
)


def search_regex(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "(convex|random) (solver|graph)|naïve",
) -> DataFrame:
    """Return papers whose title or summary matches a case-insensitive regex."""
    archive = TableReader(spark, data_dir).read("archive_papers")
    return archive.filter(search.matches_pattern(pattern)).select(*HIT_COLUMNS)


def search_with_index(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = PATTERNS,
    path: str | None = None,
) -> DataFrame:
    """Build a search index of the archive at ``path`` and query it for each pattern."""
    archive = TableReader(spark, data_dir).read_spread("archive_papers")
    index = build_index(archive, path or new_scratch_path(spark, "index"))
    hits = [
        index.search(pattern).withColumn("pattern", lit(pattern))
        for pattern in patterns
    ]
    return union_batches(hits).select("pattern", *HIT_COLUMNS)


def search_literal(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("VÖRMETH", "C++")
) -> DataFrame:
    """For each literal term, return papers whose title, summary or authors contain it."""
    archive = search.with_lowered_text(
        TableReader(spark, data_dir).read("archive_papers")
    )
    conditions = {term: search.matches_term(term, lowered=True) for term in terms}
    return search.tag_matches(archive, "term", conditions).select("term", *HIT_COLUMNS)


def filter_by_facets(
    spark: SparkSession, data_dir: str, filters: Sequence[Facets] = FILTERS
) -> DataFrame:
    """Return the papers matching each filter, tagged with the 1-based filter number."""
    conditions = {
        filter_no: facets.condition()
        for filter_no, facets in enumerate(filters, start=1)
    }
    tagged = search.tag_matches(
        read_named_archive(TableReader(spark, data_dir)), "filter_no", conditions
    )
    return tagged.select("filter_no", *HIT_COLUMNS)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and cluster names available as archive filters."""
    tables = TableReader(spark, data_dir)
    cluster_categories = (
        tables.read("archive_papers").select("cluster", "primary_category").distinct()
    )
    return search.facet_values(
        caption_clusters(cluster_categories, tables.read("cluster_captions"))
    )


def paper_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every archived paper as a search result row."""
    tables = TableReader(spark, data_dir)
    return search.format_search_results(
        read_named_archive(tables), tables.read("taxonomy")
    )


def paginate(spark: SparkSession, data_dir: str, per_page: int = 500) -> DataFrame:
    """Return every archived paper with its page number and position within the page."""
    archive = (
        TableReader(spark, data_dir)
        .read("archive_papers")
        .select("seq", "id", "title", "cluster")
    )
    return paging.paginate(archive, per_page).select(
        "seq", "page", "page_position", "id", "title", "cluster", "total", "pages"
    )


def browse_papers(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "learn(ing|ed)|neural net",
    cluster: int | None = 0,
    page: int = 1,
    per_page: int = paging.DEFAULT_PER_PAGE,
) -> DataFrame:
    """Return one page of papers matching a pattern within a cluster, with totals."""
    path = TableReader(spark, data_dir).path("archive_papers")
    return serve.browse_papers(spark, path, pattern, cluster, page, per_page)


def results_page(
    spark: SparkSession,
    data_dir: str,
    term: str = "model",
    facets: Facets = Facets(name="Main shelf", category="cs.LG"),
    page: int = 1,
) -> DataFrame:
    """Return one formatted page of papers matching a term and facet filters, with counts."""
    tables = TableReader(spark, data_dir)
    archive = read_named_archive(tables)
    return serve.build_results_page(
        archive, tables.read("taxonomy"), term, facets, page
    )


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search and return its status, match count and requested page."""
    tables = TableReader(spark, data_dir)
    archive = tables.read_spread("archive_papers")
    return saved_searches.run_saved_searches(tables.read("saved_searches"), archive)
