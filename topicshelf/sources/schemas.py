"""Declared schemas of the standard tables and the column sets of a paper."""

from __future__ import annotations

from collections.abc import Iterable

PAPER_COLUMNS = (
    "id",
    "title",
    "summary",
    "authors",
    "published",
    "updated",
    "categories",
    "primary_category",
    "pdf_url",
    "doi",
)
# What clustering keeps of a paper, and what it cannot do without.
ESSENTIAL_COLUMNS = (
    "id",
    "title",
    "summary",
    "primary_category",
    "authors",
    "published",
)
REQUIRED_COLUMNS = ("title", "summary", "primary_category")
# What is stored of a paper that has been filed into a cluster.
CLUSTERED_COLUMNS = (
    "seq",
    "id",
    "title",
    "summary",
    "authors",
    "published",
    "primary_category",
    "cluster",
)

# The columns by which a paper may be recognised in a later corpus.
IDENTITY_COLUMNS = ("seq", "origin", "origin_seq", "id")

_NON_STRING_TYPES = {
    "seq": "long",
    "origin_seq": "long",
    "published": "timestamp",
    "updated": "timestamp",
    "cluster": "long",
}


def column_type(name: str) -> str:
    """The type of a paper's column. All but a few hold text."""
    return _NON_STRING_TYPES.get(name, "string")


def paper_schema(columns: Iterable[str]) -> str:
    """The schema of a table of papers with the given columns."""
    return ", ".join(f"{name} {column_type(name)}" for name in columns)


PAPERS_SCHEMA = paper_schema(("seq", *PAPER_COLUMNS))
ARCHIVE_PAPERS_SCHEMA = paper_schema(CLUSTERED_COLUMNS)
FEED_ENTRIES_SCHEMA = """
    fetch_seq long, fetched_at timestamp, entry_id string, title string, summary string,
    authors array<struct<name:string>>, published timestamp, updated timestamp,
    categories array<string>, primary_category string, pdf_url string, doi string
"""

TABLE_SCHEMAS = {
    "papers": PAPERS_SCHEMA,
    "feed_entries": FEED_ENTRIES_SCHEMA,
    "archive_papers": ARCHIVE_PAPERS_SCHEMA,
    "feed_dumps": "dump_id long, dump_format string, fetched_at timestamp, body string",
    "paper_files": "file_id long, file_name string, content string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "taxonomy": """
        code string, label string, field_group string, is_allowed boolean, is_default boolean
    """,
    "stop_words": "word string",
    "cluster_captions": "cluster long, caption string",
    "start_centres": "centre_id long, k int, cluster int, centre array<double>",
    "collect_requests": """
        request_id long, categories array<string>, max_results int, use_primary_only boolean
    """,
    "saved_searches": """
        search_id long, term string, is_regex boolean, cluster long, page int, per_page int
    """,
}
