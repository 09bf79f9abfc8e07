"""DuckDB reference SQL for the loading queries. XML and CSV text cannot be parsed in SQL."""

from topicshelf.queries.cleaning_sql import clean_corpus_sql


def _join_list_sql(list_expr: str) -> str:
    return f"""CASE WHEN {list_expr} IS NOT NULL
                    THEN coalesce(list_aggregate({list_expr}, 'string_agg', ', '), '') END"""


_FLAT_RECORD = f"""
    entry_id AS id, title, summary,
    {_join_list_sql("list_transform(authors, lambda author: author.name)")} AS authors,
    published, updated, {_join_list_sql("categories")} AS categories, primary_category, pdf_url, doi"""

SELECT_ESSENTIAL_COLUMNS_SQL = """
    SELECT seq, id, title, summary, primary_category, authors, published FROM papers"""

WRITE_PAPERS_CSV_SQL = """
    SELECT seq, nullif(id, '') AS id, nullif(title, '') AS title, nullif(summary, '') AS summary,
           nullif(authors, '') AS authors, published, updated,
           nullif(categories, '') AS categories, nullif(primary_category, '') AS primary_category,
           nullif(pdf_url, '') AS pdf_url, nullif(doi, '') AS doi
    FROM papers"""

FLATTEN_PAPER_RECORDS_SQL = f"SELECT fetch_seq, {_FLAT_RECORD} FROM feed_entries"

_ENTRY_STRUCTURE = """{
    "entry_id": "VARCHAR", "title": "VARCHAR", "summary": "VARCHAR",
    "authors": [{"name": "VARCHAR"}], "published": "TIMESTAMPTZ", "updated": "TIMESTAMPTZ",
    "categories": ["VARCHAR"], "primary_category": "VARCHAR", "pdf_url": "VARCHAR",
    "doi": "VARCHAR"}"""

PARSE_JSON_DUMPS_SQL = f"""
    WITH bodies AS (
        SELECT dump_id, string_split(body, chr(10)) AS parts
        FROM feed_dumps WHERE dump_format = 'jsonl'),
    numbered AS (
        SELECT dump_id, generate_subscripts(parts, 1)::INT AS entry_no, unnest(parts) AS line
        FROM bodies),
    entries AS (
        SELECT dump_id, entry_no,
               unnest(from_json(CASE WHEN json_valid(line) THEN line END, '{_ENTRY_STRUCTURE}'))
        FROM numbered)
    SELECT dump_id, entry_no, {_FLAT_RECORD} FROM entries WHERE entry_id <> ''"""

APPEND_TO_CORPUS_SQL = clean_corpus_sql(
    """(SELECT 'papers' AS origin, seq AS origin_seq, id, title, summary, published,
               primary_category
        FROM papers
        UNION ALL
        SELECT 'feed', fetch_seq, entry_id, title, summary, published, primary_category
        FROM feed_entries)""",
    "origin = 'feed', origin_seq",
)

UPSERT_PAPER_REVISIONS_SQL = """
    WITH pooled AS (
        SELECT false AS is_offer, seq, id, title, summary, updated, primary_category, doi
        FROM papers
        UNION ALL
        SELECT true, fetch_seq, entry_id, title, summary, updated, primary_category, doi
        FROM feed_entries),
    versioned AS (
        SELECT *, regexp_replace(id, 'v[0-9]+$', '') AS paper_key,
               ('0' || regexp_extract(id, 'v([0-9]+)$', 1))::BIGINT AS version
        FROM pooled)
    SELECT paper_key,
           CASE WHEN NOT is_offer THEN 'kept'
                WHEN bool_and(is_offer) OVER (PARTITION BY paper_key) THEN 'inserted'
                ELSE 'updated' END AS action,
           id, version, title, summary, updated, primary_category, doi
    FROM versioned
    QUALIFY row_number() OVER (
        PARTITION BY paper_key ORDER BY version DESC, is_offer DESC, seq DESC) = 1"""
