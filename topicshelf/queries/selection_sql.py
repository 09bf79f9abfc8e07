"""DuckDB reference SQL for the selection queries."""

from topicshelf.queries.cleaning_sql import clean_text_sql, clean_corpus_sql
from topicshelf.queries.loading_sql import FLATTEN_PAPER_RECORDS_SQL

_ORDER_BY_NEWEST = "published DESC NULLS LAST, id"
_ALLOWED_CATEGORY_FILTER = (
    "primary_category IN (SELECT code FROM taxonomy WHERE is_allowed)"
)
_REQUESTED_CATEGORY_FILTER = (
    "primary_category IN (SELECT code FROM taxonomy WHERE is_default)"
)
_PRIMARY_DEPTH = "least(3 * quota, 500)"

_DEDUPLICATED_PAPERS = """(
    SELECT *, string_split(categories, ', ') AS codes FROM papers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)"""

LATEST_ENTRIES = f"""(
    SELECT flat.*, nested.categories AS codes
    FROM ({FLATTEN_PAPER_RECORDS_SQL}) flat JOIN feed_entries nested USING (fetch_seq)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1)"""


def quota_sample_sql(
    source: str,
    max_results: int,
    candidate_limit: str = "2 * quota",
    condition: str = "true",
) -> str:
    """Build SQL that fills each default category's quota with rows matching ``condition``."""
    return f"""
        WITH request AS (
            SELECT code AS requested_category,
                   greatest(10, {max_results} // count(*) OVER ()) AS quota
            FROM taxonomy WHERE is_default),
        candidates AS (
            SELECT * FROM {source} JOIN request ON list_contains(codes, requested_category)
            QUALIFY row_number() OVER (
                PARTITION BY requested_category ORDER BY {_ORDER_BY_NEWEST}) <= {candidate_limit})
        SELECT *, row_number() OVER (
                      PARTITION BY requested_category ORDER BY {_ORDER_BY_NEWEST})::INT AS rank
        FROM candidates WHERE {_ALLOWED_CATEGORY_FILTER} AND {condition} QUALIFY rank <= quota"""


def _collected_corpus_sql(
    max_results: int, candidate_limit: str, condition: str
) -> str:
    sample_sql = f"""(
        SELECT id, title, summary, authors, published, updated, categories, primary_category,
               pdf_url, doi
        FROM ({quota_sample_sql(LATEST_ENTRIES, max_results, candidate_limit)}) WHERE {condition})"""
    return clean_corpus_sql(sample_sql, _ORDER_BY_NEWEST)


FILTER_RELEVANT_CATEGORIES_SQL = """
    SELECT seq, id, title, primary_category, is_default AS is_requested
    FROM papers JOIN taxonomy ON primary_category = code WHERE is_allowed"""

FILTER_REQUESTED_CATEGORIES_SQL = f"""
    SELECT seq, id, title, primary_category FROM papers WHERE {_REQUESTED_CATEGORY_FILTER}"""

SAMPLE_BY_CATEGORY_SQL = f"""
    SELECT requested_category, rank, seq, id, title, published, primary_category
    FROM ({quota_sample_sql(_DEDUPLICATED_PAPERS, 1000)})"""

BALANCED_SAMPLE_SQL = (
    f"SELECT DISTINCT seq FROM ({quota_sample_sql(_DEDUPLICATED_PAPERS, 5000)})"
)

_STRICT_CATEGORY_FILTER = "primary_category = requested_category"

SAMPLE_BY_PRIMARY_CATEGORY_SQL = f"""
    SELECT false AS is_strict, requested_category, rank, seq, id, published, primary_category
    FROM ({quota_sample_sql(_DEDUPLICATED_PAPERS, 1000, _PRIMARY_DEPTH)})
    UNION ALL
    SELECT true, requested_category, rank, seq, id, published, primary_category
    FROM ({quota_sample_sql(_DEDUPLICATED_PAPERS, 1000, _PRIMARY_DEPTH, _STRICT_CATEGORY_FILTER)})"""

SAMPLE_BY_KEYWORD_SQL = f"""
    WITH asked AS (
        SELECT *, unnest(['neural network', 'random walk', 'language model', 'time series',
                          'vörmeth']) AS search_keyword
        FROM {_DEDUPLICATED_PAPERS}),
    scored AS (
        SELECT *, list_sum(list_transform([title, summary, authors],
                   lambda field: len(string_split(lower(field), search_keyword)) - 1)) AS score
        FROM asked)
    SELECT search_keyword,
           row_number() OVER (PARTITION BY search_keyword ORDER BY score DESC, {_ORDER_BY_NEWEST})::INT
               AS rank,
           score::BIGINT AS score, seq, id, title, primary_category
    FROM scored WHERE score > 0 QUALIFY rank <= 200"""

UNION_BATCHES_SQL = f"""
    SELECT papers.*, search_keyword
    FROM papers JOIN (
        SELECT seq, NULL AS search_keyword FROM ({SAMPLE_BY_CATEGORY_SQL})
        UNION ALL
        SELECT seq, search_keyword FROM ({SAMPLE_BY_KEYWORD_SQL})) USING (seq)"""

_ALLOWED_CORPUS = clean_corpus_sql(
    f"(SELECT * FROM papers WHERE {_ALLOWED_CATEGORY_FILTER})", "seq"
)

MISSING_CATEGORIES_SQL = f"""
    SELECT DISTINCT *
    FROM (SELECT request_id, unnest(categories) AS category FROM collect_requests)
    WHERE category IS NOT NULL
      AND category NOT IN (SELECT primary_category FROM ({_ALLOWED_CORPUS}))"""

RUN_COLLECT_REQUESTS_SQL = f"""
    WITH requests AS (
        SELECT request_id, list_distinct(categories) AS wanted,
               coalesce(use_primary_only, false) AS primary_mode,
               greatest(10, coalesce(max_results, 1000) // len(categories)) AS quota
        FROM collect_requests WHERE len(categories) BETWEEN 1 AND 35),
    entries AS ({clean_text_sql(LATEST_ENTRIES)}),
    candidates AS (
        SELECT * FROM (SELECT *, unnest(wanted) AS code FROM requests)
        JOIN (SELECT *, unnest(list_distinct(codes)) AS code FROM entries) USING (code)
        QUALIFY row_number() OVER (PARTITION BY request_id, code ORDER BY {_ORDER_BY_NEWEST})
                <= if(primary_mode, {_PRIMARY_DEPTH}, 2 * quota)),
    drawn AS (
        SELECT * FROM candidates WHERE {_ALLOWED_CATEGORY_FILTER}
        QUALIFY row_number() OVER (PARTITION BY request_id, code ORDER BY {_ORDER_BY_NEWEST}) <= quota),
    firsts AS (
        SELECT request_id,
               if(title <> '' AND length(summary) >= 100, primary_category, NULL) AS kept
        FROM drawn WHERE primary_mode OR list_contains(wanted, primary_category)
        QUALIFY row_number() OVER (PARTITION BY request_id, title ORDER BY {_ORDER_BY_NEWEST}) = 1),
    outcomes AS (
        SELECT request_id, if(count(firsts.request_id) = 0, 'no_papers', 'completed') AS status,
               quota::INT AS quota, count(kept) AS total_papers,
               count(DISTINCT kept) AS unique_categories, wanted, list(DISTINCT kept) AS served
        FROM requests LEFT JOIN firsts USING (request_id) GROUP BY request_id, quota, wanted)
    SELECT request_id,
           coalesce(status, if(len(categories) > 35, 'too_many_categories', 'no_categories'))
               AS status,
           quota, total_papers, unique_categories,
           list_sort(list_filter(wanted, lambda code: NOT list_contains(served, code)))
               AS missing_categories
    FROM collect_requests LEFT JOIN outcomes USING (request_id)"""

BUILD_CORPUS_SQL = _collected_corpus_sql(5000, "2 * quota", _REQUESTED_CATEGORY_FILTER)

BUILD_CORPUS_PRIMARY_SQL = _collected_corpus_sql(5000, _PRIMARY_DEPTH, "true")

BUILD_CORPUS_REPORT_SQL = f"""
    WITH counts AS (
        SELECT primary_category, count(*) AS papers
        FROM ({_collected_corpus_sql(1000, "2 * quota", "true")}) GROUP BY ALL)
    SELECT primary_category,
           row_number() OVER (ORDER BY papers DESC, primary_category)::INT AS rank, papers,
           sum(papers) OVER ()::BIGINT AS total_papers, count(*) OVER () AS unique_categories,
           min(papers) OVER () AS min_papers, max(papers) OVER () AS max_papers,
           avg(papers) OVER () AS mean_papers, stddev_samp(papers) OVER () AS std_papers
    FROM counts QUALIFY rank <= 15"""
