"""DuckDB reference SQL for the cleaning queries."""


def clean_text_sql(source: str) -> str:
    """Build SQL that cleans the title and summary columns of a table or subquery."""
    title, summary = (
        rf"""trim(regexp_replace(regexp_replace(coalesce({name}, ''), '<[^>]+>', '', 'g'),
                  '[\t-\r\x1c-\x1f\x85\p{{Z}}]+', ' ', 'g'), ' ') AS {name}"""
        for name in ("title", "summary")
    )
    return f"SELECT * REPLACE ({title}, {summary}) FROM {source}"


def clean_corpus_sql(source: str, order_by: str) -> str:
    """Build SQL for the clean corpus of ``source``, keeping the first row per title by ``order_by``."""
    return f"""
        SELECT * FROM (
            SELECT * FROM ({clean_text_sql(source)})
            QUALIFY row_number() OVER (PARTITION BY title ORDER BY {order_by}) = 1)
        WHERE title <> '' AND length(summary) >= 100"""


CLEAN_TEXT_SQL = f"SELECT seq, title, summary FROM ({clean_text_sql('papers')})"

DROP_BLANK_PAPERS_SQL = (
    f"SELECT * FROM ({CLEAN_TEXT_SQL}) WHERE title <> '' AND summary <> ''"
)

FILTER_SHORT_SUMMARIES_SQL = (
    f"SELECT * FROM ({CLEAN_TEXT_SQL}) WHERE length(summary) >= 100"
)

DEDUP_BY_TITLE_SQL = f"""
    SELECT min(seq) AS seq, arg_min(id, seq) AS id, title, count(*) AS copies,
           count(DISTINCT id) AS distinct_ids
    FROM ({clean_text_sql("papers")}) GROUP BY title"""

CLEAN_CORPUS_SQL = clean_corpus_sql("papers", "seq")

CLEANING_FUNNEL_SQL = f"""
    WITH rated AS (
        SELECT coalesce(primary_category, 'Unknown') AS category,
               CASE WHEN seq > min(seq) OVER (PARTITION BY title) THEN 'duplicate_title'
                    WHEN title = '' THEN 'blank_title'
                    WHEN summary = '' THEN 'blank_summary'
                    WHEN length(summary) < 100 THEN 'short_summary'
                    ELSE 'kept' END AS outcome
        FROM ({clean_text_sql("papers")}))
    SELECT category, outcome, count(*) AS papers,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS percentage
    FROM rated GROUP BY category, outcome"""
