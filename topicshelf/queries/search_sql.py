"""DuckDB reference SQL for the search queries."""

from topicshelf.queries.features_sql import lowercase_sql

NAMED_ARCHIVE = """(
    SELECT archive_papers.*, coalesce(nullif(caption, ''), 'Cluster ' || cluster) AS cluster_name
    FROM archive_papers LEFT JOIN cluster_captions USING (cluster))"""

_HIT_COLUMNS = "seq, id, title, authors, primary_category, cluster"


def _contains_term_sql(term: str) -> str:
    fields = ("title", "summary", "authors")
    return " OR ".join(
        f"contains({lowercase_sql(field)}, {lowercase_sql(term)})" for field in fields
    )


def _matches_pattern_sql(pattern: str) -> str:
    return f"regexp_matches(title, {pattern}, 'i') OR regexp_matches(summary, {pattern}, 'i')"


SEARCH_REGEX_SQL = f"""
    SELECT {_HIT_COLUMNS} FROM archive_papers
    WHERE {_matches_pattern_sql("'(convex|random) (solver|graph)|naïve'")}"""

SEARCH_WITH_INDEX_SQL = rf"""
    SELECT pattern, {_HIT_COLUMNS}
    FROM (
        SELECT *, unnest([
            '(convex|random) (solver|graph)', '.*vörmeth.*', 'neural\s.*learn(ing|ed)'
        ]) AS pattern
        FROM archive_papers)
    WHERE {_matches_pattern_sql("pattern")}"""

SEARCH_LITERAL_SQL = f"""
    SELECT term, {_HIT_COLUMNS}
    FROM (SELECT *, unnest(['VÖRMETH', 'C++']) AS term FROM archive_papers)
    WHERE {_contains_term_sql("term")}"""

FILTER_BY_FACETS_SQL = f"""
    SELECT filter_no, {_HIT_COLUMNS}
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS filter_no FROM {NAMED_ARCHIVE})
    WHERE CASE filter_no
          WHEN 1 THEN cluster = 0
          WHEN 2 THEN cluster_name = 'Methods shelf' AND primary_category = 'math.OC'
          WHEN 3 THEN cluster_name = 'Cluster 3' OR cluster = 3
          ELSE cluster = 9 AND primary_category = 'quant-ph' END"""

FACET_VALUES_SQL = f"""
    SELECT 'category' AS facet, primary_category AS facet_value
    FROM archive_papers WHERE primary_category IS NOT NULL
    UNION
    SELECT 'cluster', cluster_name FROM {NAMED_ARCHIVE}"""

PAPER_LISTING_SQL = f"""
    SELECT seq, title, left(summary, 120) || '...' AS snippet,
           regexp_replace(authors, ',.*', ' et al.', 's') AS byline,
           coalesce(label, primary_category) AS category_label, cluster_name,
           make_timestamp(epoch_us(published))::DATE AS published_date
    FROM {NAMED_ARCHIVE} LEFT JOIN taxonomy ON code = primary_category"""

PAGINATE_SQL = """
    SELECT seq, earlier // 500 + 1 AS page, (earlier % 500 + 1)::INT AS page_position,
           id, title, cluster, total, (total + 499) // 500 AS pages
    FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS earlier, count(*) OVER () AS total
          FROM archive_papers)"""

BROWSE_PAPERS_SQL = f"""
    SELECT seq, row_number() OVER (ORDER BY seq) AS position, * EXCLUDE (seq),
           count(*) OVER () AS total, (total + 99) // 100 AS pages
    FROM archive_papers WHERE cluster = 0 AND ({_matches_pattern_sql("'learn(ing|ed)|neural net'")})
    QUALIFY position <= 100"""

RESULTS_PAGE_SQL = f"""
    SELECT seq, row_number() OVER (ORDER BY seq) AS position, * EXCLUDE (seq),
           count(*) OVER () AS matched, (SELECT count(*) FROM archive_papers) AS total
    FROM ({PAPER_LISTING_SQL})
    WHERE cluster_name = 'Main shelf' AND seq IN (
        SELECT seq FROM archive_papers
        WHERE primary_category = 'cs.LG' AND ({_contains_term_sql("'model'")}))
    QUALIFY position <= 25"""

RUN_SAVED_SEARCHES_SQL = f"""
    WITH searches AS MATERIALIZED (
        SELECT search_id, term, cluster AS wanted_cluster, coalesce(is_regex, false) AS by_pattern,
               coalesce(page, 1)::BIGINT AS page_no, coalesce(per_page, 100)::BIGINT AS page_size,
               CASE WHEN page_no < 1 OR page_size < 1 THEN 'bad_page'
                    WHEN by_pattern AND term <> '' AND try(regexp_matches('', term)) IS NULL
                        THEN 'bad_pattern'
                    ELSE 'ok' END AS status,
               if(by_pattern AND status = 'ok', term, '') AS pattern
        FROM saved_searches),
    answers AS (
        SELECT search_id, count(seq) AS total, (total + page_size - 1) // page_size AS pages,
               coalesce(list(seq ORDER BY seq) FILTER (seq IS NOT NULL), [])
                   [(page_no - 1) * page_size + 1 : page_no * page_size] AS seqs
        FROM searches LEFT JOIN archive_papers
          ON coalesce(wanted_cluster = cluster, true)
         AND (coalesce(term, '') = ''
              OR if(by_pattern, {_matches_pattern_sql("pattern")}, {_contains_term_sql("term")}))
        WHERE status = 'ok' GROUP BY search_id, page_no, page_size)
    SELECT search_id, status, total, pages, seqs
    FROM searches LEFT JOIN answers USING (search_id)"""
