"""DuckDB reference SQL for the report queries."""

from topicshelf.queries.cleaning_sql import CLEAN_CORPUS_SQL
from topicshelf.queries.profiles_sql import TOP_WORDS_PER_CLUSTER_SQL
from topicshelf.queries.search_sql import NAMED_ARCHIVE


def _category_distribution_sql(papers: str) -> str:
    return f"""
        SELECT primary_category,
               row_number() OVER (ORDER BY papers DESC, primary_category)::INT AS rank, papers,
               coalesce(label, primary_category) AS label, field_group
        FROM (SELECT primary_category, count(*) AS papers FROM {papers}
              WHERE primary_category IS NOT NULL GROUP BY ALL)
        LEFT JOIN taxonomy ON code = primary_category"""


def _category_balance_sql(stage: str, papers: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, count(*) AS categories, min(papers) AS min_papers,
               max(papers) AS max_papers, avg(papers) AS mean_papers,
               stddev_samp(papers) AS std_papers
        FROM ({_category_distribution_sql(papers)})"""


CLUSTER_SIZES_SQL = f"""
    SELECT cluster, cluster_name, count(*) AS size,
           100 * count(*) / sum(count(*)) OVER () AS percentage
    FROM {NAMED_ARCHIVE} GROUP BY cluster, cluster_name"""

CLUSTER_BALANCE_SQL = f"""
    SELECT coalesce(list(size ORDER BY cluster), []) AS sizes, max(size) AS max_size,
           min(size) AS min_size, avg(size) AS mean_size,
           stddev_pop(size) / mean_size AS coefficient_variation,
           min_size / max_size AS balance_score,
           coefficient_variation < 0.5 AND balance_score > 0.3 AS is_balanced
    FROM ({CLUSTER_SIZES_SQL})"""

CUMULATIVE_CLUSTER_SHARE_SQL = f"""
    WITH shares AS (
        SELECT cluster, row_number() OVER (ORDER BY size DESC, cluster)::INT AS rank, size,
               round(1000 * size / sum(size) OVER ()) AS tenths
        FROM ({CLUSTER_SIZES_SQL}))
    SELECT cluster, rank, size, tenths / 10 AS share,
           (sum(tenths) OVER (ORDER BY rank) - tenths) / 10 AS share_start,
           sum(tenths) OVER (ORDER BY rank) / 10 AS share_end
    FROM shares"""

CLUSTER_CONCENTRATION_SQL = f"""
    SELECT max(cluster) FILTER (rank = 1) AS largest_cluster,
           max(size) FILTER (rank = 1) AS largest_size,
           max(share) FILTER (rank = 1) AS largest_share,
           max(cluster) FILTER (rank = 2) AS second_cluster,
           max(size) FILTER (rank = 2) AS second_size,
           max(share) FILTER (rank = 2) AS second_share,
           CASE WHEN largest_share > 60 THEN 'dominated' WHEN largest_share > 40 THEN 'balanced'
                ELSE 'very balanced' END AS verdict
    FROM ({CUMULATIVE_CLUSTER_SHARE_SQL})"""

LABEL_CATEGORIES_SQL = """
    SELECT seq, primary_category, coalesce(label, primary_category) AS category_label
    FROM papers LEFT JOIN taxonomy ON code = primary_category"""

CATEGORY_DISTRIBUTION_SQL = _category_distribution_sql("papers")

CATEGORY_BALANCE_SQL = f"""
    {_category_balance_sql("raw", "papers")}
    UNION ALL
    {_category_balance_sql("clean", f"({CLEAN_CORPUS_SQL})")}"""

CORPUS_STATS_SQL = f"""
    WITH stages AS (
        SELECT 'completed' AS processing_status, count(*) AS total_papers,
               count(DISTINCT cluster) AS total_clusters,
               count(DISTINCT primary_category) AS categories_count,
               (SELECT coalesce(list(struct_pack(cluster, size) ORDER BY cluster), [])
                FROM ({CLUSTER_SIZES_SQL})) AS cluster_sizes
        FROM archive_papers
        UNION ALL
        SELECT 'data_collected', count(*), 0, count(DISTINCT primary_category), [] FROM papers
        UNION ALL
        SELECT 'not_started', 0, 0, 0, [])
    SELECT *, CASE WHEN categories_count > 20 THEN 'broad'
                   WHEN categories_count > 10 THEN 'several fields' ELSE 'focused' END AS breadth
    FROM stages"""

CLUSTER_CATEGORY_CROSSTAB_SQL = f"""
    WITH frequent AS (SELECT * FROM ({_category_distribution_sql("archive_papers")}) WHERE rank <= 15),
    grid AS (
        SELECT cluster_name, unnest((SELECT list(primary_category) FROM frequent))
                   AS primary_category
        FROM (SELECT DISTINCT cluster_name FROM {NAMED_ARCHIVE}))
    SELECT cluster_name, primary_category, rank AS category_rank, label AS category_label,
           count(seq) AS papers
    FROM grid JOIN frequent USING (primary_category)
    LEFT JOIN {NAMED_ARCHIVE} USING (cluster_name, primary_category) GROUP BY ALL"""

SPECIALIZED_CLUSTERS_SQL = f"""
    SELECT cluster_name, primary_category, papers, total, 100 * papers / total AS percentage,
           row_number() OVER (ORDER BY cluster_name) <= 3 AS is_shown
    FROM (SELECT *, sum(papers) OVER (PARTITION BY cluster_name)::BIGINT AS total
          FROM ({CLUSTER_CATEGORY_CROSSTAB_SQL}))
    WHERE 2 * papers > total"""

CHART_TABLES_SQL = f"""
    SELECT 'pie' AS chart, '' AS series, cluster::VARCHAR AS item, cluster_name AS label, size AS n
    FROM ({CLUSTER_SIZES_SQL})
    UNION ALL
    SELECT 'bar', '', primary_category, label, papers
    FROM ({_category_distribution_sql("archive_papers")}) WHERE rank <= 25
    UNION ALL
    SELECT 'heatmap', cluster_name, primary_category, category_label, papers
    FROM ({CLUSTER_CATEGORY_CROSSTAB_SQL})
    UNION ALL
    SELECT 'cloud', cluster::VARCHAR, word, word, occurrences FROM ({TOP_WORDS_PER_CLUSTER_SQL})"""
