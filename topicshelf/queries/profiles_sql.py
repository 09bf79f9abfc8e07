"""DuckDB reference SQL for the profile queries."""

from topicshelf.queries.clustering_sql import ASSIGNMENT_CTES
from topicshelf.queries.features_sql import LOWER_TEXT, tfidf_ctes, tokens_sql
from topicshelf.queries.scoring_sql import (
    ARCHIVE_MEAN_CTES,
    SILHOUETTE_CTES,
    cluster_mean_ctes,
)


def _top_words_sql(papers: str, tokens_query: str) -> str:
    return f"""
        SELECT cluster,
               row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, word)::INT AS rank,
               word, count(*) AS occurrences
        FROM {papers} JOIN ({tokens_query}) USING (seq) GROUP BY cluster, word QUALIFY rank <= 10"""


def _top_categories_sql(papers: str) -> str:
    return f"""
        SELECT cluster, row_number() OVER (
                   PARTITION BY cluster ORDER BY count(*) DESC, primary_category)::INT AS rank,
               primary_category, count(*) AS papers
        FROM {papers} WHERE primary_category IS NOT NULL
        GROUP BY cluster, primary_category QUALIFY rank <= 5"""


def _homogeneity_sql(papers: str) -> str:
    return f"""
        SELECT cluster, size, coalesce(primary_category, 'Unknown') AS dominant_category,
               100 * coalesce(papers, 0) / size AS homogeneity, category_diversity
        FROM (SELECT cluster, count(*) AS size,
                     count(DISTINCT primary_category) AS category_diversity
              FROM {papers} GROUP BY cluster)
        LEFT JOIN (SELECT * FROM ({_top_categories_sql(papers)}) WHERE rank = 1) USING (cluster)"""


TOP_WORDS_PER_CLUSTER_SQL = _top_words_sql(
    "archive_papers", tokens_sql("archive_papers")
)

TOP_WORDS_PLAIN_TEXT_SQL = _top_words_sql(
    "archive_papers",
    rf"""SELECT * FROM (
             SELECT seq, unnest(regexp_split_to_array({LOWER_TEXT},
                                                      '[\t-\r\x1c-\x1f\x85\p{{Z}}]')) AS word
             FROM archive_papers)
         WHERE regexp_full_match(word, '\p{{L}}{{4,}}')""",
)

TOP_CATEGORIES_PER_CLUSTER_SQL = _top_categories_sql("archive_papers")

CLUSTER_HOMOGENEITY_SQL = _homogeneity_sql("archive_papers")

SAMPLE_TITLES_PER_CLUSTER_SQL = f"""
    WITH {ARCHIVE_MEAN_CTES}
    SELECT cluster, 'first' AS pick,
           row_number() OVER (PARTITION BY cluster ORDER BY seq)::INT AS rank, seq, title
    FROM archive_papers QUALIFY rank <= 3
    UNION ALL
    SELECT cluster, 'nearest',
           row_number() OVER (PARTITION BY cluster ORDER BY round(distance, 6), seq)::INT AS rank,
           seq, title
    FROM own JOIN archive_papers USING (seq, cluster)
    WHERE seq IN (SELECT seq FROM uses) QUALIFY rank <= 3"""

CENTRE_TOP_TERMS_SQL = f"""
    WITH {tfidf_ctes("archive_papers")},
    words AS (
        SELECT cluster, bucket, word, count(*) AS n
        FROM uses JOIN archive_papers USING (seq) GROUP BY ALL),
    weighted AS (
        SELECT cluster, bucket, sum(n) * idf / size AS weight,
               first(word ORDER BY n DESC, word) AS word
        FROM words JOIN idfs USING (bucket)
        JOIN (SELECT cluster, count(*) AS size FROM archive_papers GROUP BY ALL) USING (cluster)
        GROUP BY cluster, bucket, idf, size)
    SELECT cluster,
           row_number() OVER (PARTITION BY cluster ORDER BY weight DESC, bucket)::INT AS rank,
           bucket, weight, word
    FROM weighted WHERE weight > 0 QUALIFY rank <= 10"""

_ARCHIVE_SUMMARY_SQL = f"""
    SELECT cluster, size, coalesce(words, []) AS words, coalesce(codes, []) AS codes
    FROM (SELECT cluster, count(*) AS size FROM archive_papers GROUP BY cluster)
    LEFT JOIN (SELECT cluster, list(word ORDER BY rank) AS words
               FROM ({TOP_WORDS_PER_CLUSTER_SQL}) GROUP BY cluster) USING (cluster)
    LEFT JOIN (SELECT cluster, list(primary_category ORDER BY rank) AS codes
               FROM ({TOP_CATEGORIES_PER_CLUSTER_SQL}) GROUP BY cluster) USING (cluster)"""

CLUSTER_REPORT_SQL = f"""
    SELECT cluster, size, coalesce(array_to_string(words[:5], ', '), '') AS words,
           coalesce(array_to_string(codes[:3], ', '), '') AS categories,
           sum(size) OVER ()::BIGINT AS total_papers, count(*) OVER () AS total_clusters
    FROM ({_ARCHIVE_SUMMARY_SQL})"""

NAME_CLUSTERS_SQL = f"""
    WITH described AS (
        SELECT cluster, words[:3] AS w, codes[:2] AS c, coalesce(label, codes[1], 'General') AS t,
               coalesce(array_to_string(
                   list_transform(words[:2], lambda word: upper(word[1]) || word[2:]),
                   ', '), '') AS k,
               cluster = max(cluster) OVER () AND 100 * size < 15 * sum(size) OVER () AS is_mixed
        FROM ({_ARCHIVE_SUMMARY_SQL}) LEFT JOIN taxonomy ON code = codes[1])
    SELECT cluster,
           CASE WHEN is_mixed THEN 'Mixed/Other Fields'
                WHEN list_has_any(w, ['learning', 'model']) THEN t || ' and ' ||
                    CASE WHEN list_contains(c, 'cs.CV') THEN 'Vision Models'
                         WHEN list_has_any(c, ['cs.CL', 'cs.NLP']) THEN 'Language Models'
                         ELSE 'Learning' END
                WHEN list_has_any(w, ['data', 'analysis']) THEN 'Data Analysis (' || k || ')'
                WHEN list_has_any(w, ['neural', 'network']) THEN 'Neural Networks (' || t || ')'
                WHEN list_has_any(w, ['optimization', 'algorithm'])
                    THEN 'Algorithms and Optimization'
                WHEN list_has_any(w, ['statistical', 'probability']) THEN 'Statistical Methods'
                ELSE t || ' (' || k || ')' END AS name,
           if(is_mixed, 'Mixed', t) AS theme, if(is_mixed, 'Various Topics', k) AS keywords
    FROM described"""

EXPORT_CLUSTERED_PAPERS_SQL = f"""
    SELECT archive_papers.*,
           trim(regexp_replace({LOWER_TEXT}, '[^a-z]+', ' ', 'g')) AS combined_text,
           name AS cluster_name, theme AS cluster_theme, keywords AS cluster_keywords
    FROM archive_papers JOIN ({NAME_CLUSTERS_SQL}) USING (cluster)"""

ATTACH_CLUSTER_NAMES_SQL = f"""
    SELECT seq, id, cluster, cluster_name, cluster_theme, cluster_keywords
    FROM ({EXPORT_CLUSTERED_PAPERS_SQL})"""

_DETAIL_CTES = f"""
    {ASSIGNMENT_CTES},
    clustered AS (SELECT * FROM papers JOIN reassigned USING (seq)),
    details AS (
        SELECT * FROM ({_homogeneity_sql("clustered")})
        JOIN (SELECT cluster, list(title ORDER BY seq)[:3] AS sample_titles,
                     avg(distance_to_center) AS avg_distance,
                     count(*) FILTER (is_outlier) AS outlier_count
              FROM clustered GROUP BY cluster) USING (cluster))"""

CLUSTER_PROFILE_SQL = f"""
    WITH {_DETAIL_CTES}
    SELECT cluster, size, 100 * size / sum(size) OVER () AS percentage,
           coalesce(words, []) AS top_words, coalesce(codes, []) AS top_categories, sample_titles,
           dominant_category, homogeneity, category_diversity, avg_distance, outlier_count
    FROM details
    LEFT JOIN (SELECT cluster, list(struct_pack(word, n := occurrences) ORDER BY rank) AS words
               FROM ({_top_words_sql("clustered", "FROM uses")}) GROUP BY cluster) USING (cluster)
    LEFT JOIN (SELECT cluster, list(struct_pack(category := primary_category, n := papers)
                                    ORDER BY rank) AS codes
               FROM ({_top_categories_sql("clustered")}) GROUP BY cluster) USING (cluster)"""

RUN_SUMMARY_SQL = f"""
    WITH {_DETAIL_CTES},
    members AS (SELECT seq, 5 AS k, cluster FROM reassigned),
    {cluster_mean_ctes("papers")}, {SILHOUETTE_CTES}
    SELECT cluster, size, homogeneity, dominant_category, category_diversity, outlier_count,
           5 AS k, sum(size) OVER ()::BIGINT AS total_papers,
           (SELECT avg(score) FROM scores) AS silhouette,
           max(size) OVER () AS max_size, min(size) OVER () AS min_size,
           avg(size) OVER () AS mean_size,
           stddev_pop(size) OVER () / mean_size AS coefficient_variation,
           min_size / max_size AS balance_score,
           coefficient_variation < 0.5 AND balance_score > 0.3 AS is_balanced
    FROM details"""
