"""DuckDB reference SQL: batch equivalents of the streaming queries' final results."""

from topicshelf.queries.cleaning_sql import clean_corpus_sql
from topicshelf.queries.clustering_sql import ASSIGNMENT_CTES, reassign_outliers_sql
from topicshelf.queries.features_sql import FETCH_VECTORS, FETCHES
from topicshelf.queries.loading_sql import FLATTEN_PAPER_RECORDS_SQL
from topicshelf.queries.scoring_sql import nearest_initial_centroid_sql
from topicshelf.queries.selection_sql import LATEST_ENTRIES, quota_sample_sql


def _utc_month_sql(timestamp: str) -> str:
    return f"date_trunc('month', make_timestamp(epoch_us({timestamp})))::DATE"


STREAM_CLEAN_CORPUS_SQL = f"""
    SELECT fetch_seq, id, title, summary, authors, published, primary_category
    FROM ({clean_corpus_sql(f"({FLATTEN_PAPER_RECORDS_SQL})", "fetch_seq")})"""

STREAM_CATEGORY_COUNTS_SQL = f"""
    SELECT {_utc_month_sql("published")} AS month, primary_category,
           count(DISTINCT fetch_seq) AS fetches, count(DISTINCT entry_id) AS papers,
           max(fetched_at) AS last_fetched_at
    FROM feed_entries WHERE published IS NOT NULL AND primary_category IS NOT NULL GROUP BY ALL"""

STREAM_NEWEST_PER_CATEGORY_SQL = f"""
    SELECT requested_category, rank, id AS entry_id, title, published, primary_category
    FROM ({quota_sample_sql(LATEST_ENTRIES, 1000)})"""

_FETCH_ASSIGNMENT_CTES = f"""
    {ASSIGNMENT_CTES},
    fetch_vectors AS ({FETCH_VECTORS}),
    fetch_centres AS ({nearest_initial_centroid_sql(FETCHES, "fetch_vectors")}),
    routed AS (SELECT * FROM {FETCHES} JOIN ({reassign_outliers_sql("fetch_centres")}) USING (seq))"""

STREAM_ASSIGN_CLUSTERS_SQL = f"""
    WITH {_FETCH_ASSIGNMENT_CTES}
    SELECT seq AS fetch_seq, entry_id, original_cluster, distance_to_center, is_outlier, cluster
    FROM routed"""

STREAM_CLUSTER_DRIFT_SQL = f"""
    WITH {_FETCH_ASSIGNMENT_CTES}
    SELECT month, original_cluster, count(*) AS size,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS percentage,
           count(*) FILTER (is_outlier) AS outlier_count, avg(distance_to_center) AS avg_distance
    FROM (SELECT *, {_utc_month_sql("fetched_at")} AS month FROM routed)
    GROUP BY month, original_cluster"""
