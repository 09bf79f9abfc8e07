"""DuckDB reference SQL for the scoring queries. Seeded model fits cannot be reproduced in SQL."""

from topicshelf.queries.features_sql import tfidf_ctes


def squared_distances(papers: str, vectors: str, centroids: str) -> str:
    """Build SQL for the squared distance from each paper to each centroid.

    Centroids are ``(k, cluster, bucket, weight)`` rows; the output is ``(seq, k, cluster, squared)``.
    """
    return f"""
        WITH lengths AS (
            SELECT k, cluster, sum(weight * weight) AS from_zero FROM {centroids} GROUP BY ALL),
        changes AS (
            SELECT seq, k, cluster,
                   sum(v.weight * (v.weight - 2 * c.weight) ORDER BY bucket) AS change
            FROM {vectors} v JOIN {centroids} c USING (bucket) GROUP BY ALL)
        SELECT seq, k, cluster, greatest(0, from_zero + coalesce(change, 0)) AS squared
        FROM (SELECT seq, unnest((SELECT list(lengths) FROM lengths), recursive := true)
              FROM {papers})
        LEFT JOIN changes USING (seq, k, cluster)"""


def nearest_initial_centroid_sql(
    papers: str, vectors: str, condition: str = "k = 5"
) -> str:
    """Build SQL for each paper's nearest initial centroid in every set matching ``condition``.

    The output is ``(seq, k, cluster, distance)``.
    """
    centroids = f"""(
        SELECT k, cluster, generate_subscripts(centre, 1) - 1 AS bucket, unnest(centre) AS weight
        FROM start_centres WHERE {condition})"""
    return f"""
        SELECT seq, k, cluster, sqrt(squared) AS distance
        FROM ({squared_distances(papers, vectors, centroids)})
        QUALIFY row_number() OVER (PARTITION BY seq, k ORDER BY round(squared, 9), cluster) = 1"""


def cluster_mean_ctes(papers: str) -> str:
    """Build CTEs for cluster ``sizes``, ``means`` and paper-to-mean distances (``to_means``).

    Requires a ``members(seq, k, cluster)`` CTE.
    """
    return f"""
        sizes AS (SELECT k, cluster, count(*) AS size FROM members GROUP BY ALL),
        sums AS (
            SELECT k, cluster, bucket, sum(weight) AS total
            FROM members JOIN vectors USING (seq) GROUP BY ALL),
        means AS (
            SELECT k, cluster, bucket, coalesce(total, 0) / size AS weight
            FROM (SELECT *, unnest(range(3000)) AS bucket FROM sizes)
            LEFT JOIN sums USING (k, cluster, bucket)),
        to_means AS (
            SELECT d.*, d.cluster = members.cluster AS is_own,
                   if(sqrt(squared) < 0.0001, 0, sqrt(squared)) AS distance
            FROM ({squared_distances(papers, "vectors", "means")}) d JOIN members USING (seq, k))"""


# Per-paper silhouette scores in ``scores(seq, k, cluster, score)``. Requires ``cluster_mean_ctes``.
SILHOUETTE_CTES = """
    spreads AS (
        SELECT k, cluster, count(*) AS size, avg(squared) AS spread
        FROM to_means WHERE is_own GROUP BY ALL),
    terms AS (
        SELECT seq, k, max(cluster) FILTER (is_own) AS cluster,
               max((squared + spread) * size / nullif(size - 1, 0)) FILTER (is_own) AS a,
               min(squared + spread) FILTER (NOT is_own) AS b
        FROM to_means JOIN spreads USING (k, cluster) GROUP BY seq, k),
    scores AS (
        SELECT seq, k, cluster,
               CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END
                   AS score
        FROM terms)"""


def outlier_threshold_sql(distances: str) -> str:
    """Build SQL for one row of quantiles, threshold and outlier count over ``distance``."""
    return f"""
        WITH quantiles AS (
            SELECT count(*) AS papers, quantile_cont(distance, 0.25) AS p25,
                   quantile_cont(distance, 0.75) AS p75, quantile_cont(distance, 0.9) AS p90,
                   quantile_cont(distance, 0.95) AS p95,
                   least(p75 + 1.5 * (p75 - p25), p90) AS first_threshold
            FROM {distances}),
        decided AS (
            SELECT *, 100 * (SELECT count(*) FROM {distances} WHERE distance > first_threshold)
                      > 15 * papers AS used_p95
            FROM quantiles),
        settled AS (SELECT *, if(used_p95, p95, first_threshold) AS threshold FROM decided)
        SELECT *, (SELECT count(*) FROM {distances} WHERE distance > threshold) AS outliers
        FROM settled"""


ARCHIVE_MEAN_CTES = f"""
    {tfidf_ctes("archive_papers")},
    members AS (SELECT seq, 0 AS k, cluster FROM archive_papers),
    {cluster_mean_ctes("archive_papers")},
    own AS (SELECT seq, cluster, distance FROM to_means WHERE is_own)"""

DISTANCE_TO_CENTER_SQL = f"""
    WITH {ARCHIVE_MEAN_CTES} SELECT seq, cluster, distance AS distance_to_center FROM own"""

MISFILED_PAPERS_SQL = f"""
    WITH {ARCHIVE_MEAN_CTES}
    SELECT seq, own.cluster, own.distance AS distance_to_center,
           other.cluster AS nearest_cluster, other.distance AS nearest_distance
    FROM own JOIN to_means other USING (seq) WHERE other.distance < own.distance
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY other.distance, other.cluster) = 1"""

OUTLIER_THRESHOLD_SQL = (
    f"WITH {ARCHIVE_MEAN_CTES} SELECT * FROM ({outlier_threshold_sql('own')})"
)

CLUSTERING_COST_SQL = f"""
    WITH {ARCHIVE_MEAN_CTES}
    SELECT cluster, count(*) AS size, sum(distance * distance) AS cost,
           sum(sum(distance * distance)) OVER () AS total_cost
    FROM own GROUP BY cluster"""

SILHOUETTE_SCORE_SQL = f"""
    WITH {ARCHIVE_MEAN_CTES}, {SILHOUETTE_CTES}
    SELECT cluster, count(*) AS size, avg(score) AS cluster_silhouette,
           (SELECT avg(score) FROM scores) AS silhouette
    FROM scores GROUP BY cluster"""

SELECT_BEST_K_SQL = f"""
    WITH {tfidf_ctes("papers")},
    members AS ({nearest_initial_centroid_sql("papers", "vectors", "true")}),
    {cluster_mean_ctes("papers")}, {SILHOUETTE_CTES},
    rated AS (
        SELECT k, clusters, cost, silhouette, balance,
               0.7 * (silhouette + 1) / 2 + 0.3 * balance AS composite
        FROM (SELECT k, count(*)::INT AS clusters, min(size) / max(size) AS balance
              FROM sizes GROUP BY k)
        JOIN (SELECT k, sum(distance * distance) AS cost FROM members GROUP BY k) USING (k)
        JOIN (SELECT k, avg(score) AS silhouette FROM scores GROUP BY k) USING (k))
    SELECT *, composite IS NOT NULL
              AND row_number() OVER (ORDER BY composite DESC NULLS LAST, k) = 1 AS is_best
    FROM rated"""
