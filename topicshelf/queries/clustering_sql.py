"""DuckDB reference SQL for the clustering queries that use fixed rather than fitted centroids."""

from topicshelf.queries.features_sql import tfidf_ctes
from topicshelf.queries.scoring_sql import (
    nearest_initial_centroid_sql,
    outlier_threshold_sql,
)


def reassign_outliers_sql(assignments_table: str) -> str:
    """Build SQL that reassigns a table's outliers using the threshold in ``ASSIGNMENT_CTES``."""
    return f"""
        SELECT *, if(is_outlier, 5, original_cluster) AS cluster
        FROM (SELECT seq, cluster AS original_cluster, distance AS distance_to_center,
                     distance > (SELECT threshold FROM limits) AS is_outlier
              FROM {assignments_table})"""


ASSIGNMENT_CTES = f"""
    {tfidf_ctes("papers")},
    assigned AS ({nearest_initial_centroid_sql("papers", "vectors")}),
    limits AS ({outlier_threshold_sql("assigned")}),
    reassigned AS ({reassign_outliers_sql("assigned")})"""

ASSIGN_CLUSTERS_SQL = f"""
    WITH {ASSIGNMENT_CTES} SELECT seq, cluster, distance AS distance_to_center FROM assigned"""

REASSIGN_OUTLIERS_SQL = f"WITH {ASSIGNMENT_CTES} SELECT * FROM reassigned"
