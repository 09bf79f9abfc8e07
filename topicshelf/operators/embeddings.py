"""K-means clustering of precomputed dense document embeddings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from topicshelf.functions.vectors import is_finite_array
from topicshelf.operators.kmeans import KMeansSettings, fit_kmeans
from topicshelf.operators.topics import cluster_with_outliers


def cluster_embeddings(
    df: DataFrame, dimension: int, settings: KMeansSettings, key: str = "vec_id"
) -> DataFrame:
    """Replace ``embedding`` with ``is_usable`` and the row's cluster assignment.

    An embedding without exactly ``dimension`` finite values is excluded from the fit. It is marked
    as an outlier with infinite distance and no original cluster.
    """
    is_usable = col("is_usable")
    vectors = (
        df.withColumn("is_usable", is_finite_array(col("embedding"), dimension))
        .withColumn("features", when(is_usable, array_to_vector(col("embedding"))))
        .drop("embedding")
    )
    model = fit_kmeans(vectors.filter(is_usable), dimension, settings, key)
    clustered, _ = cluster_with_outliers(
        vectors, model.centres, outlier_cluster=settings.k
    )
    return clustered
