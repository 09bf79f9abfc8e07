"""Cluster means and distances to them, for papers already assigned to a ``cluster``.

The means are sent to every task, so large clusters cause no skew. If the means exceed the per-task
size limit, they are processed in blocks with a running minimum for each paper.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    least,
    lit,
    struct,
    when,
)

from topicshelf.functions import geometry
from topicshelf.functions.geometry import Centres, ClusterMeans
from topicshelf.operators.features import explode_entries
from topicshelf.operators.kmeans import NEGLIGIBLE_DISTANCE
from topicshelf.operators.ranking import number_rows
from topicshelf.scratch import materialize

NEAREST_TYPE = "struct<distance:double,cluster:long>"
# A variance below this fraction of the mean squared norm is rounding error from summation.
_VARIANCE_EPSILON = 1e-10


def means_from_sums(
    clusters: np.ndarray,
    sizes: np.ndarray,
    vector_sums: np.ndarray,
    squared_norms: np.ndarray,
) -> ClusterMeans:
    """Compute the mean and variance of each non-empty cluster from its sums."""
    non_empty = sizes > 0
    means = vector_sums[non_empty] / sizes[non_empty, None]
    mean_squared_norms = squared_norms[non_empty] / sizes[non_empty]
    variances = mean_squared_norms - np.square(means).sum(axis=1)
    variances[variances < _VARIANCE_EPSILON * mean_squared_norms] = 0.0
    return ClusterMeans(clusters[non_empty], means, sizes[non_empty], variances)


def iter_mean_blocks(clustered_df: DataFrame, dimension: int) -> Iterator[ClusterMeans]:
    """Yield the cluster means in blocks small enough to send to every task."""
    block_size = max(1, geometry.MAX_CENTRE_WEIGHTS // dimension)
    num_clusters = clustered_df.select("cluster").distinct().count()
    sums_df = _cluster_sums(clustered_df)
    if num_clusters > block_size:
        numbered_df = materialize(number_rows(materialize(sums_df), [], ["cluster"]))
        for start in range(1, num_clusters + 1, block_size):
            in_block = col("position").between(start, start + block_size - 1)
            yield _collect_means(numbered_df.filter(in_block), dimension)
    elif num_clusters:
        yield _collect_means(sums_df, dimension)


def min_over_blocks(
    df: DataFrame,
    blocks: Iterable[Centres],
    dtypes: Mapping[str, str],
    build_metrics: Callable[[Centres], Mapping[str, Column]],
) -> DataFrame:
    """Add each column in ``dtypes`` as the minimum non-null value of that metric over blocks."""
    result_df = df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )
    for index, block in enumerate(blocks):
        metrics = build_metrics(block)
        if index:
            result_df = materialize(result_df)
            metrics = {name: least(col(name), value) for name, value in metrics.items()}
        result_df = result_df.withColumns(metrics)
    return result_df


def distance_to_mean(clustered_df: DataFrame, dimension: int) -> DataFrame:
    """Add ``distance_to_center``, the distance from each vector to its assigned cluster's mean."""
    return min_over_blocks(
        clustered_df,
        iter_mean_blocks(clustered_df, dimension),
        {"distance_to_center": "double"},
        lambda means: {"distance_to_center": _distance_to_own_mean(means)},
    )


def find_misassigned_papers(clustered_df: DataFrame, dimension: int) -> DataFrame:
    """Return the papers that are strictly closer to another cluster's mean than to their own."""
    distances_df = min_over_blocks(
        clustered_df,
        iter_mean_blocks(clustered_df, dimension),
        {"distance_to_center": "double", "_nearest": NEAREST_TYPE},
        lambda means: {
            "distance_to_center": _distance_to_own_mean(means),
            "_nearest": geometry.nearest_centre("features", means, NEGLIGIBLE_DISTANCE),
        },
    )
    nearest = {
        "nearest_cluster": col("_nearest.cluster"),
        "nearest_distance": col("_nearest.distance"),
    }
    is_closer = col("nearest_distance") < col("distance_to_center")
    is_other_cluster = col("nearest_cluster") != col("cluster")
    return (
        distances_df.withColumns(nearest)
        .drop("_nearest")
        .filter(is_closer & is_other_cluster)
    )


def _distance_to_own_mean(means: ClusterMeans) -> Column:
    distance = geometry.distance_to_own_centre("features", "cluster", means)
    return when(distance < NEGLIGIBLE_DISTANCE, 0.0).otherwise(distance)


def _cluster_sums(clustered_df: DataFrame) -> DataFrame:
    """Aggregate each cluster's size, sum of squared norms and sparse per-bucket totals."""
    entries_df = explode_entries(clustered_df, ["cluster"])
    weight = col("weight")
    # Every paper has exactly one first entry, so the same scan also counts the papers.
    bucket_sums_df = entries_df.groupBy("cluster", "bucket").agg(
        count_if(coalesce("index", lit(0)) == 0).alias("first_entries"),
        F.sum(weight).alias("total"),
        F.sum(weight * weight).alias("squares"),
    )
    bucket_total = when(col("bucket").isNotNull(), struct("bucket", "total"))
    return bucket_sums_df.groupBy("cluster").agg(
        F.sum("first_entries").alias("size"),
        coalesce(F.sum("squares"), lit(0.0)).alias("squared_norms"),
        collect_list(bucket_total).alias("totals"),
    )


def _collect_means(sums_df: DataFrame, dimension: int) -> ClusterMeans:
    table = sums_df.toArrow().sort_by("cluster")
    totals = table["totals"].combine_chunks()
    bucket, total = (field.to_numpy() for field in totals.flatten().flatten())
    vector_sums = np.zeros((len(table), dimension))
    vector_sums[totals.value_parent_indices().to_numpy(), bucket] = total
    clusters = table["cluster"].to_numpy().astype(np.int64)
    sizes = table["size"].to_numpy()
    return means_from_sums(
        clusters, sizes, vector_sums, table["squared_norms"].to_numpy()
    )
