"""Assign new papers to the clusters of an existing archive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, desc, lit, when

from topicshelf.functions import geometry, vectors
from topicshelf.functions.geometry import Centres
from topicshelf.operators import means, profiles


def largest_cluster(clustered: DataFrame) -> int | None:
    """Return the id of the largest cluster (lowest id on a tie), or None if there are no papers."""
    largest = profiles.cluster_sizes(clustered).orderBy(desc("size"), "cluster").first()
    return largest["cluster"] if largest else None


def predict_clusters(
    clustered: DataFrame, new_papers: DataFrame, dimension: int
) -> DataFrame:
    """Add ``predicted_cluster`` to ``new_papers`` using the nearest centroid by cosine distance.

    This is the Rocchio classifier. Unlike naive Bayes, it needs no smoothing and is not biased
    towards a dominant cluster when there are few examples. Papers with no positive feature weight
    fall back to the largest cluster.
    """
    with_nearest = means.min_over_blocks(
        new_papers,
        _normalized_means(clustered, dimension),
        {"_nearest": means.NEAREST_TYPE},
        lambda centroids: {"_nearest": geometry.nearest_centre("features", centroids)},
    )
    nearest_cluster = when(
        array_max(vectors.weights("features")) > 0, col("_nearest.cluster")
    )
    predicted = coalesce(nearest_cluster, lit(largest_cluster(clustered)))
    return with_nearest.withColumn("predicted_cluster", predicted).drop("_nearest")


def _normalized_means(clustered: DataFrame, dimension: int) -> Iterator[Centres]:
    """Yield non-zero centroids, L2-normalized so Euclidean and cosine distance rank them alike."""
    for block in means.iter_mean_blocks(clustered, dimension):
        norms = np.linalg.norm(block.weights, axis=1)
        nonzero = norms > 0
        if nonzero.any():
            yield Centres(
                block.clusters[nonzero], block.weights[nonzero] / norms[nonzero, None]
            )
