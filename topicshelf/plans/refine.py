"""Checkpointed k-means that starts from given centroids and can resume after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicshelf.execution import create_local_df
from topicshelf.functions.geometry import Centres, make_centres
from topicshelf.operators import kmeans
from topicshelf.operators.kmeans import KMeansFit, KMeansSettings
from topicshelf.sources.versioned import VersionedTable

CHECKPOINT_SCHEMA = """
    centres array<struct<cluster:int,centre:array<double>>>, iterations int, is_final boolean
"""


def refine_with_checkpoints(
    vectors: DataFrame,
    initial_centroids: Centres,
    checkpoint_path: str,
    settings: KMeansSettings = KMeansSettings(),
    save_every: int = 5,
) -> KMeansFit:
    """Run k-means to completion from ``initial_centroids``, or resume from an existing checkpoint.

    Centroids are checkpointed every ``save_every`` iterations and at the end. ``checkpoint_path`` is
    specific to one fit: use a new path to fit different vectors or to restart from scratch.
    """
    spark = vectors.sparkSession
    checkpoint_table = VersionedTable(spark, checkpoint_path, CHECKPOINT_SCHEMA)
    fit = KMeansFit(initial_centroids)
    if checkpoint := checkpoint_table.read().first():
        centroids = make_centres(checkpoint.centres, initial_centroids.dimension)
        fit = KMeansFit(centroids, checkpoint.iterations, checkpoint.is_final)
    for fit in kmeans.refine_centres(vectors, fit, settings):
        if fit.is_final or fit.iterations % save_every == 0:
            state = {**vars(fit), "centres": kmeans.centre_rows(fit.centres)}
            checkpoint_table.replace(
                create_local_df(spark, [state], CHECKPOINT_SCHEMA), fit.iterations
            )
    return fit
