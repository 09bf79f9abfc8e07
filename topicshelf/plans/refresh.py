"""Refit a published clustering on its updated corpus, keeping cluster ids stable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from topicshelf.errors import InvalidRequestError
from topicshelf.functions.geometry import Centres, make_centres
from topicshelf.operators import kmeans, means
from topicshelf.operators.naming import attach_cluster_names
from topicshelf.operators.ranking import first_per_group
from topicshelf.plans.cluster import ClusterSettings, load_vectors, store_results
from topicshelf.plans.project import Project, Results
from topicshelf.scratch import materialize
from topicshelf.sources.corpus import publish, write_table
from topicshelf.sources.models import load_topic_model
from topicshelf.sources.runs import recorded_run


def refresh_clusters(
    spark: SparkSession,
    project: Project,
    join_keys: Sequence[str] = ("id",),
    settings: ClusterSettings = ClusterSettings(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Recluster the corpus, warm-starting from the latest results, and report assignment changes.

    ``join_keys`` are the columns that identify a paper in both corpora. The feature settings and
    ``k`` come from the saved model. Refitting the feature weights changes every vector, so each
    centroid starts at the new mean of its previous members, or at its old position if none remain.

    Returns the stored ``changes`` table: each paper with its previous and new cluster and name, and
    a ``change`` of ``new``, ``moved`` or ``stayed``. The ``moves`` table counts papers per pair of
    clusters. The previous results remain current until all new results are written.
    """
    with recorded_run(spark, project.runs, "refresh"), project.publishing(
        spark
    ) as results:
        previous_results = project.results(spark)
        model = load_topic_model(spark, previous_results.model)
        settings = replace(settings, features=model.features.settings)
        vectors, feature_model = load_vectors(spark, project.corpus, settings.features)
        previous_assignments = _read_previous_assignments(
            spark, previous_results, join_keys, vectors.columns
        )

        members = vectors.join(previous_assignments, list(join_keys))
        initial_centroids = _recompute_centroids(model.centres, members)
        fit = kmeans.run_to_convergence(vectors, initial_centroids, settings.kmeans)
        k = model.outlier_cluster
        store_results(vectors, feature_model, fit, k, results, settings, taxonomy)

        previous_cluster = col("previous_cluster")
        change = when(previous_cluster.isNull(), "new").when(
            previous_cluster != col("cluster"), "moved"
        )
        joined = _read_named_assignments(spark, results).join(
            previous_assignments.drop("previous_centre"), list(join_keys), "left"
        )
        with_change = joined.withColumn("change", change.otherwise("stayed"))
        changes = publish(with_change, results.changes)
        moves = changes.groupBy("previous_cluster", "cluster").agg(
            count("*").alias("papers")
        )
        write_table(moves, results.moves)
    return changes


def _read_named_assignments(spark: SparkSession, results: Results) -> DataFrame:
    assignments = spark.read.parquet(results.assignments)
    with_names = attach_cluster_names(assignments, spark.read.parquet(results.profiles))
    return with_names.select(*assignments.columns, "cluster_name")


def _read_previous_assignments(
    spark: SparkSession,
    previous_results: Results,
    join_keys: Sequence[str],
    corpus_columns: Sequence[str],
) -> DataFrame:
    """Return the previous assignments deduplicated by ``join_keys``, keeping the lowest ``seq``."""
    assignments = _read_named_assignments(spark, previous_results)
    common_columns = [name for name in assignments.columns if name in corpus_columns]
    if not join_keys or not set(join_keys) <= set(common_columns):
        raise InvalidRequestError(f"the key must be among: {', '.join(common_columns)}")
    return materialize(
        first_per_group(assignments, join_keys, ["seq"]).selectExpr(
            *join_keys,
            "original_cluster AS previous_centre",
            "cluster AS previous_cluster",
            "cluster_name AS previous_name",
        )
    )


def _recompute_centroids(centroids: Centres, members: DataFrame) -> Centres:
    centroid_by_cluster = dict(zip(centroids.clusters.tolist(), centroids.weights))
    member_vectors = members.select(col("previous_centre").alias("cluster"), "features")
    for block in means.iter_mean_blocks(member_vectors, centroids.dimension):
        centroid_by_cluster.update(zip(block.clusters.tolist(), block.weights))
    return make_centres(centroid_by_cluster.items(), centroids.dimension)
