"""Queries that fit clusters, assign papers to them and reassign outliers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from topicshelf.execution import broadcast_if_small
from topicshelf.functions.display import join_with_commas
from topicshelf.functions.geometry import nearest_centre
from topicshelf.operators import (
    embeddings,
    features,
    kmeans,
    profiles,
    routing,
    scoring,
)
from topicshelf.operators.features import NUM_FEATURES, FeatureSettings
from topicshelf.operators.kmeans import KMeansSettings
from topicshelf.operators.ranking import list_in_order
from topicshelf.operators.topics import ASSIGNMENT_COLUMNS, TopicModel
from topicshelf.plans.refine import refine_with_checkpoints
from topicshelf.queries import inputs
from topicshelf.queries.inputs import DEFAULT_K
from topicshelf.queries.selection import CORPUS_SIZE, sample_by_category
from topicshelf.scratch import materialize, new_scratch_path
from topicshelf.sources import models
from topicshelf.sources.tables import TableReader

EMBEDDING_LENGTH = 64
TRAINING_END = datetime(2024, 1, 1, tzinfo=timezone.utc)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit and save k-means on all papers; return the saved centroids with cluster sizes and costs."""
    vectors, feature_model = inputs.vectorize_table(
        TableReader(spark, data_dir), "papers"
    )
    fit = kmeans.fit_kmeans(vectors, NUM_FEATURES, KMeansSettings(k))
    path = new_scratch_path(spark, "topic-model")
    models.save_topic_model(
        spark, TopicModel(feature_model, fit.centres, outlier_cluster=k), path
    )
    centroid_stats = kmeans.describe_centres(
        vectors, models.load_topic_model(spark, path).centres
    )
    return centroid_stats.withColumn("rounds", lit(fit.iterations))


def kmeans_fit_normalized(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit k-means on L2-normalised vectors and return each paper's cluster."""
    vectors, _ = inputs.vectorize_table(
        TableReader(spark, data_dir), "papers", unit_length=True
    )
    fit = kmeans.fit_kmeans(
        vectors, NUM_FEATURES, KMeansSettings(k, seeding=kmeans.SEED_AT_RANDOM)
    )
    return kmeans.assign_clusters(vectors, fit.centres).drop("features")


def kmeans_from_start_centres(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Run k-means deterministically from the initial centroids and return each paper's cluster."""
    tables = TableReader(spark, data_dir)
    initial_centroids = inputs.start_centres(tables, k)
    vectors, _ = inputs.vectorize_table(tables, "papers")
    fit = refine_with_checkpoints(
        vectors, initial_centroids, new_scratch_path(spark, "centres")
    )
    assigned = kmeans.assign_clusters(
        vectors, fit.centres, zero_below=kmeans.NEGLIGIBLE_DISTANCE
    )
    return assigned.drop("features").withColumn("rounds", lit(fit.iterations))


def assign_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return each paper's nearest initial centroid and the distance to it."""
    tables = TableReader(spark, data_dir)
    centroids = inputs.start_centres(tables, k)
    vectors, _ = inputs.vectorize_table(tables, "papers")
    return kmeans.assign_clusters(vectors, centroids).drop("features")


def reassign_outliers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Assign papers as in ``assign_clusters``, then move outliers to the extra cluster ``k``."""
    clustered, _ = inputs.assign_to_initial_centroids(TableReader(spark, data_dir), k=k)
    return clustered.select("seq", *ASSIGNMENT_COLUMNS)


def cluster_from_balanced_sample(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit feature weights and centroids on a category-balanced sample, then assign every paper."""
    tables = TableReader(spark, data_dir)
    sample_keys = (
        sample_by_category(spark, data_dir, CORPUS_SIZE).select("seq").distinct()
    )
    sample_flags = broadcast_if_small(
        materialize(sample_keys.withColumn("in_sample", lit(True)))
    )
    # Rebalance the sample into a few partitions to avoid running one task per input split.
    sample = (
        tables.read("papers").join(sample_flags, "seq", "left_semi").hint("rebalance")
    )
    vectors, feature_model = features.vectorize(
        sample, FeatureSettings(tables.stop_words())
    )
    fit = kmeans.fit_kmeans(vectors, NUM_FEATURES, KMeansSettings(k))
    papers = (
        tables.read_spread("papers")
        .join(sample_flags, "seq", "left")
        .fillna({"in_sample": False})
    )
    assigned = kmeans.assign_clusters(feature_model.transform(papers), fit.centres)
    return assigned.select("seq", "in_sample", "cluster", "distance_to_center")


def split_largest_cluster(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Split the papers of the archive's largest cluster into subclusters labelled by their top words."""
    tables = TableReader(spark, data_dir)
    parent_cluster = routing.largest_cluster(tables.read("archive_papers"))
    members = tables.read_spread("archive_papers").filter(
        col("cluster") == lit(parent_cluster)
    )
    settings = FeatureSettings(tables.stop_words())
    vectors, _ = features.vectorize(members, settings, ("seq", *features.TEXT_COLUMNS))
    fit = kmeans.fit_kmeans(vectors, NUM_FEATURES, KMeansSettings(k))
    assigned = kmeans.assign_clusters(vectors, fit.centres)
    top_words = profiles.top_words(
        assigned, features.tokens(settings.stop_words), limit=3
    )
    labels = top_words.groupBy("cluster").agg(
        join_with_commas(list_in_order("word")).alias("top_words")
    )
    return assigned.join(
        broadcast_if_small(materialize(labels)), "cluster", "left"
    ).select(
        "seq",
        lit(parent_cluster).cast("long").alias("parent_cluster"),
        col("cluster").alias("sub_cluster"),
        "distance_to_center",
        coalesce("top_words", lit("")).alias("top_words"),
    )


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    seeds: tuple[int, int] = (42, 123),
) -> DataFrame:
    """Return each paper's cluster in two fits with different seeds, and their adjusted Rand index."""
    vectors, _ = inputs.vectorize_table(TableReader(spark, data_dir), "papers")
    fits = kmeans.fit_kmeans_models(
        vectors, NUM_FEATURES, [KMeansSettings(k, seed) for seed in seeds]
    )
    labels = {
        name: nearest_centre("features", fit.centres)["cluster"].cast("int")
        for name, fit in zip(("cluster_a", "cluster_b"), fits)
    }
    assigned = materialize(vectors.withColumns(labels).drop("features"))
    return assigned.withColumn(
        "adjusted_rand", lit(scoring.adjusted_rand_index(assigned, *labels))
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster the dense vectors in ``embeddings``, separating out outliers and invalid vectors."""
    vectors = (
        TableReader(spark, data_dir).read("embeddings").select("vec_id", "embedding")
    )
    clustered = embeddings.cluster_embeddings(
        vectors, EMBEDDING_LENGTH, KMeansSettings(k)
    )
    return clustered.select("vec_id", "is_usable", *ASSIGNMENT_COLUMNS)


def route_new_papers(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on archived papers published before ``training_end`` and predict clusters for the rest."""
    tables = TableReader(spark, data_dir)
    is_training = coalesce(col("published") < lit(training_end), lit(False))
    papers = tables.read_spread("archive_papers").withColumn("is_old", is_training)
    settings = FeatureSettings(tables.stop_words(), unit_length=True)
    vectors, _ = features.vectorize(
        papers, settings, ("seq", "cluster", "is_old"), col("is_old")
    )
    train_df = vectors.filter("is_old")
    test_df = vectors.filter("NOT is_old")
    predictions = routing.predict_clusters(train_df, test_df, NUM_FEATURES)
    return predictions.select(
        "seq", col("cluster").alias("filed_cluster"), "predicted_cluster"
    )
