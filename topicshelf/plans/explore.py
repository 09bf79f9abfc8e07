"""Jobs for exploring a clustered corpus: related papers and a 2D topic map."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, struct, when

from topicshelf import files
from topicshelf.errors import MissingDataError
from topicshelf.operators.features import l2_normalize
from topicshelf.operators.naming import attach_cluster_names
from topicshelf.operators.neighbours import (
    Neighbours,
    NeighbourSettings,
    nearest_neighbours,
)
from topicshelf.operators.projection import principal_axes
from topicshelf.operators.selection import union_batches
from topicshelf.plans.project import Project, Results
from topicshelf.scratch import materialize
from topicshelf.sources.corpus import publish, read_papers, write_table
from topicshelf.sources.models import load_feature_model
from topicshelf.sources.runs import recorded_run


@dataclass(frozen=True)
class TopicMap:
    """Coordinates of each paper, plus each cluster's name, ``size`` and mean coordinates."""

    papers: DataFrame
    markers: DataFrame


def publish_related_papers(
    papers: DataFrame,
    dimension: int,
    path: str,
    settings: NeighbourSettings = NeighbourSettings(),
) -> Neighbours:
    """Write the nearest neighbours of ``papers (seq, id, cluster, features)`` to ``path``.

    Papers are deduplicated by id, keeping the lowest ``seq``. Clusters are included in the output
    but do not affect the ranking. Existing output is replaced only once the new output is complete.
    """
    first_per_id = papers.groupBy("id").agg(
        F.min(struct("seq", "cluster")).alias("first")
    )
    clusters = materialize(first_per_id.select("first.*"))
    neighbours = nearest_neighbours(
        papers.join(clusters, "seq", "left_semi"), dimension, settings
    )
    related = (
        neighbours.picks.join(clusters, "seq")
        .join(clusters.toDF("related_seq", "related_cluster"), "related_seq")
        .select(
            "seq", "rank", "cluster", "related_seq", "related_cluster", "similarity"
        )
    )
    return replace(neighbours, picks=publish(related, path))


def publish_topic_map(
    papers: DataFrame, dimension: int, cluster_names: DataFrame, path: str
) -> TopicMap:
    """Project ``papers (seq, cluster, features)`` onto the first two principal axes and write the map.

    Vectors are L2-normalised so that the map reflects topics rather than text length. Both layers
    are partitions of one table, so they replace the previous map together.
    """
    unit_vectors = materialize(
        l2_normalize(papers.select("seq", "cluster", "features"))
    )
    axes = principal_axes(unit_vectors, dimension)
    x_share, y_share = axes.shares.tolist()
    projected = unit_vectors.select(
        "seq", "cluster", axes.position("features").alias("position")
    )
    positions = materialize(
        attach_cluster_names(projected, cluster_names).select(
            "seq",
            "cluster",
            "cluster_name",
            col("position")[0].alias("x"),
            col("position")[1].alias("y"),
            lit(x_share).alias("x_share"),
            lit(y_share).alias("y_share"),
        )
    )
    markers = positions.groupBy("cluster", "cluster_name").agg(
        count("*").alias("size"), avg("x").alias("x"), avg("y").alias("y")
    )
    layers = {"papers": positions, "markers": markers}
    layer_dfs = (df.withColumn("layer", lit(name)) for name, df in layers.items())
    write_table(union_batches(layer_dfs), path, partition_by="layer")
    return TopicMap(**layers)


def add_related_papers(
    spark: SparkSession,
    project: Project,
    settings: NeighbourSettings = NeighbourSettings(),
) -> Neighbours:
    """Publish related papers for the current clustering results, using their feature model."""
    with recorded_run(spark, project.runs, "relate"):
        results = project.results(spark)
        return publish_related_papers(
            *_vectorize_exported_papers(spark, results), results.related, settings
        )


def add_topic_map(spark: SparkSession, project: Project) -> TopicMap:
    """Publish a topic map for the current clustering results."""
    with recorded_run(spark, project.runs, "map"):
        results = project.results(spark)
        cluster_names = spark.read.parquet(results.profiles)
        return publish_topic_map(
            *_vectorize_exported_papers(spark, results),
            cluster_names,
            results.topic_map,
        )


def get_related_papers(
    spark: SparkSession, results: Results, paper_id: str
) -> DataFrame:
    """Return the stored related papers for ``paper_id``, with their ids, titles and cluster names."""
    if not files.exists(spark, results.related):
        raise MissingDataError(f"no related papers are stored at {results.related}")
    papers = read_papers(spark, results.export, ("seq", "id", "title", "cluster_name"))
    (seq,) = papers.filter(col("id") == paper_id).agg(F.min("seq")).first()
    if seq is None:
        raise MissingDataError(f"no clustered paper has the id {paper_id}")
    related = spark.read.parquet(results.related).filter(col("seq") == seq)
    related_lookup = broadcast(
        related.selectExpr("related_seq AS seq", "rank", "similarity")
    )
    return papers.join(related_lookup, "seq").select(
        "rank", "similarity", "id", "title", "cluster_name"
    )


def _vectorize_exported_papers(
    spark: SparkSession, results: Results
) -> tuple[DataFrame, int]:
    """Return the feature vectors of the exported papers and their dimension.

    Uses ``combined_text``, which holds the normalised text of whichever columns the model was fitted on.
    """
    model = replace(
        load_feature_model(spark, results.model), text_columns=("combined_text",)
    )
    papers = read_papers(
        spark, results.export, ("seq", "id", "cluster", "combined_text")
    )
    # Fall back to seq so that papers without an id are not treated as duplicates of each other.
    paper_id = col("id") if "id" in papers.columns else lit(None).cast("string")
    dedup_key = struct(
        paper_id.alias("id"), when(paper_id.isNull(), col("seq")).alias("seq")
    )
    vectors = model.transform(papers).select(
        "seq", dedup_key.alias("id"), "cluster", "features"
    )
    return vectors, model.num_features
