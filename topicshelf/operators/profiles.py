"""Cluster profiles: size, top words, top categories and sample titles.

Papers are partially aggregated or ranked within each task before any shuffle, so skewed cluster
sizes are safe. Lists are collected only from rows already limited by rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    struct,
    when,
)

from topicshelf.functions import vectors
from topicshelf.operators.ranking import list_in_order, top_per_group

TOP_WORDS = 10
TOP_CATEGORIES = 5
SAMPLE_TITLES = 3


def cluster_sizes(clustered_df: DataFrame) -> DataFrame:
    """Return the ``size`` of each non-empty cluster."""
    return clustered_df.groupBy("cluster").agg(count("*").alias("size"))


def with_percentage(sizes_df: DataFrame) -> DataFrame:
    """Add each cluster's ``percentage`` of all papers. Expects one row per cluster."""
    total = F.sum("size").over(Window.partitionBy())
    return sizes_df.withColumn("percentage", 100 * col("size") / total)


def word_counts(clustered_df: DataFrame, words: Column) -> DataFrame:
    """Count ``occurrences`` per cluster and ``word``; ``words`` is each paper's array of words."""
    words_df = clustered_df.select("cluster", explode(words).alias("word"))
    return words_df.groupBy("cluster", "word").agg(count("*").alias("occurrences"))


def rank_top_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Rank the top words per cluster from ``word_counts``, breaking ties alphabetically."""
    ranked = top_per_group(counts_df, ["cluster"], [desc("occurrences"), "word"], limit)
    return ranked.select("cluster", "rank", *counts_df.drop("cluster").columns)


def top_words(
    clustered_df: DataFrame, words: Column, limit: int = TOP_WORDS
) -> DataFrame:
    """Return each cluster's most frequent words."""
    return rank_top_words(word_counts(clustered_df, words), limit)


def category_counts(clustered_df: DataFrame) -> DataFrame:
    """Count ``papers`` per cluster and primary category, including the null category."""
    return clustered_df.groupBy("cluster", "primary_category").agg(
        count("*").alias("papers")
    )


def top_categories(counts_df: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return each cluster's most frequent non-null categories from ``category_counts``."""
    non_null_df = counts_df.filter(col("primary_category").isNotNull())
    ranked = top_per_group(
        non_null_df, ["cluster"], [desc("papers"), "primary_category"], limit
    )
    return ranked.select("cluster", "rank", "primary_category", "papers")


def homogeneity(counts_df: DataFrame) -> DataFrame:
    """Compute each cluster's dominant category and its percentage from ``category_counts``.

    Papers without a category count towards the size, so they lower the percentage.
    """
    has_category = col("primary_category").isNotNull()
    dominant = F.min(
        when(has_category, struct(-col("papers"), "primary_category", "papers"))
    )
    return counts_df.groupBy("cluster").agg(
        F.sum("papers").alias("size"),
        coalesce(dominant["primary_category"], lit("Unknown")).alias(
            "dominant_category"
        ),
        (100 * coalesce(dominant["papers"], lit(0)) / F.sum("papers")).alias(
            "homogeneity"
        ),
        count("primary_category").alias("category_diversity"),
    )


def first_titles(clustered_df: DataFrame, limit: int = SAMPLE_TITLES) -> DataFrame:
    """Return each cluster's first titles, ordered by ``seq``."""
    titles_df = clustered_df.select("cluster", "seq", "title")
    return top_per_group(titles_df, ["cluster"], ["seq"], limit)


def nearest_titles(distances_df: DataFrame, limit: int = SAMPLE_TITLES) -> DataFrame:
    """Return the titles closest to each cluster's centre, excluding papers without tokens.

    Distances are rounded to six decimals so that summation order cannot affect tie-breaking.
    """
    candidates = distances_df.filter(size(vectors.weights("features")) > 0).select(
        "cluster", "seq", "title", F.round("distance_to_center", 6).alias("distance")
    )
    return top_per_group(candidates, ["cluster"], ["distance", "seq"], limit).drop(
        "distance"
    )


def outlier_stats(clustered_df: DataFrame) -> DataFrame:
    """Compute mean distance and outlier count per cluster; each is 0 if its column is missing."""
    columns = clustered_df.columns
    distance = (
        col("distance_to_center") if "distance_to_center" in columns else lit(0.0)
    )
    is_outlier = col("is_outlier") if "is_outlier" in columns else lit(False)
    return clustered_df.groupBy("cluster").agg(
        avg(distance).alias("avg_distance"), count_if(is_outlier).alias("outlier_count")
    )


def summarize_clusters(
    df: DataFrame,
    words: Column,
    word_limit: int = TOP_WORDS,
    text_df: DataFrame | None = None,
) -> DataFrame:
    """Return each cluster's ``homogeneity``, ``percentage``, top words and top categories.

    If ``df`` was materialized without text columns, pass the same papers with text as ``text_df``.
    """
    top_words_df = top_words(df if text_df is None else text_df, words, word_limit)
    counts_df = category_counts(df)
    word = struct("word", col("occurrences").alias("n"))
    category = struct(
        col("primary_category").alias("category"), col("papers").alias("n")
    )
    summary = homogeneity(counts_df)
    summary = _with_ranked_list(summary, "top_words", top_words_df, word)
    summary = _with_ranked_list(
        summary, "top_categories", top_categories(counts_df), category
    )
    return with_percentage(summary)


def profile_clusters(
    df: DataFrame,
    words: Column,
    word_limit: int = TOP_WORDS,
    text_df: DataFrame | None = None,
) -> DataFrame:
    """Build each non-empty cluster's full profile. See ``summarize_clusters`` for ``text_df``."""
    summary = summarize_clusters(df, words, word_limit, text_df)
    with_titles = _with_ranked_list(
        summary, "sample_titles", first_titles(df), col("title")
    )
    return with_titles.join(outlier_stats(df), "cluster", "left").select(
        "cluster",
        "size",
        "percentage",
        "top_words",
        "top_categories",
        "sample_titles",
        "dominant_category",
        "homogeneity",
        "category_diversity",
        "avg_distance",
        "outlier_count",
    )


def _with_ranked_list(
    clusters: DataFrame, name: str, ranked: DataFrame, item: Column
) -> DataFrame:
    """Add each cluster's ranked items as an array column, defaulting to an empty array."""
    lists_df = ranked.groupBy("cluster").agg(list_in_order(item).alias(name))
    return clusters.join(lists_df, "cluster", "left").withColumn(
        name, coalesce(name, array())
    )
