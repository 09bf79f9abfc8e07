"""Statistics on the distribution of papers across clusters and categories.

Windows and collected lists run on per-cluster or per-category aggregates, never on paper rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    grouping,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from topicshelf.functions.display import join_with_commas, to_per_mille
from topicshelf.operators import profiles
from topicshelf.operators.ranking import list_in_order, number_rows, top_per_group
from topicshelf.scratch import materialize

# Clusters are balanced below this coefficient of variation and above this min/max size ratio.
MAX_BALANCED_VARIATION = 0.5
MIN_BALANCED_SCORE = 0.3
# Percentage share of the largest cluster above which the verdict is "dominated" or "balanced".
DOMINATED_THRESHOLD = 60
BALANCED_THRESHOLD = 40
# Category count above which a corpus is labelled "broad" or "several fields".
BROAD_THRESHOLD = 20
SEVERAL_FIELDS_THRESHOLD = 10

DETAIL_COLUMNS = (
    "size",
    "homogeneity",
    "dominant_category",
    "category_diversity",
    "outlier_count",
)
BALANCE_COLUMNS = (
    "max_size",
    "min_size",
    "mean_size",
    "coefficient_variation",
    "balance_score",
    "is_balanced",
)


def cluster_balance(sizes: DataFrame) -> DataFrame:
    """Return one row of metrics on how evenly papers are distributed across clusters."""
    aggregates = [expr.alias(name) for name, expr in _size_statistics().items()]
    size_stats = sizes.agg(
        list_in_order("size", by="cluster").alias("sizes"), *aggregates
    )
    return _with_balance_metrics(size_stats).select("sizes", *BALANCE_COLUMNS)


def cumulative_shares(sizes: DataFrame) -> DataFrame:
    """Rank clusters by descending size, with one-decimal percentages and their running total."""
    size_window = Window.orderBy(desc("size"), "cluster")
    total = F.sum("size").over(Window.partitionBy())
    per_mille = col("tenths")
    running_total = F.sum("tenths").over(size_window)
    return sizes.withColumn("tenths", to_per_mille(col("size"), total)).select(
        "cluster",
        row_number().over(size_window).alias("rank"),
        "size",
        (per_mille / 10).alias("share"),
        ((running_total - per_mille) / 10).alias("share_start"),
        (running_total / 10).alias("share_end"),
    )


def concentration(sizes: DataFrame) -> DataFrame:
    """Return one row with the two largest clusters and a ``verdict`` based on the top share."""
    aggregates = [
        F.max(when(col("rank") == rank, col(name))).alias(f"{prefix}_{name}")
        for rank, prefix in enumerate(("largest", "second"), start=1)
        for name in ("cluster", "size", "share")
    ]
    share = col("largest_share")
    verdict = when(share > DOMINATED_THRESHOLD, "dominated").when(
        share > BALANCED_THRESHOLD, "balanced"
    )
    top_clusters = cumulative_shares(sizes).agg(*aggregates)
    return top_clusters.withColumn("verdict", verdict.otherwise("very balanced"))


def papers_per_category(papers: DataFrame) -> DataFrame:
    """Count the papers in each non-null primary category."""
    categorized = papers.filter(col("primary_category").isNotNull())
    return categorized.groupBy("primary_category").agg(count("*").alias("papers"))


def rank_categories(category_counts: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a ``rank`` by descending paper count, keeping only the top ``limit`` if given."""
    sort_order = [desc("papers"), asc("primary_category")]
    if limit is not None:
        return top_per_group(category_counts, [], sort_order, limit)
    ranked = number_rows(materialize(category_counts), [], sort_order, "rank")
    return ranked.withColumn("rank", col("rank").cast("int"))


def category_balance(category_counts: DataFrame) -> DataFrame:
    """Return one row of metrics on how evenly papers are distributed across categories."""
    aggregates = [expr.alias(name) for name, expr in _category_statistics().items()]
    return category_counts.agg(count("*").alias("categories"), *aggregates)


def category_report(category_counts: DataFrame, shown: int) -> DataFrame:
    """Return the ``shown`` largest categories, with corpus-wide statistics on each row."""
    global_window = Window.partitionBy()
    metrics = {
        "total_papers": F.sum("papers"),
        "unique_categories": count("*"),
        **_category_statistics(),
    }
    with_metrics = category_counts.withColumns(
        {name: expr.over(global_window) for name, expr in metrics.items()}
    )
    return rank_categories(with_metrics, shown).select(
        "primary_category", "rank", "papers", *metrics
    )


def corpus_stats(papers: DataFrame, processing_status: str) -> DataFrame:
    """Return one row of dashboard metrics. ``cluster`` and ``primary_category`` are optional."""
    types = {"cluster": "long", "primary_category": "string"}
    keys = list(types)
    with_keys = papers.withColumns(
        {key: lit(None) for key in keys if key not in papers.columns}
    )
    counts = profiles.category_counts(
        with_keys.select(*(col(key).cast(types[key]) for key in keys))
    )
    subtotals = counts.groupingSets([[key] for key in keys], *keys).agg(
        F.sum("papers").alias("size"), (grouping("cluster") == 0).alias("is_cluster")
    )
    cluster_size = when(col("cluster").isNotNull(), struct("cluster", "size"))
    num_categories = count("primary_category")
    breadth = (
        when(num_categories > BROAD_THRESHOLD, "broad")
        .when(num_categories > SEVERAL_FIELDS_THRESHOLD, "several fields")
        .otherwise("focused")
    )
    total = F.sum(when(col("is_cluster"), col("size")))
    return subtotals.agg(
        lit(processing_status).alias("processing_status"),
        coalesce(total, lit(0)).alias("total_papers"),
        count("cluster").alias("total_clusters"),
        num_categories.alias("categories_count"),
        sort_array(collect_list(cluster_size)).alias("cluster_sizes"),
        breadth.alias("breadth"),
    )


def cluster_report(
    cluster_profiles: DataFrame, max_words: int = 5, max_categories: int = 3
) -> DataFrame:
    """Return each cluster's size and comma-separated top words and categories, with totals."""
    global_window = Window.partitionBy()
    return cluster_profiles.select(
        "cluster",
        "size",
        join_with_commas(F.slice("top_words.word", 1, max_words)).alias("words"),
        join_with_commas(F.slice("top_categories.category", 1, max_categories)).alias(
            "categories"
        ),
        F.sum("size").over(global_window).alias("total_papers"),
        count("*").over(global_window).alias("total_clusters"),
    )


def run_summary(details: DataFrame, k: int, silhouette: float | None) -> DataFrame:
    """Return each cluster's ``DETAIL_COLUMNS`` along with run-level metrics."""
    global_window = Window.partitionBy()
    summary = details.select(
        "cluster",
        *DETAIL_COLUMNS,
        lit(k).alias("k"),
        F.sum("size").over(global_window).alias("total_papers"),
        lit(silhouette).cast("double").alias("silhouette"),
        *(
            expr.over(global_window).alias(name)
            for name, expr in _size_statistics().items()
        ),
    )
    return _with_balance_metrics(summary)


def nest_run_summary(summary: DataFrame) -> DataFrame:
    """Aggregate the rows of ``run_summary`` into one nested record, keyed by cluster."""

    def map_by_cluster(value: Column) -> Column:
        return map_from_entries(sort_array(collect_list(struct("cluster", value))))

    balance_fields = [first(name).alias(name) for name in BALANCE_COLUMNS]
    return summary.groupBy("k", "total_papers", "silhouette").agg(
        map_by_cluster(col("size")).alias("cluster_sizes"),
        struct(
            list_in_order("size", by="cluster").alias("sizes"), *balance_fields
        ).alias("balance"),
        map_by_cluster(struct(*DETAIL_COLUMNS)).alias("cluster_details"),
    )


def _category_statistics() -> dict[str, Column]:
    return {
        "min_papers": F.min("papers"),
        "max_papers": F.max("papers"),
        "mean_papers": avg("papers"),
        "std_papers": stddev_samp("papers"),
    }


def _size_statistics() -> dict[str, Column]:
    return {
        "max_size": F.max("size"),
        "min_size": F.min("size"),
        "mean_size": avg("size"),
        "deviation": stddev_pop("size"),
    }


def _with_balance_metrics(size_stats: DataFrame) -> DataFrame:
    variation = col("deviation") / col("mean_size")
    score = col("min_size") / col("max_size")
    return size_stats.withColumns(
        {
            "coefficient_variation": variation,
            "balance_score": score,
            "is_balanced": (variation < MAX_BALANCED_VARIATION)
            & (score > MIN_BALANCED_SCORE),
        }
    ).drop("deviation")
