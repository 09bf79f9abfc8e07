"""Queries for dashboard metrics and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicshelf.operators import charts, cleaning, features, labels, profiles, reports
from topicshelf.operators.selection import union_batches
from topicshelf.plans import outputs, serve
from topicshelf.scratch import materialize, new_scratch_path
from topicshelf.sources.corpus import write_table
from topicshelf.sources.tables import TableReader


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive cluster's size, percentage and display name for the pie chart."""
    tables = TableReader(spark, data_dir)
    sizes = profiles.with_percentage(_compute_archive_cluster_sizes(tables))
    named = labels.caption_clusters(sizes, tables.read("cluster_captions"))
    return named.select("cluster", "cluster_name", "size", "percentage")


def cluster_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly archived papers are distributed across clusters."""
    return reports.cluster_balance(
        _compute_archive_cluster_sizes(TableReader(spark, data_dir))
    )


def cluster_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the two largest archive clusters and whether one dominates."""
    return reports.concentration(
        _compute_archive_cluster_sizes(TableReader(spark, data_dir))
    )


def cumulative_cluster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank archive clusters by descending size and compute their cumulative share."""
    return reports.cumulative_shares(
        _compute_archive_cluster_sizes(TableReader(spark, data_dir))
    )


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the display label for each paper's primary category."""
    tables = TableReader(spark, data_dir)
    papers = tables.read("papers").select("seq", "primary_category")
    return labels.label_categories(papers, tables.read("taxonomy"))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank primary categories by descending paper count and add their label and field group."""
    tables = TableReader(spark, data_dir)
    ranked = reports.rank_categories(reports.papers_per_category(tables.read("papers")))
    labelled = labels.label_categories(
        ranked, tables.read("taxonomy"), "label", ["field_group"]
    )
    return labelled.select("primary_category", "rank", "papers", "label", "field_group")


def category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the category balance of ``papers`` before and after cleaning."""
    papers = TableReader(spark, data_dir).read("papers")
    stages = {"raw": papers, "clean": cleaning.clean_corpus(papers)}
    return union_batches(
        reports.category_balance(reports.papers_per_category(df)).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, df in stages.items()
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard statistics with both tables, with only ``papers``, and with neither."""
    tables = TableReader(spark, data_dir)
    missing_path = new_scratch_path(spark, "table")
    scenarios = [
        (tables.path("archive_papers"), tables.path("papers")),
        (missing_path, tables.path("papers")),
        (missing_path, missing_path),
    ]
    scenario_stats = [serve.compute_project_stats(spark, *paths) for paths in scenarios]
    return union_batches(scenario_stats).drop("last_run")


def cluster_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by cluster name and top category for the heatmap, and write a pivoted copy."""
    tables = TableReader(spark, data_dir)
    crosstab = materialize(_build_archive_crosstab(tables))
    write_table(charts.widen_crosstab(crosstab), new_scratch_path(spark, "crosstab"))
    return labels.label_categories(crosstab, tables.read("taxonomy")).select(
        "cluster_name", "primary_category", "category_rank", "category_label", "papers"
    )


def specialized_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster names whose papers mostly belong to a single category."""
    return charts.specialized_clusters(
        _build_archive_crosstab(TableReader(spark, data_dir))
    )


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for the archive's pie chart, bar chart, heatmap and word clouds."""
    tables = TableReader(spark, data_dir)
    counts = materialize(profiles.category_counts(tables.read("archive_papers")))
    tokens = features.tokens(tables.stop_words())
    top_words = profiles.top_words(tables.read_spread("archive_papers"), tokens)
    captions = tables.read("cluster_captions")
    taxonomy = tables.read("taxonomy")
    chart_data = charts.chart_tables(counts, top_words, captions, taxonomy)
    return outputs.publish_charts(chart_data, new_scratch_path(spark, "charts"))


def _compute_archive_cluster_sizes(tables: TableReader) -> DataFrame:
    return profiles.cluster_sizes(tables.read("archive_papers"))


def _build_archive_crosstab(tables: TableReader) -> DataFrame:
    counts = profiles.category_counts(tables.read("archive_papers"))
    return charts.crosstab(counts, tables.read("cluster_captions"))
