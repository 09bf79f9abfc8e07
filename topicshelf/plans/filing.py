"""Classify new feed entries with a published topic model, without reading the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicshelf.functions.text import normalize_text
from topicshelf.operators.cleaning import clean_texts
from topicshelf.operators.selection import deduplicate_fetches
from topicshelf.plans.project import Project, Results
from topicshelf.sources.feed import flatten_entries
from topicshelf.sources.models import load_topic_model
from topicshelf.sources.runs import recorded_run
from topicshelf.sources.schemas import ESSENTIAL_COLUMNS, paper_schema
from topicshelf.sources.versioned import VersionedTable

CLASSIFIED_ENTRIES_SCHEMA = f"""
    fetch_seq long, {paper_schema(ESSENTIAL_COLUMNS)}, combined_text string, original_cluster int,
    distance_to_center double, is_outlier boolean, cluster int, cluster_name string
"""


def classify_entries(entries: DataFrame, project: Project) -> DataFrame:
    """Append new entries with their cluster and its name, and return all the model has classified.

    Uses the project's latest saved model without updating it. The write is idempotent: each
    ``fetch_seq`` is stored only once.
    """
    spark = entries.sparkSession
    with recorded_run(spark, project.runs, "file"):
        results = project.results(spark)
        model = load_topic_model(spark, results.model)
        table = get_classified_entries_table(spark, results)
        flattened = flatten_entries(entries, "fetch_seq").select(
            "fetch_seq", *ESSENTIAL_COLUMNS
        )
        new_entries = clean_texts(
            deduplicate_fetches(flattened).join(table.read(), "fetch_seq", "left_anti")
        )
        derived_columns = {
            "combined_text": normalize_text(*model.features.text_columns),
            "cluster_name": model.name_of(col("cluster")),
        }
        table.append(
            model.assign(new_entries).withColumns(derived_columns), table.next_version()
        )
    return table.read()


def get_classified_entries_table(
    spark: SparkSession, results: Results
) -> VersionedTable:
    """Return the table of entries classified by the given run's model."""
    return VersionedTable(spark, results.filed, CLASSIFIED_ENTRIES_SCHEMA)
