"""Human-readable labels for category codes and cluster IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from topicshelf import defaults
from topicshelf.execution import broadcast_if_small, create_local_df
from topicshelf.functions.display import default_cluster_name
from topicshelf.functions.text import empty_to_null


def default_taxonomy(spark: SparkSession) -> DataFrame:
    """Return the built-in category labels as a ``(code, label)`` DataFrame."""
    rows = [
        {"code": code, "label": label}
        for code, label in defaults.CATEGORY_LABELS.items()
    ]
    return create_local_df(spark, rows, "code string, label string")


def label_categories(
    df: DataFrame,
    taxonomy: DataFrame,
    label: str = "category_label",
    extras: Sequence[str] = (),
) -> DataFrame:
    """Add the label for ``primary_category`` and any taxonomy columns listed in ``extras``.

    Falls back to the category code when it has no label.
    """
    lookup_df = taxonomy.select("code", "label", *extras).toDF(
        "primary_category", label, *extras
    )
    return df.join(broadcast_if_small(lookup_df), "primary_category", "left").select(
        *df.columns, coalesce(label, "primary_category").alias(label), *extras
    )


def caption_clusters(df: DataFrame, captions: DataFrame) -> DataFrame:
    """Add ``cluster_name`` from ``caption``, falling back to the default numbered name if blank."""
    name = coalesce(empty_to_null(col("caption")), default_cluster_name(col("cluster")))
    lookup_df = broadcast_if_small(captions.select("cluster", "caption"))
    return df.join(lookup_df, "cluster", "left").select(
        *df.columns, name.alias("cluster_name")
    )
