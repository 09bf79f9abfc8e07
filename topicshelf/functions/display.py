"""Column expressions that format values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    lit,
    substring,
    substring_index,
    when,
)

SNIPPET_LENGTH = 120
LIST_SEPARATOR = ", "


def snippet(summary: Column | str, length: int = SNIPPET_LENGTH) -> Column:
    """Truncate a summary to ``length`` characters and always append an ellipsis."""
    return concat(substring(summary, 1, length), lit("..."))


def byline(authors: Column) -> Column:
    """Return the first of the comma-separated authors, with "et al." if there are more."""
    shortened = concat(substring_index(authors, ",", 1), lit(" et al."))
    return when(authors.contains(","), shortened).otherwise(authors)


def join_with_commas(items: Column | str) -> Column:
    """Join non-null array elements into a comma-separated string; return null for a null array."""
    return array_join(items, LIST_SEPARATOR)


def default_cluster_name(cluster: Column) -> Column:
    """Return the fallback name for a cluster, e.g. "Cluster 3"."""
    return concat(lit("Cluster "), cluster.cast("string"))


def to_per_mille(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in tenths of a percent, rounded half up using exact integer arithmetic."""
    return call_function("div", 2000 * numerator + denominator, 2 * denominator)
