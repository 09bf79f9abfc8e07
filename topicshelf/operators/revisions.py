"""Paper versioning. An id consists of the paper key followed by ``v`` and a version number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from topicshelf.operators.ranking import first_per_group

VERSION_SUFFIX = r"v([0-9]+)\z"
# Fallback for version numbers that overflow a long.
MAX_VERSION = 2**63 - 1


def get_latest_revisions(papers: DataFrame, order_column: str) -> DataFrame:
    """Keep the highest ``version`` per ``paper_key``, breaking ties by highest ``order_column``."""
    digits = concat(lit("0"), regexp_extract("id", VERSION_SUFFIX, 1))
    versioned = papers.withColumns(
        {
            "paper_key": regexp_replace("id", VERSION_SUFFIX, ""),
            "version": coalesce(digits.try_cast("long"), lit(MAX_VERSION)),
        }
    )
    return first_per_group(
        versioned, ["paper_key"], [desc("version"), desc(order_column)]
    )


def get_revisions_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, with ``action`` set to ``inserted`` or ``updated``.

    A row with the same version as the stored row replaces it only if ``fetch_seq`` differs.
    """
    stored_versions = stored.select(
        "paper_key",
        col("version").alias("stored_version"),
        col("fetch_seq").alias("stored_fetch_seq"),
    )
    is_new = col("stored_version").isNull()
    is_newer = col("version") > col("stored_version")
    is_refetched = (col("version") == col("stored_version")) & ~col(
        "fetch_seq"
    ).eqNullSafe(col("stored_fetch_seq"))
    return (
        incoming.join(stored_versions, "paper_key", "left")
        .filter(is_new | is_newer | is_refetched)
        .select(
            *incoming.columns,
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )
