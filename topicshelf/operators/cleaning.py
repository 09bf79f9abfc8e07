"""Text cleaning, title deduplication and validation of collected papers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, min_by, when

from topicshelf.functions.text import clean_text
from topicshelf.operators.ranking import Order, first_per_group
from topicshelf.scratch import materialize

MIN_SUMMARY_LENGTH = 100


def clean_texts(
    papers: DataFrame, columns: Sequence[str] = ("title", "summary")
) -> DataFrame:
    """Strip markup and normalise whitespace in the text columns."""
    return papers.withColumns({name: clean_text(name) for name in columns})


def drop_blank_papers(cleaned: DataFrame) -> DataFrame:
    """Keep the papers that have both a title and a summary."""
    return cleaned.filter((col("title") != "") & (col("summary") != ""))


def drop_short_summaries(
    cleaned: DataFrame, min_length: int = MIN_SUMMARY_LENGTH
) -> DataFrame:
    """Keep the papers whose summary has at least ``min_length`` code points."""
    return cleaned.filter(length("summary") >= min_length)


def flaw(min_length: int = MIN_SUMMARY_LENGTH) -> Column:
    """Return the rejection reason for a cleaned paper, or null if it is valid."""
    return (
        when(col("title") == "", "blank_title")
        .when(col("summary") == "", "blank_summary")
        .when(length("summary") < min_length, "short_summary")
    )


def deduplicate_by_title(
    papers: DataFrame, order: Order = ("seq",), min_length: int = MIN_SUMMARY_LENGTH
) -> DataFrame:
    """Return the first paper per cleaned title, with cleaned text and a ``flaw`` column.

    Validation runs before the shuffle, so summaries are shuffled only if a later step reads them.
    """
    validated = clean_texts(papers).withColumn("flaw", flaw(min_length))
    return first_per_group(validated, ["title"], order)


def drop_invalid_papers(deduplicated: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate_by_title`` to valid papers."""
    return deduplicated.filter(col("flaw").isNull()).drop("flaw")


def clean_corpus(
    papers: DataFrame, order: Order = ("seq",), min_length: int = MIN_SUMMARY_LENGTH
) -> DataFrame:
    """Clean the text, keep the first paper per title, then drop blank and short papers.

    Deduplication runs first, so if the first copy is invalid, valid later copies are dropped too.
    """
    return drop_invalid_papers(deduplicate_by_title(papers, order, min_length))


def count_title_copies(papers: DataFrame) -> DataFrame:
    """Return the first paper per cleaned title, with the title's row and distinct id counts."""
    per_id = papers.groupBy(clean_text("title").alias("title"), "id").agg(
        F.min("seq").alias("seq"), count("*").alias("copies")
    )
    per_title = per_id.groupBy("title").agg(
        F.min("seq").alias("seq"),
        min_by("id", "seq").alias("id"),
        F.sum("copies").alias("copies"),
        count("id").alias("distinct_ids"),
    )
    return per_title.select("seq", "id", "title", "copies", "distinct_ids")


def cleaning_outcomes(
    papers: DataFrame, min_length: int = MIN_SUMMARY_LENGTH
) -> DataFrame:
    """Add each paper's ``outcome`` under ``clean_corpus``: ``kept`` or the rejection reason.

    The deduplicated papers are joined back on the unique ``seq``. Any number of papers may share
    a title, which would make it a skewed join key.
    """
    outcome = coalesce("flaw", lit("kept")).alias("outcome")
    deduped = materialize(
        deduplicate_by_title(papers, min_length=min_length).select("seq", outcome)
    )
    return papers.join(deduped, "seq", "left").fillna({"outcome": "duplicate_title"})


def cleaning_funnel(outcomes: DataFrame) -> DataFrame:
    """Count papers per category and outcome, with their percentage of the category total."""
    category = coalesce("primary_category", lit("Unknown")).alias("category")
    counts = outcomes.groupBy(category, "outcome").agg(count("*").alias("papers"))
    category_total = F.sum("papers").over(Window.partitionBy("category"))
    return counts.withColumn("percentage", 100 * col("papers") / category_total)
