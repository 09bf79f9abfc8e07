"""Search, filter and list clustered papers."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, lower, when

from topicshelf.errors import InvalidRequestError
from topicshelf.functions.display import byline, default_cluster_name, snippet
from topicshelf.functions.patterns import to_java, to_java_search
from topicshelf.functions.times import utc_date
from topicshelf.operators.labels import label_categories

PATTERN_COLUMNS = ("title", "summary")
TERM_COLUMNS = ("title", "summary", "authors")
LOWERED_COLUMNS = tuple(f"lower_{name}" for name in TERM_COLUMNS)


@dataclass(frozen=True)
class Facets:
    """Equality filters combined with AND. Fields set to None are ignored.

    ``name`` matches either a paper's ``cluster_name`` or its cluster's default numbered name.
    """

    cluster: int | None = None
    name: str | None = None
    category: str | None = None

    def condition(self) -> Column:
        """Return a predicate that is true for papers matching all filters."""
        predicate = lit(True)
        if self.cluster is not None:
            predicate &= col("cluster") == self.cluster
        if self.name is not None:
            predicate &= lit(self.name).isin(
                col("cluster_name"), default_cluster_name(col("cluster"))
            )
        if self.category is not None:
            predicate &= col("primary_category") == self.category
        return predicate


def translate_and_validate_pattern(spark: SparkSession, pattern: str) -> str:
    """Translate a Perl-style pattern to a Java search regex.

    Raises ``InvalidRequestError`` with the reason if it does not compile. The full pattern is
    validated, including any parts omitted from the search regex.
    """
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(to_java(pattern))
    except (ValueError, IllegalArgumentException) as exc:
        reason = str(exc).partition(" near index")[0]
        raise InvalidRequestError(
            f"not a valid regular expression: {pattern} ({reason})"
        ) from None
    return to_java_search(pattern)


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Return whether the Perl-style pattern translates to a valid Java regex."""
    try:
        translate_and_validate_pattern(spark, pattern)
    except InvalidRequestError:
        return False
    return True


def matches_pattern(
    pattern: str | None, columns: Sequence[str] = PATTERN_COLUMNS
) -> Column:
    """Match a case-insensitive regex in any of ``columns``. An empty pattern matches all rows."""
    if not pattern:
        return lit(True)
    java_pattern = translate_and_validate_pattern(SparkSession.active(), pattern)
    return reduce(operator.or_, (col(name).rlike(java_pattern) for name in columns))


def matches_term(term: str | None, lowered: bool = False) -> Column:
    """Match a case-insensitive literal term in the title, summary or authors.

    An empty term matches all rows. Set ``lowered`` if the input comes from ``with_lowered_text``.
    """
    if not term:
        return lit(True)
    texts = map(col, LOWERED_COLUMNS) if lowered else map(lower, TERM_COLUMNS)
    return reduce(operator.or_, (text.contains(term.lower()) for text in texts))


def with_lowered_text(papers: DataFrame) -> DataFrame:
    """Add ``LOWERED_COLUMNS`` so each text is lower-cased only once when matching many terms."""
    return papers.withColumns(dict(zip(LOWERED_COLUMNS, map(lower, TERM_COLUMNS))))


def tag_matches(
    papers: DataFrame, tag_column: str, conditions: Mapping[int | str, Column]
) -> DataFrame:
    """Return one row per paper and matching condition, using a single scan.

    The condition's key is stored in ``tag_column``.
    """
    keys = [when(condition, lit(key)) for key, condition in conditions.items()]
    return papers.withColumn(tag_column, explode(array(*keys))).filter(
        col(tag_column).isNotNull()
    )


def facet_values(papers: DataFrame) -> DataFrame:
    """Return the distinct categories and cluster names. Requires a ``cluster_name`` column."""
    facets = papers.select(
        col("primary_category").alias("category"), col("cluster_name").alias("cluster")
    )
    return (
        facets.unpivot([], facets.columns, "facet", "facet_value").dropna().distinct()
    )


def format_search_results(
    papers: DataFrame, taxonomy: DataFrame, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Format papers as result rows, with the ``keep`` columns first. Requires ``cluster_name``."""
    results = papers.select(
        *keep,
        "title",
        snippet("summary").alias("snippet"),
        byline(col("authors")).alias("byline"),
        "primary_category",
        "cluster_name",
        utc_date("published").alias("published_date"),
    )
    return label_categories(results, taxonomy).select(
        *keep,
        "title",
        "snippet",
        "byline",
        "category_label",
        "cluster_name",
        "published_date",
    )
