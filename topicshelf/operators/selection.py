"""Sample a corpus from a large catalogue by category quota or search phrase."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    get,
    lit,
    posexplode,
    split,
    struct,
)
from pyspark.sql.types import ArrayType

from topicshelf import defaults
from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.functions.display import LIST_SEPARATOR
from topicshelf.functions.text import count_occurrences
from topicshelf.functions.times import utc_date
from topicshelf.operators.ranking import MAX_PUSHED_RANK, first_per_group, top_per_group
from topicshelf.operators.search import LOWERED_COLUMNS, with_lowered_text
from topicshelf.scratch import materialize
from topicshelf.sources.feed import flatten_entries

MAX_REQUESTED_CATEGORIES = 35
MIN_QUOTA = 10
# Number of a category's newest papers considered for each slot in its quota.
CANDIDATES_PER_SLOT = 2
PRIMARY_CANDIDATES_PER_SLOT = 3
MAX_PRIMARY_CANDIDATES = 500


@dataclass(frozen=True)
class CollectRequest:
    """The categories to collect and the approximate total number of papers.

    Primary mode looks further back in each category, and its corpus accepts every allowed primary
    category rather than only the requested ones.
    """

    categories: Sequence[str] = defaults.REQUESTED_CATEGORIES
    max_results: int = 5000
    primary_mode: bool = False

    @property
    def quota(self) -> int:
        """Papers per category. Because of ``MIN_QUOTA``, the total can exceed ``max_results``."""
        return max(MIN_QUOTA, self.max_results // max(1, len(self.categories)))

    @property
    def depth(self) -> int:
        """Number of a category's newest papers considered as candidates for its quota."""
        if self.primary_mode:
            return min(PRIMARY_CANDIDATES_PER_SLOT * self.quota, MAX_PRIMARY_CANDIDATES)
        return CANDIDATES_PER_SLOT * self.quota

    def validate(self) -> None:
        """Raise ``InvalidRequestError`` if there are no categories or too many."""
        if not 1 <= len(self.categories or ()) <= MAX_REQUESTED_CATEGORIES:
            raise InvalidRequestError(
                f"request 1 to {MAX_REQUESTED_CATEGORIES} categories"
            )


def newest_first() -> list[Column]:
    """Return the sampling order: ``published`` descending with nulls last, then ``id``."""
    return [desc_nulls_last("published"), asc("id")]


def deduplicate_by_id(papers: DataFrame) -> DataFrame:
    """Deduplicate papers by ``id``, keeping the row with the lowest ``seq``."""
    return first_per_group(papers, ["id"], ["seq"])


def deduplicate_fetches(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_seq``. Redelivered rows are identical, so any one can be kept."""
    return first_per_group(feed, ["fetch_seq"], ["fetch_seq"])


def get_latest_entries(feed: DataFrame) -> DataFrame:
    """Return the latest fetch of each feed entry, with ``entry_id`` renamed to ``id``."""
    return first_per_group(
        feed.withColumnRenamed("entry_id", "id"), ["id"], [desc("fetch_seq")]
    )


def filter_by_primary_category(papers: DataFrame, codes: Collection[str]) -> DataFrame:
    """Keep the papers whose primary category is one of ``codes``."""
    return papers.filter(col("primary_category").isin(*codes))


def explode_categories(papers: DataFrame, codes: Collection[str]) -> DataFrame:
    """Explode ``categories`` into one row per paper and ``requested_category`` in ``codes``.

    The column can be an array or a delimited string.
    """
    categories = col("categories")
    if not isinstance(papers.schema["categories"].dataType, ArrayType):
        categories = split(categories, LIST_SEPARATOR)
    listings = papers.withColumn(
        "requested_category", explode(array_distinct(categories))
    )
    return listings.filter(col("requested_category").isin(*codes))


def prune_old_listings(listings: DataFrame, depth: Column) -> DataFrame:
    """Keep only the dates that contain each category's ``depth`` newest listings.

    Counting by date is far cheaper than sorting the full history.
    """
    day_key = struct(
        "requested_category", depth.alias("depth"), utc_date("published").alias("date")
    )
    with_day = materialize(listings.withColumn("day", day_key))
    daily_counts = with_day.groupBy("day").agg(count("*").alias("listings"))
    date_window = Window.partitionBy("day.requested_category").orderBy(
        desc_nulls_last("day.date")
    )
    newer_count = F.sum("listings").over(date_window) - col("listings")
    recent_days = daily_counts.withColumn("newer", newer_count).filter(
        col("newer") < col("day.depth")
    )
    recent_keys = broadcast_if_small(materialize(recent_days.select("day")))
    return with_day.join(recent_keys, "day", "left_semi").drop("day")


def newest_per_category(listings: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` newest rows per ``requested_category``, with their ``rank``."""
    if limit > MAX_PUSHED_RANK:
        listings = prune_old_listings(listings, lit(limit))
    return top_per_group(
        listings.drop("rank"), ["requested_category"], newest_first(), limit
    )


def category_candidates(papers: DataFrame, request: CollectRequest) -> DataFrame:
    """Return the newest papers in each requested category. ``papers`` must be unique by ``id``."""
    return newest_per_category(
        explode_categories(papers, request.categories), request.depth
    )


def fill_quotas(
    candidates: DataFrame,
    request: CollectRequest,
    allowed_codes: Collection[str],
    strict: bool = False,
) -> DataFrame:
    """Fill each category's quota from its candidates that have an allowed primary category.

    With ``strict``, the primary category must also equal the requested one. A quota may be only
    partially filled.
    """
    eligible = filter_by_primary_category(candidates, allowed_codes)
    if strict:
        eligible = eligible.filter(col("primary_category") == col("requested_category"))
    return newest_per_category(eligible, min(request.quota, request.depth))


def sample_by_category(
    papers: DataFrame,
    request: CollectRequest,
    allowed_codes: Collection[str],
    strict: bool = False,
) -> DataFrame:
    """Return the newest eligible papers per category. Cross-listed papers can appear in each."""
    return fill_quotas(
        category_candidates(papers, request), request, allowed_codes, strict
    )


def sample_by_keyword(
    papers: DataFrame,
    phrases: Sequence[str],
    max_results: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the top papers per phrase by case-insensitive occurrence count, with equal quotas.

    Papers are scored before deduplication, so only their keys, scores and ``extra_columns`` are
    shuffled.
    """
    if not phrases or not all(phrases):
        raise InvalidRequestError("give at least one phrase, and no empty one")
    unique_phrases = list(dict.fromkeys(phrases))
    scores = [
        sum(count_occurrences(column, phrase.lower()) for column in LOWERED_COLUMNS)
        for phrase in unique_phrases
    ]
    columns = ("seq", "id", "published", *extra_columns)
    scored = with_lowered_text(papers).select(*columns, array(*scores).alias("scores"))
    matches = (
        deduplicate_by_id(scored)
        .select(*columns, posexplode("scores").alias("index", "score"))
        .filter(col("score") > 0)
        .select(
            *columns, get(lit(unique_phrases), "index").alias("search_keyword"), "score"
        )
    )
    sort_order = [desc("score"), *newest_first()]
    return top_per_group(
        matches, ["search_keyword"], sort_order, max_results // len(phrases)
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, batch: acc.unionByName(batch, True), batches)


def fetch_entries(feed: DataFrame, picks: DataFrame) -> DataFrame:
    """Return one flattened feed record per ``fetch_seq`` in ``picks``.

    Selecting keys first and fetching records afterwards avoids shuffling the text during ranking.
    """
    keys = broadcast_if_small(materialize(picks.select("fetch_seq")))
    selected = feed.join(keys, "fetch_seq", "left_semi")
    return flatten_entries(deduplicate_fetches(selected), "fetch_seq")


def select_from_feed(
    feed: DataFrame,
    request: CollectRequest,
    allowed_codes: Collection[str],
    requested_only: bool,
) -> DataFrame:
    """Return the latest record of each distinct paper selected for the request's quotas.

    ``requested_only`` then drops papers whose primary category was not requested.
    """
    entries = get_latest_entries(feed).select(
        "fetch_seq", "id", "published", "categories", "primary_category"
    )
    selected = sample_by_category(entries, request, allowed_codes)
    if requested_only:
        selected = filter_by_primary_category(selected, request.categories)
    return fetch_entries(feed, selected).drop("fetch_seq")


def missing_categories(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each request's categories that never occur as a primary category in the corpus."""
    requested = requests.select(
        "request_id",
        explode(array_distinct(array_compact("categories"))).alias("category"),
    )
    available = corpus.select(col("primary_category").alias("category")).distinct()
    return requested.join(available, "category", "left_anti").select(
        "request_id", "category"
    )
