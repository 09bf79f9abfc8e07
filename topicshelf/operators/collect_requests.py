"""Batch processing of a table of collection requests.

An entry's rank within a category is independent of the request. Each category is therefore ranked
once, to the maximum requested depth, and each request selects a range of that ranking.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from topicshelf.execution import broadcast_if_small
from topicshelf.operators import cleaning, selection
from topicshelf.operators.ranking import first_per_group, number_rows
from topicshelf.scratch import materialize

DEFAULT_MAX_RESULTS = 1000


def run_collect_requests(
    requests: DataFrame, feed: DataFrame, allowed: Collection[str]
) -> DataFrame:
    """Return one row per request with its status, quota, corpus size and missing categories."""
    validated = _validate_requests(requests)
    valid = validated.filter(col("rejection").isNull())
    exploded = materialize(valid.withColumn("requested_category", explode("codes")))
    candidates = _rank_allowed_candidates(feed, exploded, allowed)
    banded_candidates = candidates.withColumn("band", _rank_band("allowed_position"))
    quota_bands = exploded.withColumn(
        "band", explode(sequence(lit(1), _rank_band("quota")))
    )
    lookup = broadcast_if_small(materialize(quota_bands))
    selected = banded_candidates.join(lookup, ["requested_category", "band"]).filter(
        (col("position") <= col("depth"))
        & (col("allowed_position") <= col("quota"))
        & (col("primary_mode") | array_contains("codes", col("primary_category")))
    )
    texts = cleaning.clean_texts(selection.fetch_entries(feed, candidates)).select(
        "fetch_seq", "title", cleaning.flaw().isNull().alias("is_fit")
    )
    deduplicated = first_per_group(
        selected.join(texts, "fetch_seq"),
        ["request_id", "title"],
        selection.newest_first(),
    )
    corpus_stats = deduplicated.groupBy("request_id").agg(
        count_if("is_fit").alias("papers"),
        collect_set(when(col("is_fit"), col("primary_category"))).alias("served"),
    )
    return _build_outcomes(validated.join(corpus_stats, "request_id", "left"))


def _rank_band(rank_col: str) -> Column:
    """Bucket ranks by powers of two, so a request joins to under twice its quota per category."""
    return length(F.bin(rank_col))


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Apply the defaults and validation rules of ``CollectRequest`` to every row."""
    num_codes = coalesce(array_size("categories"), lit(0))
    max_results = coalesce("max_results", lit(DEFAULT_MAX_RESULTS))
    quota = greatest(
        lit(selection.MIN_QUOTA), floor(try_divide(max_results, num_codes))
    )
    primary_mode = coalesce("use_primary_only", lit(False))
    primary_depth = least(
        selection.PRIMARY_CANDIDATES_PER_SLOT * quota,
        lit(selection.MAX_PRIMARY_CANDIDATES),
    )
    depth = when(primary_mode, primary_depth).otherwise(
        selection.CANDIDATES_PER_SLOT * quota
    )
    exceeds_limit = num_codes > selection.MAX_REQUESTED_CATEGORIES
    rejection = when(num_codes == 0, "no_categories").when(
        exceeds_limit, "too_many_categories"
    )
    return requests.select(
        "request_id",
        array_distinct(array_compact("categories")).alias("codes"),
        quota.alias("quota"),
        depth.alias("depth"),
        primary_mode.alias("primary_mode"),
        rejection.alias("rejection"),
    )


def _rank_allowed_candidates(
    feed: DataFrame, wanted: DataFrame, allowed: Collection[str]
) -> DataFrame:
    """Return each category's allowed candidates, ranked before and after the allowlist filter."""
    keys = ["requested_category"]
    order = selection.newest_first()
    max_depths = wanted.groupBy(keys).agg(F.max("depth").alias("depth"))
    codes = explode(array_distinct("categories")).alias("requested_category")
    listings = (
        selection.get_latest_entries(feed)
        .select("fetch_seq", "id", "published", "primary_category", codes)
        .join(broadcast_if_small(max_depths), keys)
    )
    ranked = number_rows(
        selection.prune_old_listings(listings, col("depth")), keys, order
    )
    candidates = ranked.filter(col("position") <= col("depth")).drop("depth")
    eligible = selection.filter_by_primary_category(candidates, allowed)
    return materialize(number_rows(eligible, keys, order, "allowed_position"))


def _build_outcomes(request_stats: DataFrame) -> DataFrame:
    found_categories = coalesce("served", array())
    metrics = {
        "quota": col("quota").cast("int"),
        "total_papers": coalesce("papers", lit(0)),
        "unique_categories": size(found_categories).cast("long"),
        "missing_categories": sort_array(array_except("codes", found_categories)),
    }
    status = when(col("papers").isNull(), "no_papers").otherwise("completed")
    is_valid = col("rejection").isNull()
    return request_stats.select(
        "request_id",
        coalesce("rejection", status).alias("status"),
        *(when(is_valid, metric).alias(name) for name, metric in metrics.items()),
    )
