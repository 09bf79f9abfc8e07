"""Run a table of saved searches in batches.

Searches are evaluated as scan predicates rather than through a join: each pattern is compiled once
per task, each text is lower-cased once, and identical criteria are deduplicated. The first scan
only counts matches per block of ``seq`` values to find the blocks that contain the requested
pages. The second scan fetches just those blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from topicshelf.execution import broadcast_if_small, create_local_df, run_concurrently
from topicshelf.operators import search
from topicshelf.operators.paging import DEFAULT_PER_PAGE, page_count
from topicshelf.operators.ranking import number_rows
from topicshelf.scratch import materialize, new_scratch_path

SEARCHES_PER_SCAN = 64
SCANS_AT_ONCE = 4
PAPERS_PER_BLOCK = 1000
MAX_BLOCKS = 100_000

_CRITERIA = ("term", "is_regex", "cluster")
# A null ``block`` marks a criterion whose pattern is invalid.
_COUNTS_SCHEMA = (
    "criterion long, block long, matches long, first_seq long, last_seq long"
)
_MATCHES_SCHEMA = "criterion long, block long, seq long"


def run_saved_searches(searches: DataFrame, papers: DataFrame) -> DataFrame:
    """Return one row per search with ``status``, ``total``, ``pages`` and its page's ``seqs``."""
    with_defaults = searches.fillna(
        {"page": 1, "per_page": DEFAULT_PER_PAGE, "is_regex": False}
    )
    requests = with_defaults.withColumn(
        "criterion", xxhash64(to_json(struct(*_CRITERIA)))
    )
    has_bad_page = (col("page") < 1) | (col("per_page") < 1)
    valid_requests = requests.filter(~has_bad_page)

    with_blocks = papers.withColumn("block", _block(papers))
    criteria = valid_requests.select("criterion", *_CRITERIA).distinct()
    counts = _scan_in_groups(
        criteria, partial(_count_matches, with_blocks), _COUNTS_SCHEMA
    )
    totals = counts.groupBy("criterion").agg(
        F.sum("matches").alias("total"),
        bool_or(col("block").isNull()).alias("has_bad_pattern"),
    )

    status = when(has_bad_page, "bad_page").when(col("has_bad_pattern"), "bad_pattern")
    results = (
        requests.join(totals, "criterion", "left")
        .join(
            _fetch_requested_pages(valid_requests, counts, with_blocks),
            "search_id",
            "left",
        )
        .withColumn("status", status.otherwise("ok"))
    )
    is_ok = col("status") == "ok"
    total = coalesce("total", lit(0))
    return results.select(
        "search_id",
        "status",
        when(is_ok, total).alias("total"),
        when(is_ok, page_count(total, col("per_page"))).alias("pages"),
        when(is_ok, coalesce("seqs", array())).alias("seqs"),
    )


def _block(papers: DataFrame) -> Column:
    """Return a block id expression that is non-decreasing in ``seq``."""
    min_seq, max_seq, count = papers.agg(
        F.min("seq"), F.max("seq"), F.count("*")
    ).first()
    num_blocks = min(count // PAPERS_PER_BLOCK + 2, MAX_BLOCKS)
    width = max((max_seq - min_seq) // num_blocks, 1) if count else 1
    return expr(f"seq DIV {width:d}")


def _fetch_requested_pages(
    searches: DataFrame, counts: DataFrame, papers: DataFrame
) -> DataFrame:
    page_end = col("page").cast("long") * col("per_page")
    page_start = page_end - col("per_page")
    running_total = F.sum("matches").over(
        Window.partitionBy("criterion").orderBy("block")
    )
    page_blocks = materialize(
        counts.withColumn("before", running_total - col("matches"))
        .join(broadcast_if_small(searches), "criterion")
        .filter(
            (col("before") < page_end) & (col("before") + col("matches") > page_start)
        )
    )
    join_keys = ["criterion", "block"]
    seq_ranges = page_blocks.groupBy("criterion", *_CRITERIA).agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq")
    )
    fetch = partial(_fetch_matches, papers, page_blocks.select(join_keys))
    return (
        number_rows(
            _scan_in_groups(seq_ranges, fetch, _MATCHES_SCHEMA), join_keys, ["seq"]
        )
        .join(broadcast_if_small(page_blocks), join_keys)
        .filter((col("before") + col("position")).between(page_start + 1, page_end))
        .groupBy("search_id")
        .agg(sort_array(collect_list("seq")).alias("seqs"))
    )


def _scan_in_groups(
    criteria: DataFrame, scan: Callable[[Sequence[Row]], DataFrame], schema: str
) -> DataFrame:
    """Run one scan per group of criteria and return the materialized results.

    Only a few groups are held in driver memory at a time.
    """
    spark = criteria.sparkSession

    def scan_and_write(group: Sequence[Row]) -> str:
        path = new_scratch_path(spark, "matches")
        scan(group).write.parquet(path)
        return path

    paths = []
    groups = _batched(criteria.toLocalIterator(), SEARCHES_PER_SCAN)
    for batch in _batched(groups, SCANS_AT_ONCE):
        paths += run_concurrently(
            spark, [partial(scan_and_write, group) for group in batch]
        )
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch


def _count_matches(papers: DataFrame, criteria: Sequence[Row]) -> DataFrame:
    spark = papers.sparkSession
    conditions, invalid = {}, []
    for criterion in criteria:
        if not criterion.is_regex or search.is_valid_pattern(
            spark, criterion.term or ""
        ):
            conditions[criterion.criterion] = _build_predicate(criterion)
        else:
            invalid.append({"criterion": criterion.criterion})
    invalid_markers = create_local_df(spark, invalid, _COUNTS_SCHEMA)
    if not conditions:
        return invalid_markers
    matches = search.tag_matches(
        search.with_lowered_text(papers), "criterion", conditions
    )
    aggregates = F.count("*"), F.min("seq"), F.max("seq")
    return invalid_markers.union(matches.groupBy("criterion", "block").agg(*aggregates))


def _fetch_matches(
    papers: DataFrame, blocks: DataFrame, criteria: Sequence[Row]
) -> DataFrame:
    conditions = {
        row.criterion: col("seq").between(row.first_seq, row.last_seq)
        & _build_predicate(row)
        for row in criteria
    }
    min_seq = min(row.first_seq for row in criteria)
    max_seq = max(row.last_seq for row in criteria)
    candidates = search.with_lowered_text(
        papers.filter(col("seq").between(min_seq, max_seq))
    )
    matches = search.tag_matches(candidates, "criterion", conditions)
    match_keys = matches.select(col("criterion").cast("long"), "block", "seq")
    return match_keys.join(broadcast_if_small(blocks), blocks.columns, "left_semi")


def _build_predicate(criterion: Row) -> Column:
    in_cluster = search.Facets(criterion.cluster).condition()
    if criterion.is_regex:
        return in_cluster & search.matches_pattern(criterion.term)
    return in_cluster & search.matches_term(criterion.term, lowered=True)
