"""Approximate aggregates using mergeable sketches, for vocabularies too large to shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    posexplode,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from topicshelf.execution import broadcast_if_small, is_empty
from topicshelf.functions.text import clean_text
from topicshelf.operators import profiles
from topicshelf.scratch import materialize

# Tracking this many words bounds the sketch's error at about 0.02% of its input size.
MAX_TRACKED_WORDS = 10_000
# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# Each task builds one sketch per group. They are merged into this many shards, then combined.
MERGE_SHARDS = 256


def estimate_top_words(
    clustered: DataFrame,
    words: Column,
    limit: int = 15,
    tracked: int = MAX_TRACKED_WORDS,
) -> DataFrame:
    """Return each cluster's top words from a frequent-items sketch, and its exact token count.

    The sketch only reports words whose frequency exceeds its error bound. If it returns fewer than
    ``limit``, the remaining words are equally rare within that bound, so the list is padded with
    them in alphabetical order. Only those fallback words are counted exactly.
    """
    tokens = clustered.select("cluster", explode(words).alias("word"))
    shards = tokens.groupBy("cluster", _shard_column()).agg(
        expr(f"approx_top_k_accumulate(word, {tracked:d})").alias("sketch"),
        count("*").alias("tokens"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked:d}), {limit:d})"
    )
    estimates = materialize(
        shards.groupBy("cluster").agg(
            top_k.alias("top"), F.sum("tokens").alias("cluster_tokens")
        )
    )
    counts = estimates.select(
        "cluster", inline("top").alias("word", "occurrences"), "cluster_tokens"
    )
    incomplete = estimates.filter(size("top") < limit)
    if not is_empty(incomplete):
        counts = counts.unionByName(
            _get_fallback_word_occurrences(tokens, incomplete, limit)
        )
    return profiles.rank_top_words(counts, limit)


def estimate_distinct_counts(papers: DataFrame, words: Column) -> DataFrame:
    """Count papers and estimate distinct titles and words, per category and overall.

    The overall row (scope ``all``) merges the per-category sketches, so the text is read once.
    """
    # Index 0 is the paper's title; the remaining elements are its words.
    title_and_words = concat(array(clean_text("title")), words)
    items = papers.select(
        "primary_category", posexplode(title_and_words).alias("index", "item")
    )
    # The placeholder affects no counts but ensures that empty input still has an overall row.
    placeholder = papers.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "1", "NULL"
    )
    items = items.union(placeholder)
    is_title = col("index") == 0
    item_hash = when(col("item") != "", xxhash64("item"))
    sketches = items.groupBy("primary_category", _shard_column()).agg(
        count_if(is_title).alias("papers"),
        hll_sketch_agg(when(is_title, item_hash), HLL_PRECISION).alias("titles"),
        hll_sketch_agg(when(~is_title, item_hash), HLL_PRECISION).alias("words"),
    )
    merged = sketches.rollup("primary_category").agg(
        when(grouping("primary_category") == 1, "all")
        .otherwise("category")
        .alias("scope"),
        F.sum("papers").alias("papers"),
        hll_sketch_estimate(hll_union_agg("titles")).alias("distinct_titles"),
        hll_sketch_estimate(hll_union_agg("words")).alias("distinct_words"),
    )
    category = when(col("scope") == "all", "*").otherwise(col("primary_category"))
    return merged.select(
        "scope",
        category.alias("primary_category"),
        "papers",
        "distinct_titles",
        "distinct_words",
    ).filter(col("primary_category").isNotNull())


def _get_fallback_word_occurrences(
    tokens: DataFrame, estimates: DataFrame, limit: int
) -> DataFrame:
    """Count each cluster's alphabetically first ``limit`` words not reported by the sketch.

    Each task shuffles only the tokens for its own first ``limit`` words per cluster.
    """
    word_window = Window.partitionBy("cluster").orderBy("word")
    return (
        tokens.join(broadcast_if_small(estimates), "cluster")
        .filter(~array_contains("top.item", col("word")))
        .withColumn("place", dense_rank().over(word_window))
        .filter(col("place") <= limit)
        .groupBy("cluster", "word", "cluster_tokens")
        .agg(count("*").alias("occurrences"))
    )


def _shard_column() -> Column:
    return (spark_partition_id() % MERGE_SHARDS).alias("shard")
