"""Map feature hash buckets back to words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
)

from topicshelf.operators import features, profiles
from topicshelf.operators.features import FeatureSettings
from topicshelf.operators.ranking import top_per_group


def build_bucket_vocabulary(papers: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return each distinct token with its hash bucket, counts, and rank and share in the bucket."""
    # In a paper's sorted tokens, a word's first occurrence differs from the previous token.
    tokens = papers.select(sort_array(settings.tokens()).alias("sorted")).select(
        "sorted", posexplode_outer("sorted").alias("index", "word")
    )
    is_first_occurrence = ~get("sorted", col("index") - 1).eqNullSafe(col("word"))
    word_counts = (
        tokens.filter(col("word").isNotNull())
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("doc_freq"),
        )
    )
    # Hashing distributes distinct words evenly regardless of frequency, which avoids window skew.
    bucket_window = Window.partitionBy("bucket")
    return features.with_bucket(word_counts, settings.num_features).select(
        "word",
        "bucket",
        "occurrences",
        "doc_freq",
        count("*").over(bucket_window).alias("words_in_bucket"),
        row_number()
        .over(bucket_window.orderBy(desc("occurrences"), "word"))
        .alias("rank"),
        (col("occurrences") / F.sum("occurrences").over(bucket_window)).alias(
            "bucket_share"
        ),
    )


def get_centroid_top_terms(
    clustered: DataFrame, settings: FeatureSettings, limit: int = 10
) -> DataFrame:
    """Return each centroid's top buckets by weight, with the cluster's most frequent word in each.

    Centroids are computed from integer counts, so buckets with equal counts and IDF tie exactly.
    """
    word_counts = profiles.word_counts(clustered, settings.tokens())
    top_word = F.min(struct(-col("occurrences"), "word"))["word"]
    buckets = (
        features.with_bucket(word_counts, settings.num_features)
        .groupBy("cluster", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"), top_word.alias("word"))
    )
    term_frequencies = settings.count_terms(clustered)
    weighted = (
        buckets.join(features.bucket_weights(term_frequencies, settings), "bucket")
        .join(profiles.cluster_sizes(clustered), "cluster")
        .withColumn("weight", col("occurrences") * col("idf") / col("size"))
        .filter(col("idf") > 0)
    )
    top_buckets = top_per_group(
        weighted, ["cluster"], [desc("weight"), "bucket"], limit
    )
    return top_buckets.select("cluster", "rank", "bucket", "weight", "word")
