"""Feature extraction queries for ``papers``: tokens, hashed term frequencies and TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from topicshelf.functions import text, vectors
from topicshelf.operators import features, sketches, vocabulary
from topicshelf.operators.features import TEXT_COLUMNS, FeatureSettings
from topicshelf.operators.selection import deduplicate_fetches
from topicshelf.queries.inputs import vectorize_table
from topicshelf.scratch import new_scratch_path
from topicshelf.sources import models
from topicshelf.sources.tables import TableReader


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each paper's title and summary into one lowercase text of plain letters."""
    papers = TableReader(spark, data_dir).read("papers")
    return papers.select(
        "seq", text.normalize_text(*TEXT_COLUMNS).alias("combined_text")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's tokens before and after stop word removal."""
    tables = TableReader(spark, data_dir)
    tokenized = tables.read("papers").select(
        "seq", text.words(*TEXT_COLUMNS).alias("words")
    )
    return tokenized.withColumn(
        "filtered_words", text.without_stop_words("words", tables.stop_words())
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's filtered tokens and the number of stop words removed."""
    removed_count = size("words") - size("filtered_words")
    return tokenize(spark, data_dir).select(
        "seq", "filtered_words", removed_count.alias("removed")
    )


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's term frequency per non-empty hash bucket."""
    tables = TableReader(spark, data_dir)
    term_counts = features.count_terms(
        tables.read_spread("papers"), tables.stop_words()
    )
    bucket_counts = features.explode_weights(term_counts, ["seq"], "term_counts")
    return bucket_counts.select("seq", "bucket", col("weight").cast("long").alias("tf"))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's document frequency and IDF weight."""
    tables = TableReader(spark, data_dir)
    settings = FeatureSettings(tables.stop_words())
    term_counts = features.count_terms(
        tables.read_spread("papers"), settings.stop_words
    )
    return features.bucket_weights(term_counts, settings)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive weights of each paper's TF-IDF vector."""
    tfidf, _ = vectorize_table(TableReader(spark, data_dir), "papers")
    return features.explode_weights(tfidf, ["seq"])


def tfidf_unit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalised weights of ``tfidf_features``, with each vector's original norm."""
    tfidf, _ = vectorize_table(TableReader(spark, data_dir), "papers")
    normalized = features.l2_normalize(
        tfidf.withColumn("norm", vectors.norm("features"))
    )
    return features.explode_weights(normalized, ["seq", "norm"]).select(
        "seq", "bucket", "weight", "norm"
    )


def apply_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a feature model on ``papers``, save and reload it, then apply it to each distinct fetch."""
    tables = TableReader(spark, data_dir)
    settings = FeatureSettings(tables.stop_words())
    term_counts = features.count_terms(
        tables.read_spread("papers"), settings.stop_words
    )
    path = new_scratch_path(spark, "feature-model")
    models.save_feature_model(spark, features.fit_features(term_counts, settings), path)
    fetches = deduplicate_fetches(tables.read("feed_entries"))
    tfidf = models.load_feature_model(spark, path).transform(fetches)
    return features.explode_weights(tfidf, ["fetch_seq"])


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token to its bucket, for interpreting vectors and inspecting hash collisions."""
    tables = TableReader(spark, data_dir)
    settings = FeatureSettings(tables.stop_words())
    return vocabulary.build_bucket_vocabulary(tables.read_spread("papers"), settings)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of titles and words, per category and overall."""
    tables = TableReader(spark, data_dir)
    tokens = features.tokens(tables.stop_words())
    return sketches.estimate_distinct_counts(tables.read_spread("papers"), tokens)
