"""Hashed TF-IDF features for paper text, by default the title and summary.

Feature hashing needs no vocabulary, so the only fitted state is one IDF weight per bucket,
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    get,
    lit,
    log,
    posexplode_outer,
    when,
)

from topicshelf import defaults
from topicshelf.errors import InvalidRequestError
from topicshelf.functions import text, vectors
from topicshelf.scratch import materialize

TEXT_COLUMNS = ("title", "summary")
NUM_FEATURES = 3000


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for text vectorization.

    Buckets that occur in fewer than ``min_doc_freq`` papers get zero weight. ``unit_length``
    L2-normalizes every vector, so that clusters reflect topic rather than text length.
    """

    stop_words: Collection[str] = defaults.STOP_WORDS
    num_features: int = NUM_FEATURES
    min_doc_freq: int = 2
    unit_length: bool = False
    text_columns: Sequence[str] = TEXT_COLUMNS

    def __post_init__(self) -> None:
        if self.num_features < 1:
            raise InvalidRequestError("the bucket count must be positive")
        if not self.text_columns:
            raise InvalidRequestError("at least one text column is needed")

    def tokens(self) -> Column:
        """Return a column of each paper's tokens using these settings."""
        return tokens(self.stop_words, self.text_columns)

    def count_terms(self, papers: DataFrame) -> DataFrame:
        """Add the ``term_counts`` column using these settings."""
        return _hash_words(papers, self.tokens(), self.num_features)


@dataclass(frozen=True, eq=False)
class FeatureModel:
    """Fitted IDF weights and the settings needed to apply them to other papers."""

    stop_words: tuple[str, ...]
    idf: np.ndarray
    unit_length: bool = False
    text_columns: tuple[str, ...] = TEXT_COLUMNS
    min_doc_freq: int = FeatureSettings.min_doc_freq

    @property
    def settings(self) -> FeatureSettings:
        """The settings needed to refit this model on other papers."""
        return FeatureSettings(
            self.stop_words,
            self.num_features,
            self.min_doc_freq,
            self.unit_length,
            self.text_columns,
        )

    @property
    def num_features(self) -> int:
        """The number of hash buckets."""
        return len(self.idf)

    def transform(self, papers: DataFrame) -> DataFrame:
        """Add the ``features`` vector to a batch or streaming DataFrame of papers."""
        return self.weigh(self.settings.count_terms(papers))

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Replace ``term_counts`` with IDF-weighted, optionally normalized ``features``."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf),
            inputCol="term_counts",
            outputCol="features",
        )
        tfidf_df = scaler.transform(counts_df).drop("term_counts")
        return l2_normalize(tfidf_df) if self.unit_length else tfidf_df


def tokens(
    stop_words: Collection[str], columns: Sequence[str] = TEXT_COLUMNS
) -> Column:
    """Tokenize the text columns and remove stop words, preserving order and duplicates."""
    eligible_stop_words = [
        word for word in stop_words if len(word) >= text.MIN_TOKEN_LENGTH
    ]
    return text.without_stop_words(text.words(*columns), eligible_stop_words)


def count_terms(
    papers: DataFrame, stop_words: Collection[str], num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add ``term_counts``, the sparse vector of token counts per bucket."""
    return _hash_words(papers, tokens(stop_words), num_features)


def with_bucket(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the ``bucket`` that each ``word`` hashes to."""
    hashed_df = _hash_words(df, array("word"), num_features)
    return hashed_df.select(
        *df.columns, explode(vectors.buckets("term_counts")).alias("bucket")
    )


def bucket_weights(counts_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Compute the document frequency and ``idf`` of every ``bucket``."""
    # Add a sentinel bucket to every paper so the same scan also yields the total paper count.
    sentinel = settings.num_features
    bucket = explode(array_append(vectors.buckets("term_counts"), sentinel))
    all_buckets_df = counts_df.sparkSession.range(0, sentinel + 1, numPartitions=1)
    doc_freq_df = (
        counts_df.select(bucket.alias("bucket"), lit(1).alias("uses"))
        .union(all_buckets_df.select(col("id").cast("int"), lit(0)))
        .groupBy("bucket")
        .agg(F.sum("uses").alias("doc_freq"))
    )
    doc_freq = col("doc_freq")
    num_docs = F.max(doc_freq).over(Window.partitionBy())
    idf = when(
        doc_freq >= max(1, settings.min_doc_freq), log((num_docs + 1) / (doc_freq + 1))
    )
    return doc_freq_df.withColumn("idf", idf.otherwise(0.0)).filter(
        col("bucket") < sentinel
    )


def fit_features(counts_df: DataFrame, settings: FeatureSettings) -> FeatureModel:
    """Fit the IDF weights on papers with a ``term_counts`` column."""
    weights = bucket_weights(counts_df, settings).toArrow().sort_by("bucket")
    return FeatureModel(
        tuple(settings.stop_words),
        weights["idf"].to_numpy(),
        settings.unit_length,
        tuple(settings.text_columns),
        settings.min_doc_freq,
    )


def vectorize(
    papers: DataFrame,
    settings: FeatureSettings,
    keep_cols: Sequence[str] = ("seq",),
    fit_filter: Column | None = None,
) -> tuple[DataFrame, FeatureModel]:
    """Return ``keep_cols`` and ``features`` for every paper, along with the fitted model.

    The text is scanned once; fitting and all later steps use the materialized term counts. If
    ``fit_filter`` is given, the IDF weights are fitted only on the papers that match it.
    """
    counts_df = materialize(
        settings.count_terms(papers).select(*keep_cols, "term_counts")
    )
    model = fit_features(
        counts_df if fit_filter is None else counts_df.filter(fit_filter), settings
    )
    return model.weigh(counts_df), model


def l2_normalize(df: DataFrame) -> DataFrame:
    """Scale ``features`` to unit L2 norm. Zero vectors are left unchanged."""
    normalized_df = Normalizer(inputCol="features", outputCol="_unit").transform(df)
    return normalized_df.drop("features").withColumnRenamed("_unit", "features")


def explode_entries(
    df: DataFrame, keys: Sequence[str], vector: str = "features"
) -> DataFrame:
    """Explode each vector into one ``(keys, index, bucket, weight)`` row per stored entry.

    A vector with no stored entries yields one row with a null index, bucket and weight.
    """
    arrays = df.select(
        *keys,
        vectors.buckets(vector).alias("buckets"),
        vectors.weights(vector).alias("weights"),
    )
    entries = arrays.select(
        *keys, "weights", posexplode_outer("buckets").alias("index", "bucket")
    )
    return entries.withColumn("weight", get("weights", "index")).drop("weights")


def explode_weights(
    df: DataFrame, keys: Sequence[str], vector: str = "features"
) -> DataFrame:
    """Explode each vector into one row per ``bucket`` with a positive ``weight``."""
    return explode_entries(df, keys, vector).filter(col("weight") > 0).drop("index")


def _hash_words(df: DataFrame, words: Column, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="_words", outputCol="term_counts"
    )
    return hashing_tf.transform(df.withColumn("_words", words)).drop("_words")
