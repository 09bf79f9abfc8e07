"""Tests that jobs avoid redundant shuffles and writes of vectors and text."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.builders import make_paper, papers, make_features_df
from topicshelf.compression import CODEC_SETTING
from topicshelf.operators import kmeans
from topicshelf.operators.kmeans import KMeansSettings
from topicshelf.plans.incremental import IncrementalCorpus
from topicshelf.scratch import scratch_scope
from topicshelf.sources.corpus import write_table

RANDOM_VECTORS = np.random.default_rng(0).uniform(size=(60, 4))
TOPICS = ("graph colouring", "neural networks", "quantum states", "convex solvers")


def with_read_counter(df, read_counter):
    """Wrap ``seq`` in a UDF that increments the ``read_counter`` accumulator on each evaluation."""

    def count_read(seq):
        read_counter.add(1)
        return seq

    return df.withColumn("seq", udf(count_read, "long")("seq"))


def test_fit_materializes_vectors_once_and_releases_them(spark):
    read_counter = spark.sparkContext.accumulator(0)
    features_df = with_read_counter(
        make_features_df(spark, RANDOM_VECTORS), read_counter
    )
    for fit_count in (1, 2):
        kmeans.fit_kmeans(features_df, 4, KMeansSettings())
        assert read_counter.value == fit_count * len(RANDOM_VECTORS)


def test_batched_fits_reuse_partitioned_input_and_match_standalone_fits(spark):
    read_counter = spark.sparkContext.accumulator(0)
    settings = [
        KMeansSettings(2),
        KMeansSettings(3, seed=7),
        KMeansSettings(3, min_partitions=2),
    ]
    fits = kmeans.fit_kmeans_models(
        with_read_counter(make_features_df(spark, RANDOM_VECTORS), read_counter),
        4,
        settings,
    )
    assert read_counter.value == 2 * len(RANDOM_VECTORS)
    for fit_settings, fit in zip(settings, fits):
        standalone_fit = kmeans.fit_kmeans(
            make_features_df(spark, RANDOM_VECTORS), 4, fit_settings
        )
        np.testing.assert_allclose(fit.centres.weights, standalone_fit.centres.weights)


def test_writes_use_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codecs(output_dir):
        corpus = IncrementalCorpus(spark, output_dir / "growing")
        corpus.add_papers(papers(spark, [make_paper(1)]))
        write_table(corpus.read(), output_dir / "corpus")
        footers = map(pq.read_metadata, output_dir.rglob("*.parquet"))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    assert write_and_get_codecs(tmp_path / "default") == {"ZSTD"}
    spark.conf.set(CODEC_SETTING, "gzip")
    try:
        assert write_and_get_codecs(tmp_path / "chosen") == {"GZIP"}
    finally:
        spark.conf.unset(CODEC_SETTING)
