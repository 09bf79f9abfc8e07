"""Compression codec selection for Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

CODEC_SETTING = "spark.sql.parquet.compression.codec"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer, using Zstandard if ``df`` has a ``summary`` column and no session codec is set.

    Summaries make up most of a job's output, and Spark's default codec compresses prose much worse.
    """
    use_zstd = (
        "summary" in df.columns
        and df.sparkSession.conf.get(CODEC_SETTING, None) is None
    )
    return df.write.option("compression", "zstd") if use_zstd else df.write
