"""Builders for small test DataFrames. All papers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import raise_error, when
from pyspark.sql.types import StructType

from topicshelf.execution import create_local_df
from topicshelf.sources import schemas

SUMMARY = "word " * 29 + "end"


def day(offset: int) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_paper(seq: int, **overrides) -> dict:
    """Build a flat paper record whose default values pass cleaning."""
    return {
        "seq": seq,
        "id": f"p{seq}",
        "title": f"Title {seq}",
        "summary": SUMMARY,
        "published": day(seq),
        "categories": "cs.LG",
        "primary_category": "cs.LG",
        "cluster": 0,
        **overrides,
    }


def entry(fetch_seq: int, **overrides) -> dict:
    """Build a feed entry whose default values pass cleaning."""
    metadata = {
        "fetch_seq": fetch_seq,
        "fetched_at": day(fetch_seq),
        "entry_id": f"e{fetch_seq}",
    }
    return {**make_paper(fetch_seq), **metadata, "categories": ["cs.LG"], **overrides}


def papers(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ``papers`` schema."""
    return create_local_df(spark, rows, schemas.PAPERS_SCHEMA)


def make_archive_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ``archive_papers`` schema."""
    return create_local_df(spark, rows, schemas.ARCHIVE_PAPERS_SCHEMA)


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ``feed_entries`` schema."""
    return create_local_df(spark, rows, schemas.FEED_ENTRIES_SCHEMA)


def make_features_df(
    spark: SparkSession,
    vectors: Iterable[Sequence[float]],
    clusters: Iterable[int] | None = None,
) -> DataFrame:
    """Create a DataFrame of dense ``features`` indexed by ``seq``, with an optional ``cluster``."""
    vectors = [list(map(float, vector)) for vector in vectors]
    labels = [None] * len(vectors) if clusters is None else list(map(int, clusters))
    rows = zip(range(len(vectors)), labels, vectors)
    df = table(spark, "seq long, cluster long, features array<double>", rows)
    df = df.withColumn("features", array_to_vector("features"))
    return df.drop("cluster") if clusters is None else df


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Pass rows through unchanged, failing the task with "stopped" if one matches ``condition``."""
    return df.filter(when(condition, raise_error("stopped")).isNull())
