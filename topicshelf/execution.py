"""Execution helpers: bounded collects and broadcasts, local DataFrames and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicshelf.errors import TooLargeError

T = TypeVar("T")

MAX_SETTING_ROWS = 100_000
MAX_BROADCAST_BYTES = 10 * 2**20


def collect_with_limit(
    df: DataFrame, description: str, limit: int = MAX_SETTING_ROWS
) -> list[Row]:
    """Collect a small config table, such as a word list, to the driver.

    Raises ``TooLargeError`` instead of truncating if it has more than ``limit`` rows.
    """
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"{description}: more than {limit} rows")
    return rows


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the file-based size estimate is within ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling the other side of the join, so its hot keys cause no skew. Larger
    lookups fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        broadcast(lookup_df)
        if int(str(size_bytes)) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def is_empty(df: DataFrame) -> bool:
    """Return whether ``df`` has no rows. Unlike ``isEmpty``, this starts with a single task."""
    return df.select(lit(True)).first() is None


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has at most half as many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
