"""DataFrame and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from topicshelf.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Composite key that distinguishes documents with the same id but different text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_settings_lock = Lock()
_writers: list[SparkSession] = []


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark delete its shuffle files immediately.

    Later steps read the materialized table, so a job needs shuffle space for only one step at a
    time. An existing session value for ``SHUFFLE_CLEANUP_SETTING`` is not overridden.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The first concurrent job sets the config and the last unsets it."""
    with _settings_lock:
        owns_setting = (
            spark in _writers or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _writers.append(spark)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            if owns_setting:
                _writers.remove(spark)
                if spark not in _writers:
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already has a limit configured.

    Spark's default 64 MB batches are held in multiple off-heap copies. The limit is read at
    execution time, so it must remain set.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, limiting the Arrow batch size for Python tasks."""
    text = col("text").cast("string").alias("text")
    return limit_arrow_batch_size(docs).select(*_document_key(), text)


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and pack all columns into a ``row`` struct to avoid name clashes."""
    return docs.select(*_document_key(), struct("*").alias("row"))


def _document_key() -> list[Column]:
    text_hash = xxhash64(col("text").cast("string"))
    return [col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")]


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY`` with null-safe equality, so documents with a null id still match."""
    renamed = results.withColumnsRenamed(
        {name: f"other_{name}" for name in DOCUMENT_KEY}
    )
    join_condition = [
        col(name).eqNullSafe(col(f"other_{name}")) for name in DOCUMENT_KEY
    ]
    return docs.join(renamed, join_condition, how).drop(
        *(f"other_{name}" for name in DOCUMENT_KEY)
    )


def get_num_partitions(total: int, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total``, at least one."""
    return max(1, -(-total // partition_size))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once per row however often it is used."""
    return transform(array(value), lambda x: func(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array literal. Using SQL takes one JVM call instead of one per value."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )


def search_sorted(boundaries: Sequence[int], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value``, using binary search."""
    boundary_array = long_array(boundaries)
    steps = array(*(lit(2**bit) for bit in range(len(boundaries).bit_length(), -1, -1)))

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
