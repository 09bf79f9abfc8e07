"""Materialize intermediate tables in the cluster's shared storage.

Reused results are written once as Parquet. Unlike cached data, they survive executor loss, support
column pruning in later steps, and give the planner accurate size statistics for broadcast
decisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from topicshelf import files
from topicshelf.compression import parquet_writer
from topicshelf.errors import InvalidRequestError
from topicshelf.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to the warehouse in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InvalidRequestError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    return files.join(spark.conf.get("spark.sql.warehouse.dir"), "topicshelf-scratch")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active ``scratch_scope``, or else the shared folder."""
    parent = _scope_folder.get() or get_shared_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    parquet_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary folder that is deleted on exit.

    DataFrames built inside the block must not be used after it exits.
    """
    temp_folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(temp_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = files.resolve_path(spark, temp_folder)
        file_system.delete(path, True)
