"""Read and write paper tables: Parquet for large-scale processing, CSV for interchange."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from topicshelf import files
from topicshelf.compression import parquet_writer
from topicshelf.errors import (
    InvalidRequestError,
    MissingDataError,
    UnreadableCorpusError,
)
from topicshelf.functions.times import parse_instant
from topicshelf.sources import csv_files, schemas
from topicshelf.sources.csv_splits import read_csv_records

# By default, Spark escapes with backslashes, trims fields and truncates timestamps to milliseconds.
_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        # Multiline CSV files are not splittable, so each must be small enough for one task.
        "maxRecordsPerFile": 200_000,
    },
}
_SPARK_OUTPUT_NAMES = "{part-*,*=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"
_READ_FAILURES = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
)


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing any existing table, even if ``df`` reads from it.

    Data is written to a sibling staging path and moved into place when complete, so a failed write
    leaves the target unchanged. The previous table is kept as a backup; see
    ``list_replaced_tables``. A path containing anything other than Spark output is rejected.
    """
    spark = df.sparkSession
    if file_format not in _WRITE_OPTIONS:
        raise InvalidRequestError(f"format must be one of {', '.join(_WRITE_OPTIONS)}")
    if _has_non_spark_files(spark, path):
        raise InvalidRequestError(f"{path} holds files that are not an earlier table")
    write_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging_path = _sibling_path(spark, path, f"pending-{write_id}")
    writer = parquet_writer(df) if file_format == "parquet" else df.write
    writer.save(
        staging_path,
        file_format,
        partitionBy=partition_by,
        **_WRITE_OPTIONS[file_format],
    )
    if files.exists(spark, path):
        files.move(spark, path, _sibling_path(spark, path, f"replaced-{write_id}"))
    files.move(spark, staging_path, path)
    spark.catalog.refreshByPath(str(path))


def list_replaced_tables(spark: SparkSession, path: str) -> Iterator[str]:
    """List previous versions of the table at ``path``, newest first. They are no longer read."""
    return files.glob_descending(spark, _sibling_path(spark, path, "replaced-*"))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written table."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def read_papers(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("seq", *schemas.PAPER_COLUMNS),
    required: Sequence[str] = (),
) -> DataFrame:
    """Read the ``columns`` present in a Parquet or CSV table, using their declared types.

    A single CSV file is split across tasks. CSV files in a folder are each read by one task and
    must share the same header; use the ``csv_files`` module for files with different headers.
    """
    path = str(path)
    if not files.exists(spark, path):
        raise MissingDataError(f"no papers are stored at {path}")
    read = _read_parquet if _is_parquet(spark, path) else _read_csv
    with reporting_unreadable(path):
        papers = read(spark, path, columns)
    missing_columns = [name for name in required if name not in papers.columns]
    if missing_columns:
        raise UnreadableCorpusError(
            f"the papers at {path} lack: {', '.join(missing_columns)}"
        )
    return papers


@contextmanager
def reporting_unreadable(path: str) -> Iterator[None]:
    """Re-raise Spark file read errors inside the block as ``UnreadableCorpusError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if any(condition in str(error) for condition in _READ_FAILURES):
            raise UnreadableCorpusError(
                f"the papers at {path} cannot be read"
            ) from error
        raise


def _read_parquet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    df = spark.read.parquet(path)
    available_columns = [name for name in columns if name in df.columns]
    if not available_columns:
        return df.select()
    return (
        spark.read.schema(schemas.paper_schema(available_columns))
        .parquet(path)
        .select(*available_columns)
    )


def _read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    is_file = files.is_file(spark, path)
    raw_df = (
        _read_csv_file(spark, path, columns)
        if is_file
        else _read_csv_parts(spark, path)
    )
    return raw_df.select(
        *(
            _cast_to_declared_type(name).alias(name)
            for name in columns
            if name in raw_df.columns
        )
    )


def _read_csv_file(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    validation_results, records = csv_files.inspect_records(
        read_csv_records(spark, path)
    )
    header, problem = validation_results.select("header", "problem").first() or (
        [],
        None,
    )
    if problem:
        raise UnreadableCorpusError(f"the papers at {path} cannot be read: {problem}")
    available_columns = (name for name in columns if name in header)
    return records.select(
        *(
            csv_files.field_at(header.index(name)).alias(name)
            for name in available_columns
        )
    )


def _read_csv_parts(spark: SparkSession, path: str) -> DataFrame:
    # CSV schemas are applied by position, so the field order must match the header.
    header = spark.read.options(**_CSV_READ_OPTIONS).csv(path).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return spark.read.options(**_CSV_READ_OPTIONS).schema(string_schema).csv(path)


def _cast_to_declared_type(name: str) -> Column:
    data_type = schemas.column_type(name)
    return (
        parse_instant(col(name))
        if data_type == "timestamp"
        else col(name).try_cast(data_type)
    )


def _count_matching_files(spark: SparkSession, folder: str, pattern: str) -> int:
    return files.count_glob_matches(spark, files.join(folder, pattern))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    patterns = ("*.parquet", "*=*/*.parquet")
    return path.endswith(".parquet") or any(
        _count_matching_files(spark, path, pattern) for pattern in patterns
    )


def _has_non_spark_files(spark: SparkSession, path: str) -> bool:
    if not files.exists(spark, path):
        return False
    spark_file_count = _count_matching_files(spark, path, _SPARK_OUTPUT_NAMES)
    return (
        files.is_file(spark, path)
        or _count_matching_files(spark, path, "*") > spark_file_count
    )


def _sibling_path(spark: SparkSession, path: str, suffix: str) -> str:
    return f"{files.qualify_path(spark, path)}.{suffix}"
