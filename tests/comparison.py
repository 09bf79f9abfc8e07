"""Helpers for order-independent result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from topicshelf.sources.schemas import TABLE_SCHEMAS


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that values, column names and column order match, ignoring row order."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"{found} instead of {wanted}"


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_values_match, found.values(), wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def _sort_key(value: Any) -> tuple:
    if value is None:
        return ()
    if isinstance(value, dict):
        # Compare floats last because they may differ by rounding error.
        value = sorted(
            value.values(), key=lambda item: isinstance(item, float) or item is None
        )
        return tuple(repr(_sort_key(item)) for item in value)
    if isinstance(value, (list, tuple)):
        return tuple(map(_sort_key, value))
    if isinstance(value, datetime):
        return (value.timestamp(),)
    return (round(value, 6) if isinstance(value, float) else value,)
