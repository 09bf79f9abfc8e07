"""Check every query that has a SQL equivalent against that SQL's result in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.comparison import assert_same_rows, run_sql
from topicshelf import queries


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(module_info.name)
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in vars(query_module).items():
                sql = getattr(sql_module, f"{name.upper()}_SQL", None)
                if sql and query.__module__ == query_module.__name__:
                    yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(
    ("result", "sql"), list(discover_sql_queries()), indirect=["result"]
)
def test_query_matches_reference_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert expected
    assert_same_rows(result.to_pylist(), expected)
