"""Tests that queries match their equivalent SQL in DuckDB, including on edge-case documents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, records
from topicshelf.llm import queries, queries_sql

EDGE_CASE_TEXTS = [None, "", " \n", "Two words", "TWO\twords", "Éa, b!"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.top_collocations, queries_sql.TOP_COLLOCATIONS_SQL),
    ],
    ids=["near_duplicate_components", "benchmark_overlap", "top_collocations"],
)
def test_query_matches_equivalent_sql(spark, sample_dir, tmp_path, query, sql):
    with duckdb.connect() as connection:
        for table_name, id_column in (
            ("documents", "doc_id"),
            ("benchmark", "item_id"),
        ):
            sample_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
            edge_case_rows = [
                {id_column: -i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS, 1)
            ]
            table = pa.concat_tables(
                [
                    sample_table,
                    pa.Table.from_pylist(edge_case_rows, sample_table.schema),
                ]
            )
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
            connection.register(table_name, table)
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(records(query(spark, str(tmp_path))), expected)
