"""Tests for corpus storage, versioned tables, run records and the shared scratch directory."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.builders import day, inject_task_failure, make_paper, papers, table
from tests.comparison import assert_same_rows, records, collect_sorted_tuples
from topicshelf import scratch
from topicshelf.errors import InvalidRequestError, TooLargeError
from topicshelf.execution import (
    broadcast_if_small,
    collect_with_limit,
    run_concurrently,
)
from topicshelf.sources.corpus import read_papers, list_replaced_tables, write_table
from topicshelf.sources.versioned import KeyedTable, VersionedTable


def test_csv_round_trips_and_overwrites_previous_output(spark, tmp_path):
    texts = [
        "a\rb",
        "\r\n",
        " a\t",
        '"',
        '\\"',
        "a\\",
        ",",
        "NA",
        "null",
        "#a",
        "\ufeff𝔽\x00",
        None,
    ]
    timestamp = day(0) + timedelta(microseconds=1)
    rows = [
        make_paper(n, id=text, title=text, doi=text, updated=timestamp)
        for n, text in enumerate(texts)
    ]
    write_table(papers(spark, [make_paper(99)]), tmp_path / "csv", "csv")
    write_table(
        papers(spark, [*rows, make_paper(50, title="")]), tmp_path / "csv", "csv"
    )
    expected = records(papers(spark, [*rows, make_paper(50, title=None)]))
    assert_same_rows(records(read_papers(spark, tmp_path / "csv")), expected)


def test_csv_corpus_allows_extra_and_reordered_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "my.note,published,title\nx,2024-01-01 00:00:00+00:00,T\n"
    )
    assert records(read_papers(spark, tmp_path / "one.csv")) == [
        {"title": "T", "published": day(0)}
    ]


@pytest.mark.parametrize("target", ["notes.txt", "."])
def test_write_table_refuses_to_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(InvalidRequestError):
        write_table(spark.range(1), tmp_path / target)
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_in_place_overwrite_preserves_previous_table(
    spark, tmp_path, file_format
):
    path = tmp_path / "corpus"
    papers_df = papers(spark, [make_paper(1), make_paper(2)])
    with pytest.raises(Exception, match="stopped"):
        write_table(
            inject_task_failure(papers_df.repartition(2), col("seq") > 1),
            path,
            file_format,
        )
    assert not path.exists()
    write_table(papers_df, path, file_format)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            inject_task_failure(read_papers(spark, path), col("seq") > 1),
            path,
            file_format,
        )
    write_table(read_papers(spark, path).filter("seq = 2"), path, file_format)
    assert collect_sorted_tuples(read_papers(spark, path), "seq") == [(2,)]
    (replaced_path,) = list_replaced_tables(spark, path)
    assert collect_sorted_tuples(read_papers(spark, replaced_path), "seq") == [
        (1,),
        (2,),
    ]


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "t", "id long")
    assert collect_sorted_tuples(versioned_table.read()) == []
    versioned_table.append(spark.range(2), 0)
    versioned_table.append(spark.range(9), 0)
    with pytest.raises(Exception, match="stopped"):
        versioned_table.replace(
            inject_task_failure(spark.range(10, 20), col("id") > 15), 1
        )
    assert collect_sorted_tuples(versioned_table.read()) == [(0,), (1,)]
    versioned_table.replace(spark.range(5, 6), 1)
    versioned_table.append(spark.range(7, 8), 2)
    assert collect_sorted_tuples(versioned_table.read()) == [(5,), (7,)]
    assert collect_sorted_tuples(
        versioned_table.read_folders(versioned_table.superseded())
    ) == [(0,), (1,)]


@pytest.mark.parametrize("compact_after", [1, 2, 9])
@pytest.mark.parametrize(
    ("lowest", "expected"),
    [
        ((), [("a", 6), ("b", 3), ("c", 1), ("d", 9)]),
        (["n"], [("a", 4), ("b", 2), ("c", 1), ("d", 8)]),
    ],
)
def test_keyed_table_merge_keeps_one_row_per_key(
    spark, tmp_path, compact_after, lowest, expected
):
    schema = "key string, n long"
    keyed_table = KeyedTable(
        spark, tmp_path / "t", schema, ["key"], lowest, compact_after
    )
    batches = [{"a": 5, "b": 2, "c": 1}, {"a": 4, "b": 3, "d": 8}, {"a": 6, "d": 9}]
    for version, rows in enumerate(batches):
        keyed_table.merge(table(spark, schema, rows.items()), version)
    assert collect_sorted_tuples(keyed_table.read()) == expected
    assert len(keyed_table.history.current()) <= compact_after


def test_small_merges_are_compacted_without_rewriting_large_base(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path / "t", "key long, n long", ["key"], ["n"])
    keyed_table.merge(spark.range(100_000).selectExpr("id AS key", "id AS n"), 0)
    (base,) = keyed_table.history.current()
    expected = {key: key for key in range(10)}
    for version in range(1, 41):
        key, n = version % 10, version * 7 % 11
        keyed_table.merge(table(spark, "key long, n long", [(key, n)]), version)
        expected[key] = min(expected[key], n)
    assert (
        keyed_table.history.current()[0] == base
        and len(keyed_table.history.current()) <= 16
    )
    assert (
        len(keyed_table.history.current()) + len(keyed_table.history.superseded()) == 41
    )
    assert (
        dict(collect_sorted_tuples(keyed_table.read().filter("key < 10"))) == expected
    )
    assert keyed_table.read().count() == 100_000


def test_scratch_scope_removes_only_its_own_tables(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch.scratch_scope(spark):
        run_concurrently(spark, [lambda: scratch.materialize(spark.range(3))] * 2)
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidRequestError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_defaults_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
    )
    assert scratch.get_shared_folder(session) == "file:/w/topicshelf-scratch"


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    small_df = scratch.materialize(spark.range(10))
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(TooLargeError):
        collect_with_limit(spark.range(4), "numbers", limit=3)
