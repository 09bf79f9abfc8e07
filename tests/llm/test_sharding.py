"""Tests for consistent-hash sharding: load balance, ring order and key movement on resharding."""

from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    spark_hash,
    stored_rows,
    with_clashing_columns,
)
from topicshelf.errors import InvalidRequestError
from topicshelf.llm import queries, sharding
from topicshelf.llm.sharding import Ring, assign_shards, write_shards


def numbered(spark, num_rows, num_partitions=3):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS doc_id", "'t' AS text"
    )


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    loads = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(loads) - min(loads) <= 1


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_balanced_and_contiguous(sharded_df, 16)
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(sharded_df, "doc_id", "size") == sorted(
        (i, len(t.encode()) + 1) for i, t in rows
    )
    shard_by_doc_id = dict(collect_sorted_tuples(sharded_df, "doc_id", "shard"))
    assert len({(text, shard_by_doc_id[i]) for i, text in rows}) == len(
        {text for _, text in rows}
    )


def test_keys_skip_only_full_shards(spark):
    ring = Ring(shards=7, virtual_nodes=4, slack=0.1)
    positions, owners = ring.nodes(spark)
    sharded_df = assign_shards(numbered(spark, 2000), ring)
    assignments = collect_sorted_tuples(sharded_df.select(xxhash64("doc_id"), "shard"))
    loads = Counter(shard for _, shard in assignments)
    capacity = ring.capacities(2000)[0]
    assert max(loads.values()) == capacity > min(loads.values())
    for position, shard in assignments:
        start_node = bisect_right(positions, position)
        probe_order = owners[start_node:] + owners[:start_node]
        assert all(
            loads[skipped] == capacity
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_assignments_match_reference_ring_traversal(spark):
    ring = sorted(
        (spark_hash(shard, replica), shard)
        for shard in range(5)
        for replica in range(3)
    )
    keys_by_node = defaultdict(list)
    free_slots = [81, 81, 81, 80, 80]
    expected = {}
    for key in sorted(range(403), key=lambda key: spark_hash(spark_hash(key)) % 2**64):
        keys_by_node[
            sum(position <= spark_hash(key) for position, _ in ring) % 15
        ].append(key)
    pending = sorted(keys_by_node.items())
    while pending:
        queues_by_shard = defaultdict(list)
        for node, keys in pending:
            queues_by_shard[ring[node][1]].append((node, keys))
        pending = []
        for shard, queues in queues_by_shard.items():
            for i, (node, keys) in enumerate(queues):
                quota = (
                    len(keys)
                    * free_slots[shard]
                    // sum(len(queued_keys) for _, queued_keys in queues[i:])
                )
                for key in keys[:quota]:
                    expected[key], free_slots[shard] = shard, free_slots[shard] - 1
                if keys[quota:]:
                    pending.append(((node + 1) % 15, keys[quota:]))
    sharded_df = assign_shards(numbered(spark, 403), Ring(shards=5, virtual_nodes=3))
    assert dict(collect_sorted_tuples(sharded_df, "doc_id", "shard")) == expected


def test_adding_shard_reassigns_few_keys(spark):
    docs_df = numbered(spark, 20_000)
    before, after = (
        collect_sorted_tuples(assign_shards(docs_df, Ring(n)), "doc_id", "shard")
        for n in (16, 17)
    )
    assert 1 / 18 < len(set(after) - set(before)) / 20_000 < 2 / 17


def test_assignments_are_independent_of_partitioning_and_cell_size(spark, monkeypatch):
    ring = Ring(shards=3, virtual_nodes=2)
    expected = collect_sorted_tuples(assign_shards(numbered(spark, 999, 1), ring))
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 10)
    assert (
        collect_sorted_tuples(assign_shards(numbered(spark, 999, 7), ring)) == expected
    )


def test_handles_edge_case_rows_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 10)
    rows = [(None, None), (None, ""), (1, "x"), (1, "x"), (2, prose(1, 100_000))]
    rows += [(i, "text", None, "hot") for i in range(10, 100)]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(docs_df, Ring(shards=4), key="source")
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert_balanced_and_contiguous(sharded_df, 4)
    assert (
        len(set(collect_sorted_tuples(sharded_df.filter("source IS NULL"), "shard")))
        == 1
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(assign_shards(numbered(spark, 3)), 16)
    assert records(assign_shards(documents(spark, []))) == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    docs_df = numbered(spark, 50)
    ring = Ring(shards=2)
    write_shards(docs_df, str(tmp_path / "out"), ring)
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(
        stored_df, "doc_id", "text", "shard", "slot"
    ) == collect_sorted_tuples(assign_shards(docs_df, ring))


def test_rejects_oversized_ring():
    with pytest.raises(InvalidRequestError):
        Ring(shards=10**6)
