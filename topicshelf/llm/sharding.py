"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A key maps to the next virtual node clockwise. If that node's shard is full, the key overflows to
the next shard with spare capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with
Bounded Loads", 2018). This bounds each shard's load, and adding a shard remaps few keys.

All keys in an arc follow the same probe sequence, so placement is planned from per-arc row counts,
a table the size of the ring. Each arc has two queues: rows with duplicate keys, which are placed
first to keep them co-located, and rows with unique keys, which fill the remaining capacity. Each
row then looks up its placement by its global rank across the queues.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    get,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm.frames import search_sorted, long_array, get_num_partitions, store

MAX_RING_NODES = 2**17
# Queues are ranked in window partitions (cells) of about this many rows, even for hot keys.
ROWS_PER_CELL = 500

# Lazy (shard, rank range) pairs. The consumer must deduct each allocation from the shard's
# remaining capacity before requesting the next.
Allocations = Iterator[tuple[int, range]]


@dataclass(frozen=True)
class Ring:
    """Hash ring configuration: shard count, virtual nodes per shard and load slack.

    ``slack`` is the fraction by which a shard may exceed the mean load. With zero slack, loads
    differ by at most one row. With positive slack, fewer keys overflow to another node.
    """

    shards: int = 16
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise InvalidRequestError(f"unusable settings: {self}")
        if self.shards * self.virtual_nodes > MAX_RING_NODES:
            raise InvalidRequestError(
                f"a ring has at most {MAX_RING_NODES} virtual nodes"
            )

    def nodes(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """Return the virtual node positions in clockwise order and each node's shard."""
        shard = expr(f"id DIV {self.virtual_nodes}")
        replica = col("id") % self.virtual_nodes
        node_ids = spark.range(self.shards * self.virtual_nodes, numPartitions=1)
        nodes = sorted(node_ids.select(xxhash64(shard, replica), shard).collect())
        return [position for position, _ in nodes], [shard_id for _, shard_id in nodes]

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity for a table of ``num_rows`` rows."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


class Placement(NamedTuple):
    """Maps consecutive ring ranks starting at ``first`` to ``shard``, starting at ``slot``."""

    first: int
    shard: int
    slot: int


def assign_shards(
    docs: DataFrame, ring: Ring = Ring(), key: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (contiguous from 0 within each shard).

    Every row is assigned regardless of its text, and null is a valid key. Rows with the same key
    are co-located unless their queue exceeds every shard's remaining capacity. Ties between rows
    with the same id and text are broken arbitrarily; otherwise the result is independent of input
    order and partitioning. ``docs`` is scanned several times, so it should be materialized. Empty
    input produces empty output.
    """
    positions, node_shards = ring.nodes(docs.sparkSession)
    queued_rows = _assign_queues(docs, key, positions)
    queue_counts = dict(queued_rows.groupBy("queue").count().collect())
    queue_sizes = [queue_counts.get(queue, 0) for queue in range(2 * len(positions))]
    plan = plan_placements(queue_sizes, node_shards, ring.capacities(sum(queue_sizes)))

    plan_index = search_sorted([placement.first for placement in plan], col("rank")) - 1
    shard = get(long_array([placement.shard for placement in plan]), "step").cast("int")
    offset = get(
        long_array([placement.slot - placement.first for placement in plan]), "step"
    )
    sharded_row = (
        col("row").withField("shard", shard).withField("slot", offset + col("rank"))
    )
    ranked = _with_ring_rank(queued_rows, queue_sizes).withColumn("step", plan_index)
    return ranked.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, ring: Ring = Ring(), key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard and sorted by slot across files."""
    assign_shards(docs, ring, key).orderBy("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def plan_placements(
    queue_sizes: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[Placement]:
    """Place duplicate-key queues (the first half of ``queue_sizes``), then unique-key queues."""
    queues = [range(*bounds) for bounds in pairwise([0, *accumulate(queue_sizes)])]
    duplicate_queues = queues[: len(node_shards)]
    unique_queues = queues[len(node_shards) :]
    free_slots, plan = list(capacities), []
    allocations = _allocate_whole_queues(
        duplicate_queues, node_shards, free_slots
    ), _allocate_with_spillover(unique_queues, node_shards, free_slots)
    for shard, ranks in chain(*allocations):
        plan.append(
            Placement(ranks.start, shard, capacities[shard] - free_slots[shard])
        )
        free_slots[shard] -= len(ranks)
    return sorted(plan)


def _allocate_whole_queues(
    queues: Sequence[range], node_shards: Sequence[int], free_slots: Sequence[int]
) -> Allocations:
    """Allocate each queue, largest first, to the first shard clockwise that can hold all of it.

    A queue is split only if no shard has enough free slots.
    """
    for node, ranks in sorted(enumerate(queues), key=lambda queue: -len(queue[1])):
        while ranks:
            required_slots = min(len(ranks), max(free_slots))
            while free_slots[node_shards[node]] < required_slots:
                node = (node + 1) % len(node_shards)
            yield node_shards[node], ranks[:required_slots]
            ranks = ranks[required_slots:]


def _allocate_with_spillover(
    queues: Sequence[range], node_shards: Sequence[int], free_slots: Sequence[int]
) -> Allocations:
    """Allocate rows to free slots, advancing each queue's overflow one node clockwise per round.

    An oversubscribed shard accepts the same fraction of rows from each of its nodes, which spreads
    its overflow across many successors.
    """
    pending = {node: ranks for node, ranks in enumerate(queues) if ranks}
    while pending:
        queues_by_shard = defaultdict(dict)
        for node, ranks in pending.items():
            queues_by_shard[node_shards[node]][node] = ranks
        pending = {}
        for shard, shard_queues in queues_by_shard.items():
            num_requested = sum(map(len, shard_queues.values()))
            for node, ranks in shard_queues.items():
                num_allocated = min(
                    len(ranks), len(ranks) * free_slots[shard] // num_requested
                )
                if num_allocated:
                    yield shard, ranks[:num_allocated]
                if num_allocated < len(ranks):
                    pending[(node + 1) % len(node_shards)] = ranks[num_allocated:]
                num_requested -= len(ranks)


def _assign_queues(docs: DataFrame, key: str, positions: Sequence[int]) -> DataFrame:
    """Assign each ``row`` a ``queue`` and a sort hash, ``draw``.

    The sort hash is derived from the key, except for hot keys, which use a per-row hash.
    """
    rows = docs.select(
        xxhash64(key).alias("position"),
        xxhash64("text", "doc_id").alias("own_draw"),
        struct("*").alias("row"),
    )
    duplicate_keys = store(rows.groupBy("position").count().filter("count > 1"))
    arc = search_sorted(positions, col("position")) % len(positions)
    is_hot_key = col("count") > ROWS_PER_CELL
    sort_hash = when(is_hot_key, col("own_draw")).otherwise(xxhash64("position"))
    return rows.join(broadcast_if_small(duplicate_keys), "position", "left").select(
        (arc + when(col("count").isNull(), len(positions)).otherwise(0)).alias("queue"),
        shiftrightunsigned(sort_hash, 1).alias("draw"),
        "own_draw",
        "row",
    )


def _with_ring_rank(queued_rows: DataFrame, queue_sizes: Sequence[int]) -> DataFrame:
    """Add ``rank``, a zero-based global row number ordered by ``queue`` and then ``draw``."""
    cell_widths = long_array(
        [(2**63 - 1) // get_num_partitions(size, ROWS_PER_CELL) for size in queue_sizes]
    )
    cell = call_function("div", col("draw"), get(cell_widths, "queue"))
    rows_with_cell = queued_rows.withColumn("cell", cell)
    queue_offset = get(long_array([0, *accumulate(queue_sizes)]), col("queue"))
    cell_offset = F.sum("count").over(
        Window.partitionBy("queue").orderBy("cell")
    ) - col("count")
    cell_sizes = rows_with_cell.groupBy("queue", "cell").count()
    offsets = store(
        cell_sizes.select("queue", "cell", (queue_offset + cell_offset).alias("offset"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("queue", "cell").orderBy("draw", "own_draw")
    )
    return (
        rows_with_cell.withColumn("in_cell", rank_in_cell)
        .join(broadcast_if_small(offsets), ["queue", "cell"])
        .withColumn("rank", col("offset") + col("in_cell") - 1)
    )
