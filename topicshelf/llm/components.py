"""Distributed connected components for graphs of any size.

Each task first contracts a bounded partition of the edges. Components that span partitions are
merged by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which never collect a node's full adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least

from topicshelf.execution import is_empty
from topicshelf.llm.frames import get_num_partitions, store

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum id.

    ``links`` is a materialized edge list with two id columns. Edges are undirected and may be
    duplicated.
    """
    partitioned = links.toDF("node", "root").repartition(
        get_num_partitions(links.count(), links_per_task)
    )
    edges = store(partitioned.mapInArrow(_contract_edges, "node long, root long"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def map_ids_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the root of its component."""
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        root_pairs = root[src], root[dst]
        np.minimum.at(root, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while (root != root[root]).any():
            root = root[root]
    non_root = nodes[root] != nodes
    yield pa.record_batch({"node": nodes[non_root], "root": nodes[root][non_root]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    node_stats = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return is_empty(node_stats.filter("degree > 1 AND smallest < centre"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_id = F.min(least("centre", "neighbour")).alias("smallest")
    min_neighbours = store(
        _symmetrize_edges(edges).groupBy(col("centre").alias("root")).agg(min_id)
    )
    return store(
        edges.join(min_neighbours, "root").select("node", col("smallest").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    rewired = (
        edges.join(min_neighbours, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return store(min_neighbours.union(rewired).toDF("node", "root").distinct())
