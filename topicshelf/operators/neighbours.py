"""Approximate nearest-neighbour search over papers, without an all-pairs comparison.

Papers are sorted by locality-sensitive keys and split into fixed-size blocks, so neither a common
word nor a large group of duplicates can cause skew. Within a block, neighbours are selected by
exact cosine similarity. Each extra ordering adds candidates and can only improve the result.

The number of orderings is determined empirically: exact neighbours are computed once for a sample
of papers, and orderings are added until the results for that sample reach the target quality.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    exists,
    expr,
    least,
    lit,
    unwrap_udt,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError, NotConvergedError
from topicshelf.execution import create_local_df
from topicshelf.functions import vectors
from topicshelf.functions.geometry import MAX_CENTRE_WEIGHTS, validate_centres_size
from topicshelf.functions.similarity import (
    NEIGHBOURS_SCHEMA,
    SORT_KEYS_SCHEMA,
    find_top_k_neighbours,
    best_in_partition,
    sort_keys,
)
from topicshelf.operators.features import l2_normalize
from topicshelf.operators.ranking import number_rows, top_per_group
from topicshelf.scratch import materialize

INITIAL_ORDERINGS = 4
# The last block includes the remainder, so its similarity matrix can take up to
# 4 * 8 * MAX_BLOCK_SIZE**2 bytes.
MAX_BLOCK_SIZE = 2000
_EPSILON = 1e-9


@dataclass(frozen=True)
class NeighbourSettings:
    """Search settings, including the neighbours per paper (``picks``) and the target quality.

    ``quality`` is the ratio of the approximate neighbours' total similarity to that of the exact
    neighbours, measured on up to ``probes`` papers sampled by hash. Larger blocks need fewer
    orderings but more work per ordering. The search fails if it cannot reach the target within
    ``max_orders`` orderings.
    """

    picks: int = 5
    quality: float = 0.95
    block_size: int = 500
    probes: int = 1000
    max_orders: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.picks < self.block_size <= MAX_BLOCK_SIZE:
            raise InvalidRequestError(
                f"block_size must lie between picks and {MAX_BLOCK_SIZE}"
            )
        if not 0 <= self.quality <= 1 or self.probes < 1 or self.max_orders < 1:
            raise InvalidRequestError(f"unusable settings: {self}")


@dataclass(frozen=True)
class Neighbours:
    """The neighbours found (``picks``), their ``quality`` and the number of orderings used."""

    picks: DataFrame
    quality: float
    orders: int


def nearest_neighbours(
    papers: DataFrame, dimension: int, settings: NeighbourSettings = NeighbourSettings()
) -> Neighbours:
    """Find neighbours for ``papers (seq, features)`` as ``(seq, related_seq, similarity, rank)``.

    Papers with a zero vector are excluded. Every other paper gets ``settings.picks`` distinct
    neighbours, or all available if fewer, ranked by descending cosine similarity and then by
    ``related_seq``. The result does not depend on the input partitioning.
    """
    validate_centres_size(1, dimension)
    is_nonzero = exists(vectors.weights("features"), lambda weight: weight != 0)
    normalized_df = l2_normalize(papers.select("seq", "features").filter(is_nonzero))
    unit_df = materialize(
        normalized_df.select("seq", unwrap_udt("features").alias("vector"))
    )
    top_k = _rank_neighbours(
        create_local_df(papers.sparkSession, [], NEIGHBOURS_SCHEMA), settings
    )
    count = unit_df.count()
    if count < 2:
        return Neighbours(top_k, 1.0, 0)

    num_blocks = max(1, count // settings.block_size)
    orders = 0
    sample = _EvaluationSample(
        unit_df, min(settings.probes, MAX_CENTRE_WEIGHTS // dimension), settings
    )
    while orders < settings.max_orders:
        next_orders = range(
            orders,
            min(orders + max(INITIAL_ORDERINGS, orders // 2), settings.max_orders),
        )
        candidates = _find_neighbours_in_blocks(
            unit_df, next_orders, num_blocks, dimension, settings
        )
        top_k = materialize(
            _rank_neighbours(top_k.drop("rank").union(candidates), settings)
        )
        quality = sample.quality_of(top_k)
        orders = next_orders.stop
        if quality >= settings.quality - _EPSILON:
            return Neighbours(top_k, quality, orders)
    raise NotConvergedError(
        f"{orders} orders reach a quality of {quality:.3f}; use larger blocks"
    )


class _EvaluationSample:
    """A bounded sample of papers and the total similarity of their exact nearest neighbours."""

    def __init__(
        self, unit_df: DataFrame, size: int, settings: NeighbourSettings
    ) -> None:
        self._sample = materialize(unit_df.orderBy(xxhash64("seq"), "seq").limit(size))
        queries = pa.concat_batches(self._sample.toArrow().to_batches())
        search_partition = partial(
            best_in_partition, askers=queries, picks=settings.picks
        )
        candidates = unit_df.mapInArrow(search_partition, NEIGHBOURS_SCHEMA)
        self._best = _total_similarity(
            top_per_group(candidates, ["seq"], [desc("similarity")], settings.picks)
        )

    def quality_of(self, picks: DataFrame) -> float:
        sample_total = _total_similarity(
            picks.join(broadcast(self._sample), "seq", "left_semi")
        )
        return sample_total / self._best if self._best > 0 else 1.0


def _total_similarity(picks: DataFrame) -> float:
    return picks.agg(F.sum("similarity")).first()[0]


def _find_neighbours_in_blocks(
    unit_df: DataFrame,
    orders: range,
    num_blocks: int,
    dimension: int,
    settings: NeighbourSettings,
) -> DataFrame:
    """Find the top neighbours within each block of each ordering.

    Only the keys are sorted; the vectors are joined in after blocks are assigned.
    """
    k = settings.picks

    def search_block(block: pa.Table) -> pa.Table:
        batch = pa.concat_batches(block.to_batches())
        return pa.table(find_top_k_neighbours(batch, batch, k))

    keys = unit_df.mapInArrow(
        partial(sort_keys, orders=orders, dimension=dimension), SORT_KEYS_SCHEMA
    )
    numbered = number_rows(
        materialize(keys), ["order"], ["key", xxhash64("seq", "order"), "seq"]
    )
    block_id = least(
        expr(f"(position - 1) DIV {settings.block_size}"), lit(num_blocks - 1)
    )
    return (
        numbered.select("seq", "order", block_id.alias("block"))
        .join(unit_df, "seq")
        .groupBy("order", "block")
        .applyInArrow(search_block, NEIGHBOURS_SCHEMA)
    )


def _rank_neighbours(picks: DataFrame, settings: NeighbourSettings) -> DataFrame:
    """Deduplicate candidate pairs and keep the top neighbours for each paper.

    A paper has at most a few candidates per ordering, so both steps can share one shuffle.
    """
    pairs = picks.repartition("seq").groupBy("seq", "related_seq")
    deduped_df = pairs.agg(F.max("similarity").alias("similarity"))
    return top_per_group(
        deduped_df, ["seq"], [desc("similarity"), "related_seq"], settings.picks
    )
