"""Euclidean K-means on a ``features`` column: seeded fits and warm starts from given centres."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unwrap_udt

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import (
    collect_with_limit,
    is_empty,
    create_local_df,
    run_concurrently,
)
from topicshelf.functions import geometry
from topicshelf.functions.geometry import MAX_CENTRE_WEIGHTS, Centres, make_centres

CENTRES_SCHEMA = "cluster int, centre array<double>"
# Distances to a cluster mean below this threshold are reported as 0.
NEGLIGIBLE_DISTANCE = 1e-4
# Initialization modes. Normalized text vectors are roughly equidistant, so distance-based
# initialization has no benefit on them and tends to produce singleton clusters.
SEED_BY_DISTANCE = "k-means||"
SEED_AT_RANDOM = "random"
# Below this many vectors per core, the overhead between jobs dominates a fit's runtime.
_BUSY_VECTORS_PER_CORE = 20_000


@dataclass(frozen=True)
class KMeansSettings:
    """Settings for a K-means fit.

    A fit stops once no centre moves more than ``tolerance``, or after ``max_iterations``.

    MLlib samples initial centres per partition, so a seeded fit repartitions the vectors by key,
    using one partition per ``vectors_per_partition`` and at least ``min_partitions``. The result
    depends on these settings, but not on the file layout or the number of cores.
    """

    k: int = 5
    seed: int = 123
    max_iterations: int = 50
    tolerance: float = 1e-4
    seeding: str = SEED_BY_DISTANCE
    min_partitions: int = 8
    vectors_per_partition: int = 100_000

    def __post_init__(self) -> None:
        if self.k < 2:
            raise InvalidRequestError("k must be at least 2")
        if (
            min(self.max_iterations, self.min_partitions, self.vectors_per_partition)
            < 1
        ):
            raise InvalidRequestError(
                "the iteration limit and partition sizes must be positive"
            )


@dataclass(frozen=True)
class KMeansFit:
    """The state of a fit: its centres, its iteration count and whether it has finished."""

    centres: Centres
    iterations: int = 0
    is_final: bool = False


@dataclass(frozen=True, eq=False)
class MemberTotals:
    """Aggregates over the vectors assigned to each centre."""

    vector_sums: np.ndarray
    sizes: np.ndarray
    squared_norms: np.ndarray
    costs: np.ndarray


@contextmanager
def laid_out(
    vectors: DataFrame, settings: KMeansSettings, key: str = "seq"
) -> Iterator[DataFrame]:
    """Yield ``features`` deterministically partitioned and persisted to disk within the context.

    MLlib evaluates its input plan three times, including the shuffle. Within the context, all fits
    with the same vectors and partitioning reuse the persisted copy and share a single shuffle.
    """
    partitions = max(
        settings.min_partitions, -(-vectors.count() // settings.vectors_per_partition)
    )
    keyed = (
        vectors.select(key, "features")
        .repartition(partitions, key)
        .sortWithinPartitions(key)
    )
    owns_cache = keyed.storageLevel == StorageLevel.NONE
    try:
        if owns_cache:
            keyed.persist(StorageLevel.DISK_ONLY).count()
        # MLlib treats a projection as uncached, so it caches its own decoded vectors to iterate on.
        yield keyed.select("features")
    finally:
        if owns_cache:
            keyed.unpersist()


def fit_kmeans(
    vectors: DataFrame, dimension: int, settings: KMeansSettings, key: str = "seq"
) -> KMeansFit:
    """Fit ``k`` centres with MLlib, or one per distinct vector if fewer. ``key`` must be unique."""
    geometry.validate_centres_size(settings.k, dimension)
    if is_empty(vectors):
        return KMeansFit(make_centres([], dimension), is_final=True)
    estimator = KMeans(
        k=settings.k,
        seed=settings.seed,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        initMode=settings.seeding,
        solver="row",
    )
    with laid_out(vectors, settings, key) as points:
        model = estimator.fit(points)
        centres = model.clusterCenters()
        if len(centres) < settings.k:
            # Initialization sampled duplicates or only a few distant outliers. Retry with k steps
            # to find the remaining centres.
            model = estimator.setParams(
                initMode=SEED_BY_DISTANCE, initSteps=settings.k
            ).fit(points)
            centres = model.clusterCenters()
    return KMeansFit(
        make_centres(enumerate(centres), dimension), model.summary.numIter, True
    )


def fit_kmeans_models(
    vectors: DataFrame, dimension: int, settings: Iterable[KMeansSettings]
) -> list[KMeansFit]:
    """Fit one model per entry in ``settings``. Fits with the same partitioning share one shuffle.

    Every fit caches its own copy of the vectors, so fits run concurrently only when a single fit
    would leave cores idle.
    """
    spark, settings = vectors.sparkSession, list(settings)
    for config in settings:
        geometry.validate_centres_size(config.k, dimension)
    is_saturated = (
        vectors.count()
        >= _BUSY_VECTORS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    fit_tasks = [partial(fit_kmeans, vectors, dimension, config) for config in settings]
    with ExitStack() as stack:
        for config in settings:
            stack.enter_context(laid_out(vectors, config))
        return (
            [fit() for fit in fit_tasks]
            if is_saturated
            else run_concurrently(spark, fit_tasks)
        )


def refine_centres(
    vectors: DataFrame, start: KMeansFit, settings: KMeansSettings
) -> Iterator[KMeansFit]:
    """Run Lloyd's algorithm from the given centres, yielding the state after each iteration.

    MLlib's DataFrame API does not support warm starts. Iterations are deterministic, so resuming
    from any yielded state gives the same final centres. Centres of empty clusters are unchanged.
    """
    # Cache the vectors as packed binary batches to avoid decoding each value on every iteration.
    packed = (
        _unwrap_vectors(vectors)
        .mapInArrow(geometry.pack_batches, "packed binary")
        .persist()
    )
    try:
        fit = start
        while not fit.is_final:
            (totals,) = _sum_members(packed, [fit.centres])
            new_centres = move_centres(fit.centres, totals)
            max_shift = np.linalg.norm(
                new_centres.weights - fit.centres.weights, axis=1
            ).max()
            iteration = fit.iterations + 1
            is_final = (
                bool(max_shift <= settings.tolerance)
                or iteration >= settings.max_iterations
            )
            fit = KMeansFit(new_centres, iteration, is_final)
            yield fit
    finally:
        packed.unpersist()


def run_to_convergence(
    vectors: DataFrame, start: Centres, settings: KMeansSettings
) -> KMeansFit:
    """Run ``refine_centres`` to completion and return the final state."""
    return deque(refine_centres(vectors, KMeansFit(start), settings), maxlen=1).pop()


def member_totals(
    vectors: DataFrame, centre_sets: Sequence[Centres]
) -> list[MemberTotals]:
    """Compute totals for every set of centres in one scan, shuffling only partial sums."""
    return _sum_members(_unwrap_vectors(vectors), centre_sets)


def move_centres(
    centres: Centres, totals: MemberTotals, inertia: np.ndarray | None = None
) -> Centres:
    """Update each centre to the mean of its members and its old value weighted by ``inertia``."""
    prior = np.zeros((len(centres), 1)) if inertia is None else inertia[:, None]
    sizes = totals.sizes[:, None]
    means = centres.weights.copy()
    np.divide(
        totals.vector_sums + prior * centres.weights,
        sizes + prior,
        out=means,
        where=sizes > 0,
    )
    return Centres(centres.clusters, means)


def assign_clusters(
    vectors: DataFrame, centres: Centres, zero_below: float = 0.0
) -> DataFrame:
    """Add each vector's nearest ``cluster`` and its ``distance_to_center``, without a shuffle."""
    nearest = geometry.nearest_centre("features", centres, zero_below)
    output_cols = {
        "cluster": col("_nearest.cluster").cast("int"),
        "distance_to_center": col("_nearest.distance"),
    }
    return (
        vectors.withColumn("_nearest", nearest)
        .withColumns(output_cols)
        .drop("_nearest")
    )


def read_centre_sets(table: DataFrame, dimension: int) -> dict[int, Centres]:
    """Load centres by ``k`` from a ``(k, cluster, centre)`` table, checking size and dimensions."""
    df = table.select("k", "cluster", "centre")
    centres_by_k = defaultdict(list)
    for k, cluster, centre in collect_with_limit(
        df, "centres", MAX_CENTRE_WEIGHTS // dimension
    ):
        centres_by_k[k].append((cluster, centre))
    return {k: make_centres(centres_by_k[k], dimension) for k in sorted(centres_by_k)}


def read_centre_set(table: DataFrame, k: int, dimension: int) -> Centres:
    """Load the centres for one ``k`` from a ``(k, cluster, centre)`` table."""
    centre_sets = read_centre_sets(table.filter(col("k") == k), dimension)
    if not centre_sets:
        raise InvalidRequestError(f"there is no set of centres for k = {k}")
    return centre_sets[k]


def centre_rows(centres: Centres) -> list[dict[str, Any]]:
    """Convert the centres to rows matching ``CENTRES_SCHEMA``."""
    pairs = zip(centres.clusters.tolist(), centres.weights)
    return [{"cluster": cluster, "centre": centre} for cluster, centre in pairs]


def describe_centres(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Return each centre with its cluster's ``size`` and ``cost``, both 0 for an empty cluster."""
    stats_df = (
        assign_clusters(vectors, centres)
        .groupBy("cluster")
        .agg(
            count("*").alias("size"),
            F.sum(col("distance_to_center") ** 2).alias("cost"),
        )
    )
    centres_df = create_local_df(
        vectors.sparkSession, centre_rows(centres), CENTRES_SCHEMA
    )
    return centres_df.join(stats_df, "cluster", "left").fillna(0, ["size", "cost"])


def _unwrap_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(unwrap_udt("features").alias("features"))


def _sum_members(df: DataFrame, centre_sets: Sequence[Centres]) -> list[MemberTotals]:
    set_sizes = [len(centres) for centres in centre_sets]
    dimension = centre_sets[0].dimension
    geometry.validate_centres_size(sum(set_sizes), dimension)
    sum_partition = partial(geometry.sum_members, centre_sets)
    partial_sums_df = df.mapInArrow(sum_partition, "cell long, total double")
    cells = partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    stacked = np.zeros((sum(set_sizes), dimension + geometry.EXTRA_TOTALS))
    stacked.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    matrices = np.split(stacked, np.cumsum(set_sizes)[:-1])
    return [
        MemberTotals(matrix[:, :dimension], *matrix[:, dimension:].T)
        for matrix in matrices
    ]
