"""Skew-safe ranking within groups: a large group is never shuffled to a single task.

Every ``order`` must uniquely order the rows of a group, or leave ties only between identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from topicshelf.execution import broadcast_if_small
from topicshelf.scratch import materialize

Order = Sequence[Column | str]

# Up to this rank, Spark pushes a window's limit down to each task before the shuffle.
MAX_PUSHED_RANK = 1000
# Up to this many rows, sorting in a single task is faster than a distributed sort.
MAX_ROWS_IN_ONE_TASK = 50_000


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row per group."""
    return top_per_group(rows, keys, order, 1, "_first").drop("_first")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per group, or overall if ``keys`` is empty, ranked from 1."""
    if limit > MAX_PUSHED_RANK:
        numbered_df = number_rows(materialize(rows), keys, order, rank).filter(
            col(rank) <= limit
        )
        return numbered_df.withColumn(rank, col(rank).cast("int"))
    window = Window.partitionBy(*keys).orderBy(*order)
    candidates = rows if keys else rows.orderBy(*order).limit(limit)
    return candidates.withColumn(rank, row_number().over(window)).filter(
        col(rank) <= limit
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, position: str = "position"
) -> DataFrame:
    """Number each group's rows from 1, using a window if small and range partitioning if large."""
    if rows.count() > MAX_ROWS_IN_ONE_TASK:
        return number_by_ranges(rows, keys, order, position)
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(position, row_number().over(window).cast("long"))


def number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Order, position: str = "position"
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. ``rows`` is scanned twice.

    Rows are range-partitioned evenly and numbered within each partition. A table with one row per
    partition and group then supplies the offset for all preceding rows in that group.
    """
    return number_stored_ranges(
        materialize(sort_into_ranges(rows, keys, order)), keys, position
    )


def sort_into_ranges(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort, adding ``_run`` and ``_serial`` (step 1 of ``number_by_ranges``).

    Range boundaries are sampled, so the result must be materialized before it is reused. A caller
    that materializes the rows anyway can add its own columns first to avoid an extra copy.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    run_key = struct(*keys, spark_partition_id().alias("_range"))
    return sorted_df.withColumns(
        {"_run": run_key, "_serial": monotonically_increasing_id()}
    )


def number_stored_ranges(
    serial: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Derive ``position`` from the materialized ``_run`` and ``_serial`` columns.

    This is step 2 of ``number_by_ranges``.
    """
    runs = serial.groupBy("_run").agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    window = Window.partitionBy(*(col("_run")[key] for key in keys)).orderBy(
        "_run._range"
    )
    offsets_df = runs.select(
        "_run", (F.sum("rows").over(window) - col("last")).alias("_shift")
    )
    data_cols = serial.drop("_run", "_serial").columns
    return serial.join(broadcast_if_small(materialize(offsets_df)), "_run").select(
        *data_cols, (col("_serial") + col("_shift")).alias(position)
    )


def list_in_order(value: Column | str, by: str = "rank") -> Column:
    """Collect a small group's values into an array ordered by ``by``, preserving nulls."""
    value = col(value) if isinstance(value, str) else value
    ranked_item = struct(col(by).alias("place"), value.alias("item"))
    return sort_array(collect_list(ranked_item))["item"]
