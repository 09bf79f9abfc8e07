"""Native expressions over MLlib vectors, sparse or dense."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    forall,
    lit,
    sequence,
    size,
    sqrt,
    unwrap_udt,
)


def buckets(vector: Column | str) -> Column:
    """The positions that a vector stores a value for: all of them if it is dense."""
    all_positions = sequence(lit(0), array_size(weights(vector)) - 1)
    return coalesce(unwrap_udt(vector)["indices"], all_positions)


def weights(vector: Column | str) -> Column:
    """The stored values, in the order of ``buckets``."""
    return unwrap_udt(vector)["values"]


def norm(vector: Column | str) -> Column:
    """The Euclidean length."""
    return sqrt(aggregate(weights(vector), lit(0.0), lambda total, x: total + x * x))


def is_finite_array(numbers: Column, length: int) -> Column:
    """Whether a list holds exactly ``length`` numbers, none of them null, NaN or infinite."""
    all_finite = forall(numbers, lambda x: F.abs(x) < float("inf"))
    return coalesce((size(numbers) == length) & all_finite, lit(False))
