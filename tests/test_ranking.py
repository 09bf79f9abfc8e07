"""Tests for ranks and quantiles on both the small-input and distributed code paths."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number, when

from tests.builders import table
from tests.comparison import collect_sorted_tuples
from topicshelf.operators import ranking

QUANTILE_LEVELS = [0, 0.25, 0.75, 0.9, 0.95, 1]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half its rows on one group key and some null keys."""
    row_id = col("id")
    group = when(row_id % 2 == 0, "hot").when(
        row_id % 3 > 0, (row_id % 7).cast("string")
    )
    value = when(row_id % 5 > 0, row_id * 37 % 11)
    return spark.range(3000, numPartitions=5).select(
        "id", group.alias("group"), value.alias("value")
    )


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_range_partitioned_numbering_matches_window_row_number(
    skewed, distributed, keys
):
    order = [desc_nulls_last("value"), "id"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert collect_sorted_tuples(
        ranking.number_rows(skewed, keys, order)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("keys", [[], ["group"]])
@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_group_matches_window_row_number(skewed, distributed, keys, limit):
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("id")))
    expected = skewed.withColumn("rank", rank).filter(col("rank") <= limit)
    assert collect_sorted_tuples(
        ranking.top_per_group(skewed, keys, [desc("id")], limit)
    ) == collect_sorted_tuples(expected)
