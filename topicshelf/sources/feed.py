"""Flatten and batch nested entries from the catalogue feed."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topicshelf.functions.display import join_with_commas
from topicshelf.sources.schemas import PAPER_COLUMNS


def flatten_entries(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten entries into paper records, keeping ``extra_columns``. No cleaning is applied."""
    flat_columns = {
        "id": col("entry_id"),
        "authors": join_with_commas("authors.name"),
        "categories": join_with_commas("categories"),
    }
    return entries.withColumns(flat_columns).select(*extra_columns, *PAPER_COLUMNS)


def split_into_loads(
    feed: DataFrame, num_loads: int, key: Column | None = None
) -> list[DataFrame]:
    """Split a stored feed into equal ranges of a non-null integer key (default ``fetch_seq``)."""
    key = col("fetch_seq") if key is None else key
    min_key, max_key = feed.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return [feed]
    bounds = [
        min_key + (max_key + 1 - min_key) * i // num_loads for i in range(num_loads + 1)
    ]
    return [
        feed.filter(key.between(start, end - 1))
        for start, end in pairwise(bounds)
        if start < end
    ]
