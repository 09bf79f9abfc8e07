"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from topicshelf.execution import create_local_df
from topicshelf.llm.tables import SCHEMAS

# Intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row text_hash rank count position root token hash line leaf shape digest draw size queue cell "
    "step offset start end bucket host prediction other_doc_id dropped_lines _first a.b "
    "point part length serial ids phrase score key"
).split()


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    letters = (rng.choices(alphabet, k=rng.randint(3, 11)) for _ in range(num_words))
    return " ".join(map("".join, letters))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at the given positions with placeholders starting with ``prefix``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def spark_hash(*values: int | bytes) -> int:
    """Reproduce Spark's ``xxhash64``, using each value's hash as the seed for the next."""
    state = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    row_dicts = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    rows_with_length = (
        {**row, "n_chars": None if row["text"] is None else len(row["text"])}
        for row in row_dicts
    )
    return create_local_df(spark, rows_with_length, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
