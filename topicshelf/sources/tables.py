"""Read the standard tables, each stored as a Parquet file or directory ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicshelf import files
from topicshelf.execution import collect_with_limit, ensure_min_partitions
from topicshelf.sources import schemas


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return files.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use all cores for heavy text processing."""
        return ensure_min_partitions(self.read(name))

    def stop_words(self) -> tuple[str, ...]:
        """Return the stop words to exclude during tokenization."""
        return _collect_sorted_values(self.read("stop_words"), "stop words")

    def allowed_categories(self) -> tuple[str, ...]:
        """Return the primary categories allowed for collected papers."""
        return _collect_sorted_values(
            self.read("taxonomy").filter("is_allowed").select("code"), "taxonomy"
        )

    def default_categories(self) -> tuple[str, ...]:
        """Return the categories used by the default request."""
        return _collect_sorted_values(
            self.read("taxonomy").filter("is_default").select("code"), "taxonomy"
        )


def _collect_sorted_values(df: DataFrame, description: str) -> tuple[str, ...]:
    return tuple(sorted(value for (value,) in collect_with_limit(df, description)))
