"""Versioned Parquet tables that stay readable after an interrupted write.

Each commit is written to its own numbered folder and becomes visible only once Spark writes the
``_SUCCESS`` marker. Concurrent writers are not supported. This module never deletes data:
``superseded`` lists the folders that a retention job may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from topicshelf import files
from topicshelf.compression import parquet_writer
from topicshelf.execution import broadcast_if_small, create_local_df
from topicshelf.operators.ranking import first_per_group

# In a compacted folder's name, "fold" is followed by the first version the folder covers.
_SNAPSHOT = "snapshot"
_ADDITION = "addition"
_FOLD = "fold"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WRITE_VERSION_COLUMN = "written_in"
# A folder is compacted once the newer folders add up to this fraction of its size.
COMPACTION_RATIO = 0.5


class _Commit(NamedTuple):
    """A committed folder covering versions ``since`` through ``version``."""

    since: int
    version: int
    folder: str

    @classmethod
    def of(cls, folder: str) -> _Commit:
        version, commit_type, _ = folder.rpartition("/")[2].split("-")
        since = {_SNAPSHOT: 0, _ADDITION: version}.get(
            commit_type, commit_type.removeprefix(_FOLD)
        )
        return cls(int(since), int(version), folder)


class VersionedTable:
    """A table made up of the latest snapshot and all subsequent appends."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path)
        self.schema = schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return next(
            (
                commit.version + 1
                for commit in _list_commits_newest_first(self.spark, self.path)
            ),
            0,
        )

    def read(self) -> DataFrame:
        """Read the current rows, returning an empty DataFrame if there are no commits."""
        return self.read_folders(self.current())

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given commit folders."""
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``, unless ``version`` is already committed."""
        self._write(df, version, _SNAPSHOT)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to the table, unless ``version`` is already committed."""
        self._write(df, version, _ADDITION)

    def replace_from(self, folder: str, df: DataFrame, version: int) -> None:
        """Replace an active folder and all later ones with ``df``.

        Does nothing if ``version`` is already committed.
        """
        self._write(df, version, f"{_FOLD}{_Commit.of(folder).since}")

    def current(self) -> list[str]:
        """List the table's active folders, oldest first."""
        return list(
            _get_active_folders(_list_commits_newest_first(self.spark, self.path))
        )[::-1]

    def superseded(self) -> list[str]:
        """List the folders superseded by later commits."""
        return list_superseded_folders(self.spark, self.path)

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        if version >= self.next_version():
            # Use a unique folder per attempt to isolate it from zombie tasks of earlier attempts.
            folder = files.join(
                self.path, f"{version:010d}-{commit_type}-{uuid.uuid4().hex}"
            )
            parquet_writer(df).option(_SUCCESS_MARKER_SETTING, True).parquet(folder)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the superseded folders of the table at ``path``, newest first."""
    commits = list(_list_commits_newest_first(spark, path))
    active_folders = set(_get_active_folders(commits))
    return [commit.folder for commit in commits if commit.folder not in active_folders]


def _list_commits_newest_first(spark: SparkSession, path: str) -> Iterator[_Commit]:
    for marker in files.glob_descending(
        spark, files.join(path, "[0-9]*-*-*", "_SUCCESS")
    ):
        yield _Commit.of(marker.removesuffix("/_SUCCESS"))


def _get_active_folders(commits_newest_first: Iterable[_Commit]) -> Iterator[str]:
    min_covered_version = None
    for commit in commits_newest_first:
        if min_covered_version is None or commit.version < min_covered_version:
            yield commit.folder
            min_covered_version = commit.since
        if min_covered_version == 0:
            return


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    For each key, the row with the smallest values in the ``lowest`` columns is kept, with ties
    broken by the latest write.

    A merge appends only the incoming rows, which are deduplicated on read. Once the table has
    ``compact_after`` folders, the next merge compacts the newest folders of comparable size into
    one. A large base folder is therefore rewritten only after the table has grown by half.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        lowest: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.history = VersionedTable(
            spark, path, f"{schema}, {_WRITE_VERSION_COLUMN} long"
        )
        self.key = list(key)
        self.lowest = lowest
        self.compact_after = compact_after

    def next_version(self) -> int:
        """Return the version that the next merge should use."""
        return self.history.next_version()

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._settled(self.history.current()).drop(_WRITE_VERSION_COLUMN)

    def merge(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` (at most one row per key), unless ``version`` is already committed."""
        updates = df.withColumn(_WRITE_VERSION_COLUMN, lit(version).cast("long"))
        folders = self.history.current()
        if len(folders) < self.compact_after:
            self.history.append(updates, version)
        elif version >= self.next_version():
            folders_to_compact = self._worth_folding(folders)
            compacted = self._settled(folders_to_compact, updates).hint("rebalance")
            self.history.replace_from(folders_to_compact[0], compacted, version)

    def _worth_folding(self, folders: list[str]) -> list[str]:
        """Select the folders to compact.

        Returns the oldest folder that meets ``COMPACTION_RATIO`` and all later ones, or just the
        last folder if none qualifies.
        """
        sizes = [files.size(self.history.spark, folder) for folder in folders]
        for index, size in enumerate(sizes):
            if sum(sizes[index + 1 :]) >= COMPACTION_RATIO * size:
                return folders[index:]
        return folders[-1:]

    def _settled(
        self, folders: Sequence[str], updates: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``folders`` and any ``updates`` into one row per key.

        The oldest folder holds most rows, so only keys with later writes are deduplicated.
        """
        base = self.history.read_folders(folders[:1])
        if len(folders) <= 1 and updates is None:
            return base
        delta = self.history.read_folders(folders[1:])
        if updates is not None:
            delta = delta.unionByName(updates, allowMissingColumns=True)
        updated_keys = broadcast_if_small(delta.select(self.key))
        if self.lowest:
            delta = delta.unionByName(base.join(updated_keys, self.key, "left_semi"))
        deduped = first_per_group(
            delta, self.key, [*self.lowest, desc(_WRITE_VERSION_COLUMN)]
        )
        return deduped.unionByName(base.join(updated_keys, self.key, "left_anti"))
