"""Shared source setup, checkpointing and run modes for streaming feed jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicshelf import files
from topicshelf.sources import schemas
from topicshelf.sources.feed import split_into_loads

FILES_PER_BATCH = 1000
ALL_FILES = 2**31 - 1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
_settings_lock = Lock()


class FeedJob(ABC):
    """Updates a result in ``folder`` as Parquet files of feed entries arrive in a landing folder.

    A job created on the same folder resumes from its checkpoint without losing or duplicating
    rows. Late rows are never dropped, so state never expires; it is kept on disk by RocksDB unless
    the session configures another state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if omitted, process available files and stop."""
        reader = self.spark.readStream.schema(schemas.FEED_ENTRIES_SCHEMA)
        entries = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            str(landing_path)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(entries).option(
            "checkpointLocation", self._path("checkpoint")
        )
        with _temporary_default_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(
        self, landing_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process the currently available files, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()

    def replay(self, feed_path: str, num_batches: int = 3) -> DataFrame:
        """Backfill from a stored feed, split into ``num_batches`` equal ``fetched_at`` ranges.

        Batch boundaries depend only on the data, not on the file layout. To stream the files
        directly without copying them, use ``catch_up``.
        """
        feed = self.spark.read.schema(schemas.FEED_ENTRIES_SCHEMA).parquet(
            str(feed_path)
        )
        return self.deliver(
            split_into_loads(feed, num_batches, unix_seconds("fetched_at"))
        )

    def deliver(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Write each batch to the landing folder and process it, then return the result."""
        landing_path = self._path("landing")
        for batch in batches:
            batch.write.parquet(landing_path, mode="append")
            self.catch_up(landing_path, ALL_FILES)
        return self.result()

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)


def with_materialized_batch(
    batch_fn: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a stateful stream's ``foreachBatch`` function so it can safely reread its batch.

    Spark commits state as a batch is computed. The batch must be computed once and in full, even
    if ``batch_fn`` skips it because it was already written before a restart.
    """

    def materialize_and_apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.format("noop").mode("append").save()
            batch_fn(batch, batch_id)
        finally:
            batch.unpersist()

    return materialize_and_apply


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
