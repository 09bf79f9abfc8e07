"""Update topic centroids from the feed using mini-batch K-means with optional decay."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from topicshelf.errors import InvalidRequestError, MissingDataError
from topicshelf.functions.geometry import Centres, make_centres
from topicshelf.operators import kmeans
from topicshelf.operators.kmeans import MemberTotals
from topicshelf.sources.feed import flatten_entries
from topicshelf.sources.models import load_feature_model, pin_model
from topicshelf.sources.versioned import VersionedTable
from topicshelf.streaming.feed_job import FeedJob, with_materialized_batch
from topicshelf.streaming.repeats import deduplicate_stream

STATE_SCHEMA = (
    f"{kmeans.CENTRES_SCHEMA}, weight double, arrivals long, last_move double"
)


class UpdateCentroidsJob(FeedJob):
    """Assigns each batch to the current centroids and updates each centroid's running mean.

    A centroid's ``weight`` is the number of papers it represents. Every non-empty batch first
    multiplies it by ``decay``: 1 retains all history, and lower values down-weight older papers.
    The feature weights are pinned when the job is first created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, decay: float = 1.0
    ):
        if not 0 <= decay <= 1:
            raise InvalidRequestError("decay must be between 0 and 1")
        super().__init__(spark, folder)
        self.model_path = pin_model(spark, model_path, self._path("model"))
        self.features = load_feature_model(spark, self.model_path)
        self.decay = decay
        self.state = VersionedTable(spark, self._path("centres"), STATE_SCHEMA)

    def start_from(self, centroids: Centres, vectors: DataFrame) -> None:
        """Initialize the state with one K-means step on ``vectors``, unless it already exists."""
        if self.state.next_version() == 0:
            (totals,) = kmeans.member_totals(vectors, [centroids])
            zeros = np.zeros(len(centroids))
            self._store_step(
                centroids, totals, inertia=zeros, arrivals=zeros, version=0
            )

    def result(self) -> DataFrame:
        """Return each centroid with its weight, streamed paper count and latest shift distance."""
        return self.state.read()

    def _writer(self, entries: DataFrame) -> DataStreamWriter:
        if self.state.next_version() == 0:
            raise MissingDataError(
                "there are no centres to follow; call start_from first"
            )
        papers = flatten_entries(entries, "fetch_seq")
        texts = papers.select("fetch_seq", *dict.fromkeys(self.features.text_columns))
        deduped = deduplicate_stream(texts, ["fetch_seq"])
        vectors = self.features.transform(deduped).select("features")
        return vectors.writeStream.foreachBatch(with_materialized_batch(self._apply))

    def _apply(self, vectors: DataFrame, batch_id: int) -> None:
        state = self.state.read().toArrow().sort_by("cluster").to_pydict()
        centroids = make_centres(
            zip(state["cluster"], state["centre"]), self.features.num_features
        )
        (totals,) = kmeans.member_totals(vectors, [centroids])
        weights = np.array(state["weight"]) * (
            self.decay if totals.sizes.any() else 1.0
        )
        self._store_step(
            centroids, totals, weights, state["arrivals"] + totals.sizes, batch_id + 1
        )

    def _store_step(
        self,
        centroids: Centres,
        totals: MemberTotals,
        inertia: np.ndarray,
        arrivals: np.ndarray,
        version: int,
    ) -> None:
        new_centroids = kmeans.move_centres(centroids, totals, inertia)
        state = {
            "cluster": new_centroids.clusters,
            "centre": list(new_centroids.weights),
            "weight": inertia + totals.sizes,
            "arrivals": arrivals,
            "last_move": np.linalg.norm(
                new_centroids.weights - centroids.weights, axis=1
            ),
        }
        state_df = self.spark.createDataFrame(pa.table(state), STATE_SCHEMA)
        self.state.replace(state_df.coalesce(1), version)
