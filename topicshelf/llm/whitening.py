"""PCA whitening of embeddings using an exact covariance matrix.

Vectors are quantized to an integer grid and deduplicated, so a large group of duplicates does not
bias the components. Each task accumulates integer moments by bit plane, Spark aggregates the
partial sums, and centring also uses integers. Nothing is rounded before the eigendecomposition, so
the model is independent of partitioning and row order, and a large mean causes no precision loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, size, transform

from topicshelf.errors import InvalidRequestError, MissingDataError, TooLargeError
from topicshelf.execution import create_local_df
from topicshelf.llm.arrays import to_list_array
from topicshelf.llm.bit_planes import compute_moments
from topicshelf.llm.frames import limit_arrow_batch_size, store
from topicshelf.sources.versioned import VersionedTable

GRID_STEPS = 256
MAX_DIMENSIONS = 2048
ROWS_PER_BLOCK = 4096
# Moments are summed as high and low digits in this base, since they may overflow decimal(38, 0).
DIGIT = 2**90
DECIMAL_LIMIT = 10**38

WHITENED = "vec_id long, deviation decimal(38, 0), whitened array<double>"
MODEL = """
    grid_steps long, count long, sums array<decimal(38, 0)>, axes array<double>,
    variances array<double>, total_variance double, identity_error double
"""


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model, with the ``count`` and exact ``sums`` of its quantized training data.

    ``axes`` has one unit eigenvector per column, and ``variances`` their descending eigenvalues.
    ``identity_error`` is the maximum absolute elementwise difference between the covariance of the
    whitened training vectors and the identity matrix.
    """

    grid_steps: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """Subtract the floored mean, using a dtype that avoids overflow in ``deviations``."""
        floor_mean = self.sums // self.count
        bounds = np.stack((points.min(axis=0), points.max(axis=0))).astype(object)
        max_abs = abs(bounds - floor_mean).max(initial=0)
        dtype = (
            np.int64
            if len(floor_mean) * max_abs * max(max_abs, self.count) < 2**63
            else object
        )
        return points.astype(dtype) - floor_mean.astype(dtype)

    def deviations(self, offsets: np.ndarray) -> list[int]:
        """Compute squared distances from the mean, scaled by ``count ** 2``, from ``offsets``.

        The square is expanded so that, as ``count`` grows, only a few values per row exceed
        64 bits rather than one per element.
        """
        remainders = self.sums % self.count
        squares = (offsets * offsets).sum(axis=1).astype(object)
        dots = (offsets @ remainders.astype(offsets.dtype)).astype(object)
        return (
            self.count * (self.count * squares - 2 * dots)
            + sum(remainders * remainders)
        ).tolist()

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of points, given their ``offsets``."""
        fractions = (self.sums % self.count / self.count).astype(float)
        return (offsets.astype(float) - fractions) @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame, n_components: int, grid_steps: int = GRID_STEPS
) -> Whitening:
    """Fit a whitening model on the distinct values of ``floor(grid_steps * embedding)``.

    Null vectors and vectors with null or non-finite elements are ignored. Shorter vectors are
    zero-padded, and elements are clamped to 64 bits. Zero-variance directions cannot be whitened,
    so there may be fewer components than requested, and none for empty input. Each axis is signed
    so its largest-magnitude element is positive; tied eigenvalues get arbitrary orthogonal axes.
    """
    if n_components < 1 or grid_steps < 1:
        raise InvalidRequestError("components and grid_steps must be positive")
    points = store(_quantize(embeddings, grid_steps).select("point").distinct())
    width = points.agg(F.max(size("point"))).first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise TooLargeError(
            f"every task holds a covariance; at most {MAX_DIMENSIONS} dimensions"
        )

    moments = _aggregate_moments(points, width)
    count, sums = moments[0, 0], moments[0, 1:]
    covariance = ((count * moments[1:, 1:] - np.outer(sums, sums)) / count**2).astype(
        float
    )
    variances, axes = _leading_components(covariance, n_components)
    model = Whitening(
        grid_steps, count, sums, axes, variances, float(covariance.trace())
    )
    return replace(model, identity_error=_identity_error(points, model))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, ``deviation`` and the ``whitened`` vector for each valid embedding.

    ``deviation`` is exactly ``count ** 2`` times the quantized vector's squared distance from the
    mean, or null if it exceeds 38 digits. Elements beyond the model's dimensions are ignored.
    Duplicate rows and rows with a null id are preserved. Empty input returns no rows.
    """
    points = _quantize(embeddings, model.grid_steps).select(
        col("vec_id").cast("long"), "point"
    )
    return points.mapInArrow(partial(_whiten, model=model), WHITENED)


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model losslessly, so that later embeddings are projected onto the same axes."""
    fields = {**asdict(model), "sums": model.sums.tolist(), "axes": model.axes.ravel()}
    table = VersionedTable(spark, path, MODEL)
    table.replace(create_local_df(spark, [fields], MODEL), table.next_version())


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load the latest model saved at ``path``. Raises ``MissingDataError`` if there is none."""
    row = VersionedTable(spark, path, MODEL).read().first()
    if row is None:
        raise MissingDataError(f"no whitening is stored at {path}")
    return replace(
        Whitening(**row.asDict()),
        sums=np.array([int(total) for total in row.sums], object),
        axes=np.reshape(row.axes, (len(row.sums), len(row.variances))),
        variances=np.array(row.variances),
    )


def _quantize(embeddings: DataFrame, grid_steps: int) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    valid = limit_arrow_batch_size(embeddings).filter(
        forall(vector, lambda c: F.abs(c) < np.inf)
    )
    return valid.withColumn("point", transform(vector, lambda c: floor(c * grid_steps)))


def _iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield row blocks with their points as a matrix, padded or truncated to ``width`` columns."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            block = batch.slice(start, ROWS_PER_BLOCK)
            lengths = block["point"].value_lengths().to_numpy()
            has_value = np.arange(max(width, lengths.max())) < lengths[:, None]
            points = np.zeros(has_value.shape, np.int64)
            points[has_value] = block["point"].flatten().to_numpy()
            yield block, points[:, :width]


def _aggregate_moments(points: DataFrame, width: int) -> np.ndarray:
    schema = "row int, column int, high decimal(38, 0), low decimal(38, 0)"
    cells = points.mapInArrow(partial(_partition_moments, width=width), schema).groupBy(
        "row", "column"
    )
    moments = np.zeros((width + 1, width + 1), object)
    for batch in cells.sum("high", "low").toArrow().to_batches():
        for row, column, high, low in zip(*batch.to_pydict().values()):
            moments[row, column] = moments[column, row] = int(high) * DIGIT + int(low)
    return moments


def _partition_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width + 1, width + 1), object)
    for _, points in _iter_matrix_blocks(batches, width):
        moments += compute_moments(points)
    rows, columns = np.nonzero(np.triu(moments))
    yield pa.record_batch(
        {
            "row": rows.astype(np.int32),
            "column": columns.astype(np.int32),
            "high": pa.array(moments[rows, columns] // DIGIT, pa.decimal128(38)),
            "low": pa.array(moments[rows, columns] % DIGIT, pa.decimal128(38)),
        }
    )


def _leading_components(
    covariance: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(variances) * np.finfo(float).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:wanted]
    signs = [np.sign(max(axes[:, column], key=abs)) for column in top_indices]
    return variances[top_indices], axes[:, top_indices] * signs


def _identity_error(points: DataFrame, model: Whitening) -> float:
    """Whiten the training points and return their covariance's maximum deviation from identity."""
    products = points.mapInArrow(
        partial(_partition_products, model=model), "cell long, product double"
    )
    is_diagonal = (col("cell") % (len(model.variances) + 1) == 0).cast("int")
    error = F.abs(F.sum("product") / model.count - is_diagonal).alias("error")
    return products.groupBy("cell").agg(error).agg(F.max("error")).first()[0] or 0.0


def _partition_products(
    batches: Iterable[pa.RecordBatch], model: Whitening
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(model.variances),) * 2)
    for _, points in _iter_matrix_blocks(batches, len(model.sums)):
        whitened = model.project(model.offsets(points))
        total += whitened.T @ whitened
    yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})


def _whiten(
    batches: Iterable[pa.RecordBatch], model: Whitening
) -> Iterator[pa.RecordBatch]:
    for block, points in _iter_matrix_blocks(batches, len(model.sums)):
        offsets = model.offsets(points)
        deviations = [
            x if x < DECIMAL_LIMIT else None for x in model.deviations(offsets)
        ]
        lengths = np.full(len(block), len(model.variances))
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "deviation": pa.array(deviations, pa.decimal128(38)),
                "whitened": to_list_array(model.project(offsets).ravel(), lengths),
            }
        )
