"""PCA whitening of embeddings along their leading principal components.

The covariance matrix is never materialized. The Jacobi-Davidson solver only needs its product with
a few vectors at a time, and each product takes one pass over the data: tasks centre their rows
before multiplying, and Spark sums the partial results. Memory per process is
O(dimensions * components).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, forall, struct, when

from tillhouse.llm.jacobi_davidson import largest_eigenpairs
from tillhouse.sources.scratch import materialize

# Reduces a batch of rows to an array whose shape is independent of the row count.
BatchAggregator = Callable[[np.ndarray], np.ndarray]

# Variances below this fraction of the largest are too close to rounding error to divide by safely.
VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class CompensatedMean:
    """A mean stored as the sum of two doubles, to preserve precision for data far from zero."""

    rough: np.ndarray
    correction: np.ndarray

    def subtract_from(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.rough - self.correction


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors. ``axes`` has one unit column per variance."""

    count: int
    centre: CompensatedMean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centre.subtract_from(rows) @ (self.axes / np.sqrt(self.variances))


class Covariance:
    """The population covariance (divisor n) of a column cleaned by ``filter_valid_vectors``."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        self._vectors = rows.select(col(column).cast("array<double>"))
        self.count, approx_mean = _compute_count_and_mean(self._vectors)

        def sum_moments(rows: np.ndarray) -> np.ndarray:
            centred = rows - approx_mean
            return np.stack([centred.sum(axis=0), (centred**2).sum(axis=0)])

        correction, mean_squares = self._mean(sum_moments).reshape(2, len(approx_mean))
        self.size = len(approx_mean)
        self.centre = CompensatedMean(approx_mean, correction)
        self.trace = float((mean_squares - correction**2).sum())

    def times(self, columns: np.ndarray) -> np.ndarray:
        centre = self.centre

        def multiply_batch(rows: np.ndarray) -> np.ndarray:
            centred = centre.subtract_from(rows)
            return centred.T @ (centred @ columns)

        return self._mean(multiply_batch).reshape(columns.shape)

    def _mean(self, aggregator: BatchAggregator) -> np.ndarray:
        return _sum_over_batches(self._vectors, aggregator) / max(self.count, 1)


def filter_valid_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Drop rows whose vector is null, empty, or contains a null or non-finite value.

    If the remaining vectors differ in length, only the most common length is kept, with ties going
    to the longer. The result is materialized, so a multi-pass fit does not recompute or revalidate
    rows.
    """
    length = array_size(column)
    finite_df = materialize(rows.where(_is_finite(column) & (length > 0)))
    length_counts_df = finite_df.groupBy(length.alias("size")).count()
    (most_common_length,) = length_counts_df.agg(
        F.max(struct("count", "size"))["size"]
    ).first()
    return finite_df.where(length == most_common_length)


def fit_whitening(
    rows: DataFrame, components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit the leading principal components of rows cleaned by ``filter_valid_vectors``.

    Duplicate rows are each counted. Zero-variance components are dropped, so empty input or
    identical rows produce no components. Tied variances get arbitrary orthonormal axes. Signs are
    normalized so that each axis's largest-magnitude entry is positive.
    """
    covariance = Covariance(rows, column)
    variances, axes = largest_eigenpairs(covariance.times, covariance.size, components)
    has_variance = variances > VARIANCE_TOLERANCE * variances.max(initial=0)
    signs = np.sign([axis[abs(axis).argmax()] for axis in axes.T])
    axes = (axes * signs)[:, has_variance]
    return Whitening(
        covariance.count,
        covariance.centre,
        axes,
        variances[has_variance],
        covariance.trace,
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the axes and scaled to unit variance.

    Invalid vectors, and vectors that do not match the fitted length, produce null. Other columns
    pass through, except that an existing ``whitened`` column is overwritten. Empty input produces
    empty output.
    """
    num_dims, components = model.axes.shape

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = model.apply(_to_matrix(vectors.drop_null(), num_dims))
        offsets = np.append(0, np.cumsum(vectors.is_valid())) * components
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    is_valid = _is_finite(column) & (array_size(column) == num_dims)
    return rows.withColumn(
        "whitened", project(when(is_valid, col(column).cast("array<double>")))
    )


def identity_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The rows must be cleaned by ``filter_valid_vectors`` and match the fitted length, but need not
    be the training data. Each task applies the same transform as ``whiten``, and the covariance is
    computed around the mean of the whitened rows.
    """
    vectors_df = rows.select(col(column).cast("array<double>"))
    count, mean = _compute_count_and_mean(vectors_df, model.apply)

    def sum_outer_products(rows: np.ndarray) -> np.ndarray:
        centred = model.apply(rows) - mean
        return centred.T @ centred

    covariance = _sum_over_batches(vectors_df, sum_outer_products) / max(count, 1)
    return float(abs(covariance - np.eye(len(mean)).ravel()).max(initial=0))


def _compute_count_and_mean(
    vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> tuple[int, np.ndarray]:
    """Compute the row count and the mean of the transformed rows in a single pass."""
    totals = _sum_over_batches(
        vectors, lambda rows: np.append(len(rows), transform(rows).sum(axis=0))
    )
    count = int(totals[0]) if len(totals) else 0
    return count, totals[1:] / max(count, 1)


def _sum_over_batches(vectors: DataFrame, aggregator: BatchAggregator) -> np.ndarray:
    """Sum the output of ``aggregator`` over all batches of a single-column DataFrame.

    The result is flattened, and is empty if there are no rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            aggregator(_to_matrix(batch[0])).ravel() for batch in batches if len(batch)
        )
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums_df = vectors.mapInArrow(sum_partition, "cell bigint, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy()


def _to_matrix(vectors: pa.Array, width: int = -1) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _is_finite(column: str) -> Column:
    return forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
