"""PCA whitening of embeddings: centre, project onto principal components, scale to unit variance.

Fitting takes two passes. The first computes the mean, and in the second each task computes the Gram
matrix of its centred vectors, so a large common offset causes no loss of precision. Spark sums the
partial matrices by row, and only the total is collected to the driver, where ``spectral`` computes
its eigendecomposition. The components are broadcast, so whitening is one pass without a shuffle.

Moments can be saved and merged, so a growing table can be refitted incrementally from its new rows.

A vector is valid if it has the table's most common length and only finite entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    exists,
    isnull,
    posexplode,
    size,
    when,
)

from quotelens.llm.arrays import (
    build_list_column,
    list_column_to_numpy,
    lengths_to_offsets,
)
from quotelens.llm.spectral import eigen_decomposition
from quotelens.llm.tables import packed_row, unpack_row
from quotelens.sources.filesystem import read_completion_marker, write_json

# Caps the covariance matrix on the driver, and the broadcast components, at 128 MiB.
MAX_DIMENSIONS = 4096

_MATRIX_ROW_SCHEMA = "place int, products array<double>"

# Written last, so it also serves as the completion marker.
_MEAN_FILE = "mean.json"


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance (divisor ``n``) of a table's valid vectors.

    The mean is ``centre + remainder``, stored in two parts because one double would lose precision.
    """

    n: int
    centre: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.centre))).max(initial=0))

    def merge(self, other: Moments) -> Moments:
        """The moments of both tables together (Chan et al., 1979). Raises if their lengths differ.

        Only the gap between the means is squared, so a common offset still costs no precision.
        """
        if not (self.n and other.n):
            return self if self.n else other
        if len(self.centre) != len(other.centre):
            raise ValueError(
                f"The lengths differ: {len(self.centre)} and {len(other.centre)}"
            )
        weight = other.n / (self.n + other.n)
        delta = (other.centre - self.centre) + (other.remainder - self.remainder)
        pooled_covariance = (1 - weight) * self.covariance + weight * other.covariance
        covariance = pooled_covariance + weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.n + other.n, self.centre, self.remainder + weight * delta, covariance
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The top principal ``components`` as columns, in descending order of ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def measure(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates.

    Ties for the most common length go to the greater length. ``n`` is 0 if no vector is valid.
    """
    finite_df = vectors.select(_finite_vector_or_null(col(column)).alias("vector"))
    entries = finite_df.select(size("vector").alias("length"), posexplode("vector"))
    means = entries.groupBy("length", "pos").agg(
        count("*").alias("n"), avg("col").alias("avg")
    )
    top_rows = (
        means.orderBy(desc("n"), desc("length"), "pos").limit(MAX_DIMENSIONS).collect()
    )
    if not top_rows:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n, n_dims = top_rows[0].n, top_rows[0].length
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} entries, but these have {n_dims}"
        )

    centre = np.array([row.avg for row in top_rows[:n_dims]])
    valid_df = vectors.select(
        _valid_vector_or_null(col(column), n_dims).alias("vector")
    )
    partial_grams = valid_df.mapInArrow(
        partial(_compute_partial_gram, centre), _MATRIX_ROW_SCHEMA
    )
    totals = (
        partial_grams.groupBy("place")
        .applyInArrow(_sum_matrix_rows, _MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("place")
    )
    averages = (
        list_column_to_numpy(totals["products"])[0].reshape(n_dims + 1, n_dims) / n
    )
    return Moments(
        n, centre, averages[-1], averages[:-1] - np.outer(averages[-1], averages[-1])
    )


def save_moments(moments: Moments, spark: SparkSession, path: str) -> None:
    """Write moments to a directory. Raises without overwriting if it already contains moments."""
    covariance_table = pa.Table.from_batches(
        [_matrix_to_record_batch(moments.covariance)]
    )
    spark.createDataFrame(covariance_table, _MATRIX_ROW_SCHEMA).write.parquet(
        f"{path}/covariance"
    )
    mean = {"centre": moments.centre.tolist(), "remainder": moments.remainder.tolist()}
    write_json(spark, f"{path}/{_MEAN_FILE}", {"n": moments.n} | mean, indent=None)


def load_moments(spark: SparkSession, path: str) -> Moments:
    """Load moments written by ``save_moments``. The round trip is bit-exact."""
    if not (mean := read_completion_marker(spark, f"{path}/{_MEAN_FILE}")):
        raise FileNotFoundError(f"{path} holds no complete moments")
    covariance_table = (
        spark.read.schema(_MATRIX_ROW_SCHEMA)
        .parquet(f"{path}/covariance")
        .toArrow()
        .sort_by("place")
    )
    covariance = _vectors_to_matrix(covariance_table["products"], len(mean["centre"]))
    return Moments(
        mean["n"], np.array(mean["centre"]), np.array(mean["remainder"]), covariance
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping up to ``n_components`` (default: all).

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors
    yield no components. Components with equal variance get an arbitrary orthogonal basis.
    """
    return fit_whitening_from_moments(measure(vectors, column), n_components)


def fit_whitening_from_moments(
    moments: Moments, n_components: int | None = None
) -> WhiteningModel:
    """Fit the same model as ``fit_whitening`` from precomputed moments, without reading data."""
    variances, components = eigen_decomposition(moments.covariance)
    tolerance = 16 * len(variances) * np.finfo(float).eps * variances.max(initial=0)
    selected = np.flatnonzero(variances > tolerance)[:n_components]
    return WhiteningModel(moments, components[:, selected], variances[selected])


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the vector's projection onto the components, in standard deviations.

    The result is null if the vector is null, has a null or non-finite entry, or does not match
    the model's input dimension. Each input row produces one output row.
    """
    centre = model.moments.centre
    remainder = model.moments.remainder
    matrix_bc = vectors.sparkSession.sparkContext.broadcast(
        model.components / model.variances**0.5
    )

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        whitened = (
            _vectors_to_matrix(batch, len(centre)) - centre - remainder
        ) @ matrix_bc.value
        lengths = batch.is_valid().to_numpy(zero_copy_only=False) * whitened.shape[1]
        offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
        return pa.ListArray.from_arrays(offsets, whitened.ravel(), mask=batch.is_null())

    packed_df = vectors.select(
        packed_row(), _valid_vector_or_null(col(column), len(centre)).alias("vector")
    )
    return unpack_row(packed_df, whitened=project("vector"))


def _finite_vector_or_null(vector: Column) -> Column:
    """Spark sorts NaN above infinity, so checking the min and max catches all non-finite values."""
    doubles = vector.cast("array<double>")
    is_finite = (array_min(doubles) > -np.inf) & (array_max(doubles) < np.inf)
    return when(is_finite & ~exists(vector, isnull), doubles)


def _valid_vector_or_null(vector: Column, n_dims: int) -> Column:
    return when(size(vector) == n_dims, _finite_vector_or_null(vector))


def _vectors_to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return list_column_to_numpy(vectors)[0].reshape(
        len(vectors) - vectors.null_count, n_dims
    )


def _compute_partial_gram(
    centre: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of a partition's centred vectors, plus a final row of column sums."""
    n_dims = len(centre)
    sums = np.zeros((n_dims + 1, n_dims))
    for batch in batches:
        centred = _vectors_to_matrix(batch["vector"], n_dims) - centre
        sums[:-1] += centred.T @ centred
        sums[-1] += centred.sum(axis=0)
    yield _matrix_to_record_batch(sums)


def _matrix_to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    rows = build_list_column(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )
    return pa.record_batch(
        {"place": np.arange(len(matrix), dtype=np.int32), "products": rows}
    )


def _sum_matrix_rows(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (
        list_column_to_numpy(batch["products"])[0].reshape(len(batch), -1)
        for batch in batches
    )
    yield pa.record_batch(
        {"place": list(key), "products": [sum(p.sum(axis=0) for p in partials)]}
    )
