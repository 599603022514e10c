"""PCA whitening: centre embeddings, project them onto their principal axes and scale each axis to unit variance.

The covariance is computed from variances alone, using the polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

In floating point this would suffer catastrophic cancellation. Here the vectors are quantized to integers and every sum
of squares is exact, so each covariance is correctly rounded regardless of how the rows are partitioned.
Tasks compute partial sums of squares; only one value per pair of dimensions is collected for the eigendecomposition.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import to_column
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.totals import sum_partition_counts
from loanloom.llm.vectors import (
    CHUNK_VECTORS,
    VectorStats,
    quantize_to_matrix,
    is_valid_vector,
    compute_vector_stats,
    quantize_vector,
    iter_vector_chunks,
)
from loanloom.staging import ScratchDir
from loanloom.workers import share, to_list_array, to_matrix

MAX_DIMENSIONS = 4_096
# Up to this limit, the centred sum of two quantized values can be squared without overflowing 64 bits.
MAX_QUANTIZED_VALUE = 1 << 29

# Sums of squares can overflow 64 bits, so they are accumulated as three digits of this many bits.
_DIGIT_BITS = 21
_DIGITS = 3
# Maximum precision of a Spark decimal.
_DECIMAL_DIGITS = 38
_ARTIFACT_KIND = "whitening"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model for vectors quantized as ``floor(scale * component)``.

    ``n`` and ``sums`` describe the distinct quantized training vectors. Each row of ``axes`` is a unit eigenvector of
    their covariance, ordered by descending ``variances``. ``identity_error`` is measured on the same vectors: it is the
    maximum absolute difference between their whitened covariance and the identity, over axes with non-zero variance.
    """

    scale: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``."""
        return cls(**load_parameters(spark, path, _ARTIFACT_KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_parameters(spark, path, _ARTIFACT_KIND, **asdict(self))

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each axis; 0 if the total variance is zero."""
        return (self.variances / (self.total_variance or 1.0)).tolist()

    def apply(
        self, df: DataFrame, vector_col: str = "embedding", name: str = "whitened"
    ) -> DataFrame:
        """Drop rows with invalid vectors and add the whitened vector as column ``name``, in one scan.

        Replaces any column of that name and keeps all others. Fails if the dimension differs from the fitted one.
        """
        broadcast_model = share(df.sparkSession, self)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                broadcast_model.value.project(
                    quantize_to_matrix(vectors, broadcast_model.value.scale)
                )
            )

        return df.filter(is_valid_vector(vector_col)).withColumn(
            name, whiten(to_column(vector_col))
        )

    def project(self, points: np.ndarray) -> np.ndarray:
        """Whiten a matrix of quantized vectors. Zero-variance axes map to 0."""
        if points.shape[1] != len(self.sums):
            raise ValueError(
                f"the whitening is for vectors of length {len(self.sums)}, not {points.shape[1]}"
            )
        floored_mean, remainder = np.divmod(self.sums, self.n)
        stddev = np.where(self.variances > 0, np.sqrt(self.variances), math.inf)
        # Unlike a blocked matrix product, einsum rounds a row the same way regardless of its position in the batch.
        return (
            np.einsum(
                "rd,ad->ra", points - floored_mean - remainder / self.n, self.axes
            )
            / stddev
            + 0.0
        )

    def deviation(self, vector_col: str = "embedding") -> Column:
        """Return a valid vector's exact squared distance from the mean, times ``n`` squared; null beyond 38 digits.

        The result is a decimal because a few million vectors are enough to overflow 64 bits.
        """
        scale = self.scale
        n = int(self.n)
        sums = self.sums

        @F.arrow_udf(f"decimal({_DECIMAL_DIGITS})")
        def compute_deviations(vectors: pa.Array) -> pa.Array:
            distances = scaled_squared_distances(
                quantize_to_matrix(vectors, scale), n, sums
            )
            return pa.array(
                np.where(distances < 10**_DECIMAL_DIGITS, distances, None),
                pa.decimal128(_DECIMAL_DIGITS),
            )

        return compute_deviations(to_column(vector_col))


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    scale: int = 256,
    vector_col: str = "embedding",
) -> Whitening:
    """Fit the top ``n_components`` principal axes (all by default) to the distinct quantized vectors of all rows.

    Vectors are deduplicated so that heavily repeated ones do not bias the axes. Vectors that are null or empty, or
    contain null or non-finite components, are ignored. Empty input gives a model with no axes. Axes of equal variance
    have a deterministic but arbitrary order, and each axis's largest-magnitude component is positive.
    """
    distinct_df = (
        df.filter(is_valid_vector(vector_col))
        .select(quantize_vector(vector_col, scale).alias("point"))
        .distinct()
    )
    with ScratchDir(df.sparkSession, "whitening") as scratch:
        vectors_df = scratch.store(distinct_df)
        stats = compute_vector_stats(vectors_df)
        if not stats.n:
            return Whitening(
                scale,
                0,
                np.zeros(0, dtype=np.int64),
                np.zeros((0, 0)),
                np.zeros(0),
                0.0,
            )
        sums, covariance = compute_polarised_covariance(vectors_df, stats)
        axes, variances = _compute_principal_axes(covariance)
        model = Whitening(
            scale,
            stats.n,
            sums,
            axes[:n_components],
            variances[:n_components],
            covariance.trace(),
        )
        return replace(
            model, identity_error=_compute_whitening_error(vectors_df, model)
        )


def compute_polarised_covariance(
    vectors_df: DataFrame, stats: VectorStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-dimension sums and population covariance (divisor n) of the integer vectors in ``point``."""
    n, dimensions, max_abs = stats
    if dimensions > MAX_DIMENSIONS or max_abs > MAX_QUANTIZED_VALUE:
        raise ValueError(
            f"whitening takes up to {MAX_DIMENSIONS} dimensions and scaled entries up to {MAX_QUANTIZED_VALUE}"
        )
    sums = sum_partition_counts(vectors_df, _sum_entries, dimensions)
    floored_mean, remainder = np.divmod(sums, n)
    i, j = np.triu_indices(dimensions)
    # Tasks centre on the floored mean. Correct exactly for the remaining fractional part here.
    residual = np.where(i == j, remainder[i], remainder[i] + remainder[j]).astype(
        object
    )
    scatter = (
        n * _sum_centred_squares(vectors_df, floored_mean, max_abs)
        - residual * residual
    )
    diagonal = scatter[i == j]
    scaled_covariance = np.where(
        i == j, 2 * scatter, scatter - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((dimensions, dimensions))
    covariance[i, j] = covariance[j, i] = scaled_covariance / (2 * n * n)
    return sums, covariance


def scaled_squared_distances(
    points: np.ndarray, n: int, sums: np.ndarray
) -> np.ndarray:
    """Return the per-row sum of ``(n * points - sums) ** 2`` as arbitrary-precision integers.

    ``n`` is factored out so that the sums over dimensions fit in 64 bits for all but extreme values.
    """
    floored_mean, remainder = np.divmod(sums, n)
    centred = points - floored_mean
    max_abs = int(np.abs(centred).max())
    if len(sums) * max_abs * max(max_abs, n) >= 1 << 63:
        centred = centred.astype(object)
    squares = (centred * centred).sum(axis=1).astype(object)
    products = (centred @ remainder).astype(object)
    return n * (n * squares - 2 * products) + sum(
        value * value for value in remainder.tolist()
    )


def _sum_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, np.atleast_1d(
        sum(
            to_matrix(chunk["point"]).sum(axis=0)
            for chunk in iter_vector_chunks(batches)
        )
    )


def _sum_centred_squares(
    vectors_df: DataFrame, centre: np.ndarray, max_abs: int
) -> np.ndarray:
    """Return arbitrary-precision sums of squares of each centred dimension and pairwise sum, in upper-triangle order."""
    n_cells = len(centre) * (len(centre) + 1) // 2
    safe_chunk_size = min(CHUNK_VECTORS, (MAX_QUANTIZED_VALUE // max(max_abs, 1)) ** 2)
    shifts = _DIGIT_BITS * np.arange(_DIGITS)[:, None]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        digits = np.zeros((_DIGITS, n_cells), dtype=np.int64)
        for chunk in iter_vector_chunks(batches, safe_chunk_size):
            squares = _square_pair_sums(
                np.ascontiguousarray((to_matrix(chunk["point"]) - centre).T)
            )
            digits += (squares >> shifts) & ((1 << _DIGIT_BITS) - 1)
        yield 0, digits

    totals = sum_partition_counts(
        vectors_df, aggregate_partition, _DIGITS * n_cells
    ).reshape(_DIGITS, n_cells)
    return (totals.astype(object) << shifts.astype(object)).sum(axis=0)


def _square_pair_sums(columns: np.ndarray) -> np.ndarray:
    squares = []
    for dimension, column in enumerate(columns):
        pair_sums = columns[dimension:] + column
        pair_sums[0] = column
        squares.append(np.einsum("pr,pr->p", pair_sums, pair_sums))
    return np.concatenate(squares)


def _compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes and their variances, zeroing variances below the largest one's rounding error."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = eigenvalues[::-1]
    axes = eigenvectors.T[::-1]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    tolerance = variances[0] * len(variances) * np.finfo(float).eps
    return np.ascontiguousarray(axes * signs), np.where(
        variances > tolerance, variances, 0.0
    )


def _compute_whitening_error(vectors_df: DataFrame, model: Whitening) -> float:
    """Return the whitened covariance's maximum deviation from the identity, as an end-to-end check of the fit."""
    rank = np.count_nonzero(model.variances)
    broadcast_model = share(vectors_df.sparkSession, model)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((rank, rank))
        for chunk in iter_vector_chunks(batches):
            whitened = broadcast_model.value.project(to_matrix(chunk["point"]))[
                :, :rank
            ]
            products += whitened.T @ whitened
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    totals_df = (
        vectors_df.mapInArrow(compute_moments, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("sum"))
    )
    return totals_df.selectExpr(
        f"nvl(max(abs(sum / {model.n} - int(cell % {rank + 1} = 0))), 0D)"
    ).first()[0]
