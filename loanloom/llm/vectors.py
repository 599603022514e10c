"""Quantize embeddings to integers so that sums and distances are exact."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, quoted
from loanloom.workers import to_matrix

# Vectors per chunk, to keep a task's working arrays small regardless of the batch size.
CHUNK_VECTORS = 1_024


class VectorStats(NamedTuple):
    """Vector count, dimension and maximum absolute component value. All 0 for empty input."""

    n: int
    dimensions: int
    largest: int


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers. The result is never null."""
    vector = f"cast({quoted(vector_col)} AS array<double>)"
    # NaN is the largest double in Spark, and array_contains returns null for an array containing a null.
    is_finite = f"greatest(array_max({vector}), -array_min({vector})) < double('inf')"
    return F.expr(
        f"nvl({is_finite} AND NOT array_contains({vector}, double('inf')), false)"
    )


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Quantize each component of a valid vector to ``floor(scale * component)``."""
    return F.expr(
        f"transform({quoted(vector_col)}, entry -> floor({literal(float(scale))} * double(entry)))"
    )


def quantize_to_matrix(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Quantize Arrow vectors inside a task; the vectorized NumPy equivalent of ``quantize_vector``."""
    return np.floor(scale * to_matrix(vectors).astype(float)).astype(np.int64)


def compute_vector_stats(
    df: DataFrame, vector_col: str = "point", scale: int = 1
) -> VectorStats:
    """Compute statistics for valid vectors at the given scale. Raises ``ValueError`` if their dimensions differ."""
    vector = quoted(vector_col)
    max_abs_expr = (
        f"max(greatest(double(array_max({vector})), -double(array_min({vector}))))"
    )
    length_exprs = f"min(size({vector}))", f"max(size({vector}))"
    n, min_length, max_length, max_abs = df.selectExpr(
        "count(1)", *length_exprs, max_abs_expr
    ).first()
    if min_length != max_length:
        raise ValueError(
            f"the vectors differ in length, from {min_length} to {max_length}"
        )
    return VectorStats(n, max_length or 0, math.ceil(scale * (max_abs or 0)))


def iter_vector_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int = CHUNK_VECTORS
) -> Iterator[pa.RecordBatch]:
    """Split the batches into non-empty chunks of at most ``chunk_size`` rows."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)
