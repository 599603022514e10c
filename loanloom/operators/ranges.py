"""Bucketing of a numeric column into ordered ranges with similar row counts.

Ranges let order-dependent operations run in parallel regardless of group size. Their boundaries are
sampled, but only affect how work is partitioned, never the results.
"""

import math
from array import array
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_COLUMN = "_range"
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


def compute_range_boundaries(
    df: DataFrame, value_sql: str, n_ranges: int | None = None
) -> list[float]:
    """Return ascending boundaries that split ``value_sql`` into ranges with roughly equal row counts.

    ``n_ranges`` defaults to the square root of the row count and is capped at ``MAX_RANGES``, which limits
    the sample to about a million values. A value frequent enough to fill a range gets its own range.
    """
    n_rows = df.count()
    if n_rows == 0:
        return []
    n_ranges = min(n_ranges or math.isqrt(n_rows), n_rows, MAX_RANGES)
    n_samples = min(n_ranges * SAMPLES_PER_RANGE, n_rows)
    sample_df = df.selectExpr(f"{_normalized_double_sql(value_sql)} AS value").sample(
        n_samples / n_rows, seed=0
    )
    boundaries_sql = f"filter(sort_array(collect_list(value)), (v, i) -> pmod(i, {n_samples // n_ranges}) = 0)"
    boundaries = [
        bound
        for bound in sample_df.selectExpr(boundaries_sql).first()[0]
        if math.isfinite(bound)
    ]
    tie_upper_bounds = [
        math.nextafter(bound, math.inf)
        for bound, next_bound in pairwise(boundaries)
        if bound == next_bound
    ]
    return sorted({*boundaries, *tie_upper_bounds} - {math.inf})


def with_range_id(
    df: DataFrame, value_sql: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``RANGE_COLUMN``, the number of ``boundaries`` (strictly increasing) at or below ``value_sql``."""
    if not boundaries:
        return df.withColumn(RANGE_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        inputCol="_number", outputCol=RANGE_COLUMN, handleInvalid="keep"
    )
    # A packed array is sent to the JVM in one call; the default list needs one call per boundary.
    bucketizer.splits.typeConverter = TypeConverters.identity
    bucketizer.setSplits(array("d", [-math.inf, *boundaries, math.inf]))
    bucketed_df = bucketizer.transform(
        df.withColumn("_number", F.expr(_normalized_double_sql(value_sql)))
    )
    return bucketed_df.withColumn(RANGE_COLUMN, F.expr(f"int({RANGE_COLUMN})")).drop(
        "_number"
    )


def _normalized_double_sql(value_sql: str) -> str:
    """Build a SQL cast to double. Adding zero converts -0.0 to 0.0 so both fall in the same range."""
    return f"double({value_sql}) + 0D"
