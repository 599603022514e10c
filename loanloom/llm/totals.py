"""Aggregate exact sums over all rows into a fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.workers import configure_worker_pythonpath

# Maps a partition's batches to partial sums, each a pair of an offset into the result and an array of counts.
type Tally = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]


def sum_partition_counts(
    df: DataFrame, count_partition: Tally, size: int
) -> np.ndarray:
    """Sum the output of ``count_partition`` across all partitions. Only non-zero counts are shuffled.

    Counts are 64-bit integers, so the result is independent of partitioning and task retries.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for offset, counts in count_partition(batches):
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": offset + nonzero_idx,
                    "total": counts.ravel()[nonzero_idx].astype(np.int64),
                }
            )

    configure_worker_pythonpath(df.sparkSession)
    partial_sums = df.mapInArrow(compute_partial_sums, "cell long, total long")
    merged = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, dtype=np.int64)
    totals[merged["cell"].to_numpy()] = merged["total"].to_numpy()
    return totals
