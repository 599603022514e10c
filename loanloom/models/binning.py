"""Feature binning: find candidate tree splits and encode rows as compact bin codes.

Cut points match those MLlib finds for the same rows and seed. The one-hot indicators of a categorical column are
mutually exclusive, so they are bundled into a single code column regardless of cardinality.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.config import Boosting
from loanloom.functions.sql import named
from loanloom.models.encoding import InputReader
from loanloom.workers import configure_worker_pythonpath

MIN_BINNING_SAMPLE_SIZE = 10_000


@dataclass(frozen=True)
class Bins:
    """Fitted bins: ``groups`` holds the input slots of each code column, ``cuts`` the sorted cut points per slot."""

    groups: Sequence[Sequence[int]]
    cuts: Sequence[np.ndarray]

    @property
    def widths(self) -> list[int]:
        """The number of bins in each code column."""
        return [
            1 + sum(len(self.cuts[slot]) for slot in group) for group in self.groups
        ]

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths) - 1)

    def splits(self) -> np.recarray:
        """Return all candidate splits. Input ``slot`` exceeds ``cut`` for ``column`` codes in ``[first, last]``."""
        records = []
        for column, group in enumerate(self.groups):
            group_splits = [(slot, cut) for slot in group for cut in self.cuts[slot]]
            for code, split in enumerate(group_splits, 1):
                records.append(
                    (
                        *split,
                        column,
                        code,
                        code if len(group) > 1 else len(group_splits),
                    )
                )
        fields = [
            ("slot", int),
            ("cut", float),
            ("column", int),
            ("first", int),
            ("last", int),
        ]
        return np.array(records, dtype=fields).view(np.recarray)

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """Encode an input matrix as bin codes of shape ``(n_groups, n_rows)``."""
        codes = np.zeros((len(self.groups), len(inputs)), dtype=self.code_type)
        for column, group in zip(codes, self.groups):
            offset = 0
            for slot in group:
                cuts, values = self.cuts[slot], inputs[:, slot]
                bin_idx = (
                    ~(values <= cuts[0])
                    if len(cuts) == 1
                    else cuts.searchsorted(values)
                ).astype(codes.dtype)
                column += (bin_idx > 0) * (offset + bin_idx)
                offset += len(cuts)
        return codes


def fit_bins(
    df: DataFrame,
    groups: Sequence[Sequence[int]],
    settings: Boosting,
    n_rows: int,
    n_bad: int,
    bad_weight: float,
    reader: InputReader = InputReader(),
) -> Bins:
    """Fit weighted quantile bins for each input, sampling about ``max_bins`` squared rows as MLlib does."""

    def extract_nonzero(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = reader.matrix(batch)
            weight = np.where(np.asarray(batch["target"]) == 1, bad_weight, 1.0)
            row, slot = np.nonzero(inputs)
            yield pa.record_batch(
                {"slot": slot, "value": inputs[row, slot], "weight": weight[row]}
            )

    configure_worker_pythonpath(df.sparkSession)
    df = reader.select(df, "target")
    spark = df.sparkSession
    max_bins = min(settings.max_bins, n_rows)
    sample_fraction = min(max(max_bins**2, MIN_BINNING_SAMPLE_SIZE) / n_rows, 1.0)
    if sample_fraction < 1:
        # Only the JVM sampler selects the same rows as MLlib.
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, sample_fraction, seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    nonzero_df = df.mapInArrow(
        extract_nonzero, "slot long, value double, weight double"
    )
    value_weights = (
        nonzero_df.groupBy("slot", "value").agg(*named(weight="sum(weight)")).toArrow()
    )
    slots, values, weights = (column.to_numpy() for column in value_weights.columns)
    total = sample_fraction * (n_rows - n_bad + bad_weight * n_bad)
    n_slots = sum(map(len, groups))
    return Bins(
        groups,
        [
            _find_cut_points(values[slots == i], weights[slots == i], total, max_bins)
            for i in range(n_slots)
        ],
    )


def _find_cut_points(
    values: np.ndarray, weights: np.ndarray, total_weight: float, max_bins: int
) -> np.ndarray:
    """Choose cut points midway between distinct values. The rest of the expected ``total_weight`` is assigned to 0."""
    if (zero_weight := total_weight - weights.sum()) > total_weight * 1e-12:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    order = np.argsort(values)
    midpoints = (values[order][:-1] + values[order][1:]) / 2
    cum_weights = weights[order].cumsum().tolist()
    if len(midpoints) < max_bins:
        return midpoints
    cuts, target_weight = [], total_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            cuts.append(midpoint)
            target_weight += total_weight / max_bins
    return np.array(cuts)
