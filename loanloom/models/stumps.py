"""A deployed default risk model made of decision stumps, stored as a table with one row per stump."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, literal_array, create_literal_df, quoted
from loanloom.schema import FEATURES, require_columns
from loanloom.session import collect_bounded
from loanloom.sources.writers import write_parquet

MAX_TREES = 10_000


class Stump(NamedTuple):
    """Predicts ``low_value`` at or below ``cut``, ``high_value`` above, and ``missing_value`` if null or non-finite."""

    feature: str
    cut: float
    low_value: float
    high_value: float
    missing_value: float


@dataclass(frozen=True)
class StumpModel:
    """A ``DefaultRiskModel`` whose probability is the logistic function of the sum of all stumps.

    The stumps on one feature sum to a step function, so the model compiles to one ``CASE`` per
    feature and scoring needs no join, regardless of the row count.
    """

    stumps: Sequence[Stump]

    @classmethod
    def from_table(cls, trees_df: DataFrame) -> "StumpModel":
        """Load the model from its table; raise ``ValueError`` if it is empty or splits on an unknown feature."""
        stumps_df = require_columns(trees_df, *Stump._fields).select(*Stump._fields)
        stumps = [
            Stump(feature, *map(float, values))
            for feature, *values in collect_bounded(stumps_df, MAX_TREES, "trees")
        ]
        if not stumps:
            raise ValueError("the saved model has no trees")
        if unknown_features := {stump.feature for stump in stumps} - set(FEATURES):
            raise ValueError(
                f"the saved model splits on unknown features: {sorted(unknown_features)}"
            )
        return cls(stumps)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the stumps as a Parquet table."""
        write_parquet(
            create_literal_df(spark, (stump._asdict() for stump in self.stumps)), path
        )

    @property
    def input_names(self) -> list[str]:
        return list(FEATURES)

    @property
    def used_slots(self) -> list[int]:
        """The indices of ``inputs`` that at least one stump splits on."""
        return sorted({FEATURES.index(stump.feature) for stump in self.stumps})

    def score(self, df: DataFrame, name: str = "pd_month") -> DataFrame:
        terms = [self._step_function(FEATURES[slot]) for slot in self.used_slots]
        return df.withColumn(name, F.expr(_logistic_sql(terms)))

    def encode(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "inputs", F.expr(f"array({', '.join(map(self._step_function, FEATURES))})")
        )

    def score_inputs(self, df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(
            name, F.expr(_logistic_sql([f"inputs[{slot}]" for slot in self.used_slots]))
        )

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        changed_slots_sql = f"filter({literal_array(self.used_slots)}, slot -> donor[slot] != own[slot])"
        own_score_sql = _logistic_sql([f"own[{slot}]" for slot in self.used_slots])
        new_score_sql = _logistic_sql(
            [
                f"IF(slot <=> {slot}, donor[{slot}], own[{slot}])"
                for slot in self.used_slots
            ]
        )
        scored_df = pairs_df.selectExpr("*", f"{own_score_sql} AS own_score")
        swaps_df = scored_df.selectExpr(
            "*", f"explode(array_append({changed_slots_sql}, int(NULL))) AS slot"
        )
        return swaps_df.withColumn("new_score", F.expr(new_score_sql)).drop(
            "own", "donor"
        )

    def _step_function(self, feature: str) -> str:
        """Build SQL for the sum of the stumps on one feature."""
        stumps = [stump for stump in self.stumps if stump.feature == feature]
        if not stumps:
            return "0D"

        def build_sum_literal(value: float) -> str:
            return literal(
                math.fsum(
                    stump.low_value if value <= stump.cut else stump.high_value
                    for stump in stumps
                )
            )

        column_sql = f"double({quoted(feature)})"
        thresholds = sorted({stump.cut for stump in stumps})
        when_clauses = " ".join(
            f"WHEN {column_sql} <= {literal(threshold)} THEN {build_sum_literal(threshold)}"
            for threshold in thresholds
        )
        missing_sql = literal(math.fsum(stump.missing_value for stump in stumps))
        return f"IF(abs({column_sql}) < double('inf'), CASE {when_clauses} ELSE {build_sum_literal(math.inf)} END, {missing_sql})"


def _logistic_sql(terms: Sequence[str]) -> str:
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
