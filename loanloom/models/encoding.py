"""Model input encoding: one-hot indicators for categorical features, followed by robust-scaled numeric features.

Fitting runs on Spark and produces a small set of parameters, which are applied as plain column
expressions. MLlib's ``RobustScaler`` is not used, because its quantiles are approximate and it
zeroes out columns with an interquartile range of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.numbers import finite_or_null_sql
from loanloom.functions.sql import literal, create_literal_df, quoted, with_sql_columns
from loanloom.operators.quantiles import column_quantiles, stack_columns
from loanloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanloom.session import collect_bounded, run_concurrently
from loanloom.workers import to_matrix

# Exceeding this cardinality indicates that a column is not actually categorical.
MAX_LEVELS = 5_000


@dataclass(frozen=True)
class Indicator:
    """One-hot indicator for one level of a categorical column. A level of None represents missing values."""

    source: str
    level: float | None
    n_train: int

    @property
    def name(self) -> str:
        return f"{self.source}_{'nan' if self.level is None else repr(self.level).removesuffix('.0')}"

    @property
    def condition(self) -> str:
        column = quoted(self.source)
        return (
            f"{finite_or_null_sql(column)} IS NULL"
            if self.level is None
            else f"{column} <=> {literal(self.level)}"
        )

    @property
    def sql(self) -> str:
        return f"double({self.condition})"

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Apply the NumPy equivalent of ``sql``, treating NaN as missing."""
        return np.isnan(values) if self.level is None else values == self.level


@dataclass(frozen=True)
class Scaler:
    """Robust scaler for a numeric column: subtracts the training median and divides by the interquartile range."""

    source: str
    center: float | None
    scale: float | None
    n_train: int

    @property
    def name(self) -> str:
        return self.source

    @property
    def sql(self) -> str:
        return f"(double({finite_or_null_sql(quoted(self.source))}) - {literal(self.center)}) / {literal(self.scale)}"

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Apply the NumPy equivalent of ``sql``, treating NaN as missing and returning 0 instead of null."""
        if self.center is None or self.scale is None:
            return np.zeros(len(values))
        return np.where(np.isnan(values), 0, (values - self.center) / self.scale)


ModelInput = Indicator | Scaler


@dataclass(frozen=True)
class InputReader:
    """Reads model inputs in a task, by encoding raw features with ``fitted`` or else from the ``inputs`` column.

    Encoded inputs are several times wider than raw features, so computing them in the task is much cheaper than
    transferring them.
    """

    fitted: Sequence[ModelInput] = ()

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(feature.source for feature in self.fitted))

    def select(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the array that ``matrix`` reads, plus ``extra_cols``. One array transfers faster than many columns."""
        features = ", ".join(
            f"nvl(double({quoted(name)}), double('nan'))" for name in self.sources
        )
        return df.selectExpr(
            f"array({features}) AS features" if self.fitted else "inputs", *extra_cols
        )

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the inputs of a non-empty batch as a matrix of shape ``(n_rows, n_slots)``."""
        if not self.fitted:
            return to_matrix(batch["inputs"])
        columns = to_matrix(batch["features"]).T.copy()
        columns[np.isinf(columns)] = np.nan
        source_values = dict(zip(self.sources, columns))
        return np.array(
            [feature.apply(source_values[feature.source]) for feature in self.fitted],
            dtype=float,
        ).T


def fit_indicators(
    train: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> list[Indicator]:
    """Create an indicator for each level seen in training, ordered by column, then by level with missing last."""
    counts_df = stack_columns(train, columns).groupBy("column_no", "value").count()
    levels = collect_bounded(counts_df, MAX_LEVELS, "category levels")
    levels.sort(key=lambda row: (row.column_no, row.value is None, row.value))
    return [
        Indicator(columns[column_no], level, count)
        for column_no, level, count in levels
    ]


def fit_scalers(
    train: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> list[Scaler]:
    """Fit a scaler per column from exact quartiles. An interquartile range of 0 is replaced with 1."""
    quartiles_df = column_quantiles(
        train, columns, {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )
    params_df = quartiles_df.selectExpr(
        "feature", "q50", "IF(q75 = q25, 1D, q75 - q25)", "n"
    )
    scalers = [
        Scaler(*row) for row in collect_bounded(params_df, len(columns), "scalers")
    ]
    return sorted(scalers, key=lambda scaler: columns.index(scaler.source))


def fit_inputs(train: DataFrame) -> list[ModelInput]:
    """Fit all model inputs and return them in feature vector order."""
    indicators, scalers = run_concurrently(
        train.sparkSession, lambda: fit_indicators(train), lambda: fit_scalers(train)
    )
    return [*indicators, *scalers]


def one_hot(
    df: DataFrame, indicators: Sequence[Indicator], name: str = "indicators"
) -> DataFrame:
    """Add a sparse one-hot encoding as an array of active indicator names. Unseen values activate no indicator."""
    when_clauses: dict[str, list[str]] = {}
    for feature in indicators:
        when_clauses.setdefault(feature.source, []).append(
            f"WHEN {feature.condition} THEN {literal(feature.name)}"
        )
    case_exprs = ", ".join(
        f"CASE {' '.join(clauses)} END" for clauses in when_clauses.values()
    )
    return df.selectExpr(
        "*", f"array_compact(cast(array({case_exprs}) AS array<string>)) AS {name}"
    )


def robust_scale(df: DataFrame, scalers: Sequence[Scaler]) -> DataFrame:
    """Replace columns with their scaled values. Missing values stay null and outliers are not clipped."""
    return with_sql_columns(df, {scaler.source: scaler.sql for scaler in scalers})


def assemble_features(
    df: DataFrame, inputs: Sequence[ModelInput], name: str = "features"
) -> DataFrame:
    """Add the inputs as one array of doubles. The column's metadata lists their ``names``."""
    assembled_df = df.selectExpr(
        "*", f"array({', '.join(feature.sql for feature in inputs)}) AS {name}"
    )
    return assembled_df.withMetadata(
        name, {"names": [feature.name for feature in inputs]}
    )


def describe_inputs(spark: SparkSession, inputs: Sequence[ModelInput]) -> DataFrame:
    """Return a DataFrame with each input's slot, name, source column, scaling parameters and training row count."""
    records = [
        {
            "slot": slot,
            "feature_name": feature.name,
            "source_column": feature.source,
            "center": feature.center if isinstance(feature, Scaler) else None,
            "scale": feature.scale if isinstance(feature, Scaler) else None,
            "n_train": feature.n_train,
        }
        for slot, feature in enumerate(inputs)
    ]
    casts = {
        "center": "double(center)",
        "scale": "double(scale)",
        "n_train": "bigint(n_train)",
    }
    return with_sql_columns(create_literal_df(spark, records), casts)
