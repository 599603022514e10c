"""Data quality profiling for raw and cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.config import CLIP_QUANTILES
from loanloom.functions.sql import named, quoted
from loanloom.operators.cleaning import coerce_types
from loanloom.operators.quantiles import (
    approximate_quantiles,
    value_at_point_sql,
    exact_quantiles,
    restore_column_names,
    stack_columns,
)


def audit_cells(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count blank, invalid and numeric values per string column, with summary statistics for the numeric ones."""
    values_df = raw_df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (column_no, value)"
    )
    values_df = coerce_types(
        values_df.selectExpr("*", "nvl(trim(value), '') = '' AS blank"), ["value"]
    )
    audit_df = values_df.groupBy("column_no").agg(
        *named(
            n_rows="count(1)",
            n_blank="count_if(blank)",
            n_unusable="count_if(NOT blank) - count(value)",
            n_number="count(value)",
            missing_share="(count(1) - count(value)) / count(1)",
            min_value="min(value)",
            max_value="max(value)",
            mean_value="avg(value)",
        )
    )
    return restore_column_names(audit_df, columns, "column_name").fillna(
        0, ["n_rows", "n_blank", "n_unusable", "n_number"]
    )


def profile_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> DataFrame:
    """Compute exact quartiles, clip bounds and out-of-bounds counts for each numeric column."""
    points = {
        "q_low": clip_quantiles[0],
        "q25": 0.25,
        "q50": 0.5,
        "q75": 0.75,
        "q_high": clip_quantiles[1],
    }
    quantiles_df = exact_quantiles(
        stack_columns(df, columns), "value", points, by=["column_no"]
    )
    profile_df = quantiles_df.groupBy("column_no").agg(
        *named(
            n="max(total_n)",
            **{name: value_at_point_sql(name) for name in points},
            n_below=value_at_point_sql("q_low", "total_n - from_n"),
            n_above=value_at_point_sql("q_high", "total_n - upto_n"),
        )
    )
    profile_df = restore_column_names(profile_df, columns, "feature").fillna(
        0, ["n", "n_below", "n_above"]
    )
    return profile_df.selectExpr(
        "feature", "n", f"{df.count()} - n AS n_null", *points, "n_below", "n_above"
    )


def sketch_clip_bounds(
    df: DataFrame,
    columns: Sequence[str],
    clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the clip bounds and median of each numeric column in a single pass."""
    stacked_df = stack_columns(df, columns)
    quantiles_df = approximate_quantiles(
        stacked_df,
        "value",
        [clip_quantiles[0], 0.5, clip_quantiles[1]],
        rank_error,
        by=["column_no"],
    )
    return restore_column_names(quantiles_df, columns, "feature").selectExpr(
        "feature",
        "nvl(n, 0) AS n",
        "quantiles[0] AS q_low",
        "quantiles[1] AS q50",
        "quantiles[2] AS q_high",
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``share`` of each value in a categorical column, including null."""
    counts_df = df.groupBy(*by, column).agg(*named(n="count(1)"))
    return counts_df.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def class_balance(
    df: DataFrame, split_col: str = "split", label_col: str = "target"
) -> DataFrame:
    """Return each class's count ``n`` and ``share`` per split, plus the split's share of all rows."""
    split_total, overall_total = (
        F.sum("n").over(Window.partitionBy(*keys)) for keys in ([split_col], [])
    )
    return value_counts(df, label_col, by=[split_col]).withColumn(
        "split_share", split_total / overall_total
    )
