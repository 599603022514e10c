"""Exact and approximate quantiles.

Quantiles drive approval decisions, so they are exact unless the function name says otherwise. Spark's
``percentile`` collects all of a group's distinct values in one task, so order statistics are used instead.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite_or_null_sql
from loanloom.functions.sql import literal, literal_array, named, named_struct, quoted
from loanloom.operators.cumulative import order_statistics

# Two-stage aggregation: a group's per-task sketches are merged into this many buckets before the final merge.
SKETCH_LANES = 512
MAX_SKETCH_SIZE = 65_535


def quantile_rank_sql(p: str) -> str:
    """Build SQL for the ``order_statistics`` rank of the lower neighbour of quantile ``p``."""
    return f"floor({_quantile_position_sql(p)}) + 1"


def quantile_value_sql(p: str) -> str:
    """Build SQL that interpolates quantile ``p`` from the ``order_statistics`` row at ``quantile_rank_sql(p)``."""
    return f"IF(rank < cum_n, value, value + ({_quantile_position_sql(p)} - (rank - 1)) * nvl(double(next_value) - value, 0))"


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    points: Mapping[str | int, float | str],
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles of the non-null values, interpolating linearly at position ``(count - 1) * p``.

    ``points`` maps a name to a probability, given as a number or a SQL expression over the ``by`` columns.
    Returns one row per non-empty group and ``point``, with its ``quantile``. For the row count ``n``
    and each measure ``x``, ``upto_x`` sums the rows at or below the quantile, ``from_x`` those at
    or above it and ``total_x`` the whole group, so evaluating a cutoff needs no extra pass.
    """
    probes_sql = ", ".join(
        named_struct({"point": literal(name), "p": _probability(p)})
        for name, p in points.items()
    )
    order_stats_df = order_statistics(
        df,
        value_col,
        f"array({probes_sql})",
        quantile_rank_sql("probe.p"),
        measures,
        by,
    )
    sum_cols = ["n", *measures]
    return order_stats_df.withColumn(
        "quantile", F.expr(quantile_value_sql("probe.p"))
    ).selectExpr(
        *map(quoted, by),
        "probe.point",
        "quantile",
        *[f"cum_{x} AS upto_{x}" for x in sum_cols],
        *[
            f"total_{x} - cum_{x} + IF(quantile = value, {x}, 0) AS from_{x}"
            for x in sum_cols
        ],
        *[f"total_{x}" for x in sum_cols],
    )


def value_at_point_sql(point: str | int, value_sql: str = "quantile") -> str:
    """Build a SQL aggregate that selects ``value_sql`` at ``point`` from a group of ``exact_quantiles`` rows."""
    return f"max(IF(point = {literal(point)}, {value_sql}, NULL))"


def quantile_table(
    df: DataFrame,
    value_col: str,
    points: Mapping[str, float | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot ``exact_quantiles`` to one row per group and one column per point."""
    quantiles_df = exact_quantiles(df, value_col, points, by=by)
    return quantiles_df.groupBy(*map(quoted, by)).agg(
        *named(**{name: value_at_point_sql(name) for name in points})
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_no`` (the index in ``columns``) and ``value`` (null unless finite).

    Only the indices are exploded, so a count of the result can prune all the value columns.
    """
    when_clauses = " ".join(
        f"WHEN {index} THEN double({quoted(name)})"
        for index, name in enumerate(columns)
    )
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(columns) - 1})) AS column_no"
    )
    stacked_df = exploded_df.selectExpr(
        *keep, "column_no", f"CASE column_no {when_clauses} END AS value"
    )
    return stacked_df.withColumn("value", F.expr(finite_or_null_sql("value")))


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Map ``column_no`` back to its column name. Columns with no row in ``df`` get a row of nulls."""
    names_df = df.sparkSession.sql(
        f"SELECT posexplode({literal_array(columns)}) AS (column_no, {output_col})"
    )
    return names_df.join(df, "column_no", "left").drop("column_no")


def column_quantiles(
    df: DataFrame, columns: Sequence[str], points: Mapping[str, float]
) -> DataFrame:
    """Return one row per ``feature`` in ``columns``, with its finite value count ``n`` and a column per point."""
    quantiles_df = exact_quantiles(
        stack_columns(df, columns), "value", points, by=["column_no"]
    )
    wide_df = quantiles_df.groupBy("column_no").agg(
        *named(n="max(total_n)", **{name: value_at_point_sql(name) for name in points})
    )
    return restore_column_names(wide_df, columns, "feature").fillna(0, "n")


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's non-null count ``n`` and an array of approximate ``quantiles`` in a single pass.

    Each estimate is an observed value whose rank is within ``rank_error * n`` of the true rank. This
    uses Spark's KLL sketch, which is about three times faster than ``percentile_approx`` but is
    non-deterministic: reruns vary within the error bound, which is set at over seven standard deviations.
    """
    sketch_size = math.ceil(10 / rank_error)
    if sketch_size > MAX_SKETCH_SIZE:
        raise ValueError(
            f"a rank error of {rank_error} is beyond a sketch; use exact_quantiles"
        )
    partial_aggs = named(
        n=f"count({quoted(value_col)})",
        sketch=f"kll_sketch_agg_double(double({quoted(value_col)}), {sketch_size})",
    )
    grouped_by_bucket = df.withColumn(
        "_lane", F.spark_partition_id() % SKETCH_LANES
    ).groupBy(*map(quoted, by), "_lane")
    merge_aggs = named(
        n="nvl(sum(n), 0)", sketch=f"kll_merge_agg_double(sketch, {sketch_size})"
    )
    sketches_df = (
        grouped_by_bucket.agg(*partial_aggs).groupBy(*map(quoted, by)).agg(*merge_aggs)
    )
    estimates_sql = f"kll_sketch_get_quantile_double(sketch, {literal_array(map(float, probabilities))})"
    return sketches_df.selectExpr(
        *map(quoted, by), "n", f"IF(n > 0, {estimates_sql}, NULL) AS quantiles"
    )


def _probability(p: float | str) -> str:
    if isinstance(p, str):
        return f"double({p})"
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile needs a probability within [0, 1], not {p}")
    return literal(float(p))


def _quantile_position_sql(p: str) -> str:
    """Build SQL for a quantile's zero-based position. Positions within floating-point error of an
    integer are rounded to it, since 100 * 0.29, for example, is just under 29 in double precision.
    """
    position_sql = f"((total_n - 1) * {p})"
    return f"IF(abs({position_sql} - rint({position_sql})) <= {position_sql} * 1e-15, rint({position_sql}), {position_sql})"
