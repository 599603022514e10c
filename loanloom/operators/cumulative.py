"""Running totals in score order, without a single-partition global sort.

Rows are first aggregated by value, so any number of ties becomes a single row. Running totals are
then computed within each value range, offset by the totals of the preceding ranges. The only window
spanning a whole group runs on the range totals, which are bounded in number.

With scores 1, 1, 2, 7, 9, 9 and one range boundary at 5, two tasks run independently:

    range   offset (before_n)    counts (value: n)   cum_n
    0       0                    1: 2,  2: 1         2, 3
    1       3                    7: 1,  9: 2         4, 6

``cumulative_by_score`` returns every distinct value. ``order_statistics`` prunes ranges: the offsets
show that rank 5 lies in range 1, so range 0 is never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import create_literal_df, named, quoted
from loanloom.operators.lookup import lookup_join
from loanloom.operators.ranges import (
    RANGE_COLUMN,
    compute_range_boundaries,
    with_range_id,
)
from loanloom.session import checkpoint

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def cumulative_by_score(
    df: DataFrame,
    score_col: str,
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running totals, with one row per group and distinct non-null score (as ``value``).

    For the row count ``n``, the distinct score count ``steps`` and each non-negative measure ``x``,
    the output has ``x`` at this score, ``cum_x`` up to and including it, and ``total_x`` over the
    group. ``next_n`` and ``next_x`` hold the values at the next score.
    """
    sum_cols = ["n", *measures]
    value_totals_df = _sum_by_key(
        _bucket_by_range(df, score_col, measures, by),
        [*by, RANGE_COLUMN, "value"],
        sum_cols,
    ).withColumn("steps", F.lit(1))
    cumulative_cols = [*sum_cols, "steps"]
    offsets_df = _compute_range_offsets(
        value_totals_df, cumulative_cols, sum_cols, by, descending
    )
    cumulative_df = _compute_running_totals(
        value_totals_df, offsets_df, cumulative_cols, sum_cols, by, descending
    )
    # Range totals sum the same doubles in a different order; clamp to stay monotonic across range boundaries.
    clamped_totals = {
        f"cum_{name}": F.expr(f"least(cum_{name}, after_{name})") for name in measures
    }
    return cumulative_df.withColumns(clamped_totals).drop(
        *[
            f"{prefix}_{name}"
            for prefix in ("before", "after")
            for name in cumulative_cols
        ]
    )


def order_statistics(
    df: DataFrame,
    value_col: str,
    probes_sql: str,
    rank_sql: str,
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Look up the requested ranks among each group's non-null values, in ascending order.

    ``probes_sql`` is a SQL array. ``rank_sql`` maps each element to a 1-based rank; it may reference
    ``probe``, the group size ``total_n`` and the ``by`` columns. The output has one row per group
    and probe whose rank exists, with ``probe``, ``rank``, the ``value`` at that rank, the
    ``next_value`` above it, and ``x``, ``cum_x`` and ``total_x`` as in ``cumulative_by_score``.
    Within a group, a measure must be either never null or always null.

    The first pass only aggregates per range. The second sorts the few ranges containing a requested
    rank, so most rows are never shuffled.
    """
    sum_cols = ["n", *measures]
    bucketed_df = _bucket_by_range(df, value_col, measures, by)
    offsets_df = _compute_range_offsets(bucketed_df, sum_cols, ["value"], by)
    target_ranges_df = checkpoint(
        offsets_df.withColumn("probe", F.expr(f"explode({probes_sql})"))
        .withColumn("rank", F.expr(f"bigint({rank_sql})"))
        .filter("rank > before_n AND rank <= after_n")
        .groupBy(*map(quoted, offsets_df.columns))
        .agg(*named(probes="collect_list(struct(probe, rank))"))
    )
    # Hash collisions are harmless: a falsely matched range has no probes, so it yields no rows.
    join_key = F.xxhash64(*map(quoted, by), RANGE_COLUMN).alias("_cell")
    candidates_df = lookup_join(
        bucketed_df.select("*", join_key),
        target_ranges_df.select(join_key),
        ["_cell"],
        "left_semi",
    )
    cumulative_df = _compute_running_totals(
        _sum_by_key(candidates_df, [*by, RANGE_COLUMN, "value"], sum_cols),
        target_ranges_df,
        sum_cols,
        ["value"],
        by,
    )
    total_cols = [
        f"{prefix}{name}" for name in sum_cols for prefix in ("", "cum_", "total_")
    ]
    exploded_df = cumulative_df.selectExpr(
        *map(quoted, by), "inline(probes)", "value", "next_value", *total_cols
    )
    return exploded_df.filter("rank > cum_n - n AND rank <= cum_n")


def totals_at_cutoffs(
    df: DataFrame,
    score_col: str,
    cutoffs: Mapping[int, float | None],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return ``cutoff`` and ``total_n`` for each grid ``point``, along with the totals ``upto_n`` and
    ``upto_x`` over the rows scoring at or below the cutoff.

    Each row is counted once, under the lowest cutoff it satisfies, and the counts are then accumulated
    along the grid. The grid's size therefore affects the per-row cost only through a binary search.
    """
    descending_cutoffs = sorted(
        {cutoff for cutoff in cutoffs.values() if cutoff is not None}, reverse=True
    )
    # With negated scores, the range ID is the number of cutoffs at or above the score.
    bucketed_df = with_range_id(
        df, f"-{quoted(score_col)}", [0.0 - cutoff for cutoff in descending_cutoffs]
    )
    range_totals_df = bucketed_df.groupBy(RANGE_COLUMN).agg(
        *named(n="count(1)", **{x: f"sum({x})" for x in measures})
    )
    range_id_by_cutoff = {
        cutoff: range_id
        for range_id, cutoff in enumerate([*descending_cutoffs, None], 1)
    }
    grid = [
        {"point": point, "cutoff": cutoff, RANGE_COLUMN: range_id_by_cutoff[cutoff]}
        for point, cutoff in cutoffs.items()
    ]
    window_spec = f"ORDER BY {RANGE_COLUMN} DESC NULLS LAST"
    return (
        create_literal_df(df.sparkSession, grid)
        .unionByName(range_totals_df, allowMissingColumns=True)
        .selectExpr(
            "point",
            "double(cutoff) AS cutoff",
            f"nvl(sum(n) OVER ({window_spec} {_UNBOUNDED_FRAME}), 0) AS total_n",
            *[
                f"nvl(sum({x}) OVER ({window_spec}), 0) AS upto_{x}"
                for x in ("n", *measures)
            ],
        )
        .filter("point IS NOT NULL")
    )


def _bucket_by_range(
    df: DataFrame, value_col: str, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    projected_df = df.selectExpr(
        *map(quoted, by), f"{quoted(value_col)} AS value", *measures
    )
    return with_range_id(
        projected_df.selectExpr("*", "bigint(value IS NOT NULL) AS n"),
        "value",
        compute_range_boundaries(projected_df, "value"),
    )


def _sum_by_key(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    **extra_aggregates: str,
) -> DataFrame:
    """Sum columns per key. Null values are dropped only here, after aggregation: a row-level filter would
    be pushed down below the expression that computes them, causing a model to score every row twice.
    """
    return (
        bucketed_df.groupBy(*map(quoted, keys))
        .agg(*named(**{x: f"sum({x})" for x in sum_cols}, **extra_aggregates))
        .filter("n > 0")
    )


def _compute_range_offsets(
    bucketed_df: DataFrame,
    sum_cols: Sequence[str],
    lead_cols: Sequence[str],
    by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Compute the starting, ending and overall totals per group and range, plus the next range's first values."""
    first_by = "max_by" if descending else "min_by"
    range_totals_df = _sum_by_key(
        bucketed_df,
        [*by, RANGE_COLUMN],
        sum_cols,
        **{f"first_{x}": f"{first_by}({x}, value)" for x in lead_cols},
    )
    window_spec = _window_spec_sql(by, RANGE_COLUMN, descending)
    return range_totals_df.selectExpr(
        *map(quoted, by),
        RANGE_COLUMN,
        *[
            f"coalesce(sum({x}) OVER ({window_spec} {_PRECEDING_FRAME}), 0) AS before_{x}"
            for x in sum_cols
        ],
        *[
            f"sum({x}) OVER ({window_spec} {_CUMULATIVE_FRAME}) AS after_{x}"
            for x in sum_cols
        ],
        *[
            f"sum({x}) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS total_{x}"
            for x in sum_cols
        ],
        *[f"lead(first_{x}) OVER ({window_spec}) AS next_{x}" for x in lead_cols],
    )


def _compute_running_totals(
    value_totals_df: DataFrame,
    offsets_df: DataFrame,
    sum_cols: Sequence[str],
    lead_cols: Sequence[str],
    by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals within each range, starting from the range's offset.

    The offset row has a null ``value``, so it sorts first in the range's window and its columns are
    forward-filled. This avoids a join and the shuffle or broadcast it would require.
    """
    window_spec = _window_spec_sql([*by, RANGE_COLUMN], "value", descending)
    offset_exprs = {
        x: f"first({x}) OVER ({window_spec} {_CUMULATIVE_FRAME})"
        for x in offsets_df.columns
        if x not in value_totals_df.columns
    }
    window_exprs = {
        **offset_exprs,
        **{
            f"cum_{x}": f"{offset_exprs[f'before_{x}']} + sum({x}) OVER ({window_spec} {_CUMULATIVE_FRAME})"
            for x in sum_cols
        },
        **{
            f"next_{x}": f"coalesce(lead({x}) OVER ({window_spec}), {offset_exprs[f'next_{x}']})"
            for x in lead_cols
        },
    }
    return (
        value_totals_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *map(quoted, value_totals_df.columns),
            *[f"{sql} AS {name}" for name, sql in window_exprs.items()],
        )
        .filter("value IS NOT NULL")
    )


def _window_spec_sql(by: Sequence[str], order_col: str, descending: bool) -> str:
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))} " if by else ""
    return f"{partition_clause}ORDER BY {order_col} {'DESC' if descending else 'ASC'} NULLS FIRST"
