"""Fairness metrics: decision rates by demographic group, compared with the largest group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions.decisions import APPROVE, decision_rates, is_decision
from loanloom.functions.demographics import BATCH_DIMENSIONS, Dimension
from loanloom.functions.limits import loss_rate
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.risk import sanitize_pd
from loanloom.operators.slices import aggregate_by_dimensions
from loanloom.schema import require_columns

# Replaces a zero approval rate in the reference group, so any approvals in other groups give a very large ratio.
ZERO_RATE_TOLERANCE = 1e-9


def fairness_by_group(
    decisions_df: DataFrame,
    limit: str | None,
    by: Sequence[str] = (),
    dimensions: Sequence[Dimension] = BATCH_DIMENSIONS,
) -> DataFrame:
    """Compute decision rates (case-insensitive), mean score, mean approved limit and parity ratio per group."""
    granted_limit = finite_or_null(limit) if limit else F.lit(None).cast("double")
    aggregates = [
        *decision_rates(),
        F.avg(finite_or_null("pd_month")).alias("avg_pd"),
        F.avg(F.when(is_decision("decision", APPROVE), granted_limit)).alias(
            "avg_limit_approved"
        ),
    ]
    return with_parity_ratio(
        aggregate_by_dimensions(
            require_columns(decisions_df, "decision", "pd_month"),
            dimensions,
            aggregates,
            by,
        ),
        by,
    )


def with_parity_ratio(groups_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``reference_group`` and ``approval_rate_ratio_vs_ref`` to per-group metrics.

    The reference is the largest group in each dimension, with ties broken by lowest code or youngest age band.
    """
    window_spec = Window.partitionBy(*by, "dimension").orderBy(F.desc("n"), "group_no")
    reference_rate = F.first(F.nullifzero("approval_rate")).over(window_spec)
    return groups_df.withColumns(
        {
            "reference_group": F.first("group_value").over(window_spec),
            "approval_rate_ratio_vs_ref": F.col("approval_rate")
            / F.coalesce(reference_rate, F.lit(ZERO_RATE_TOLERANCE)),
        }
    )


def overall_rates(
    decisions_df: DataFrame, by: Sequence[str] = (), policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Compute overall decision rates and a loss proxy: the mean monthly loss rate regardless of decision."""
    loss_proxy = F.avg(loss_rate(sanitize_pd("pd_month"), policy)).alias(
        "expected_loss_rate_proxy"
    )
    grouped = require_columns(decisions_df, "decision", "pd_month").groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n_applications"), *decision_rates(), loss_proxy
    )
