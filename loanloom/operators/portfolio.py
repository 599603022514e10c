"""Summarize exposure and expected loss for accounts with granted limits.

The expected loss rate in this module is limit-weighted: total expected loss divided by total limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.demographics import BATCH_DIMENSIONS
from loanloom.functions.sql import literal, named, named_struct
from loanloom.operators.slices import aggregate_by_dimensions

BASELINE = "baseline"
TUNED = "tuned"
DELTA = "delta"
COMPARISON_METRICS = (
    "approval_rate",
    "expected_loss_rate",
    "sum_limit_approved",
    "avg_limit_approved",
)

# Floating-point sums depend on summation order, so relative differences below this are treated as zero.
DELTA_TOLERANCE = 1e-9

_FUNDED_FILTER_SQL = "FILTER (WHERE limit_final > 0)"


def summarize_portfolio(accounts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary metrics for funded accounts (positive ``limit_final``). Metrics over no rows are 0."""
    return accounts_df.groupBy(*by).agg(
        *named(
            n_applications="count(1)",
            n_approved=f"count(1) {_FUNDED_FILTER_SQL}",
            approval_rate=f"nvl(try_divide(count(1) {_FUNDED_FILTER_SQL}, count(1)), 0)",
            avg_limit=f"nvl(avg(limit_final) {_FUNDED_FILTER_SQL}, 0)",
            sum_limit="nvl(sum(limit_final), 0)",
            expected_loss_total="nvl(sum(expected_loss), 0)",
            expected_loss_rate="nvl(sum(expected_loss), 0) / greatest(1, sum(limit_final))",
        )
    )


def summarize_bands(accounts_df: DataFrame) -> DataFrame:
    """Aggregate funded accounts by risk band, omitting bands with no funded accounts."""
    agg_exprs = named(
        apps=f"count(1) {_FUNDED_FILTER_SQL}",
        avg_pd=f"avg(pd_1y) {_FUNDED_FILTER_SQL}",
        avg_limit=f"avg(limit_final) {_FUNDED_FILTER_SQL}",
        sum_limit="sum(limit_final)",
        exp_loss="sum(expected_loss)",
    )
    return accounts_df.groupBy("risk_band").agg(*agg_exprs).filter("apps > 0")


def summarize_exposure(
    accounts_df: DataFrame, by: Sequence[str] = ("decision", "risk_band")
) -> DataFrame:
    """Compute the account count, total limit and expected loss per group, including unfunded accounts."""
    return accounts_df.groupBy(*by).agg(
        *named(
            n_accounts="count(1)",
            sum_limit="nvl(sum(limit_final), 0)",
            expected_loss="nvl(sum(expected_loss), 0)",
        )
    )


def scenario_summary(decisions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``recompute_scenario_limits`` output into decision rates and funded portfolio metrics per scenario."""
    return decisions_df.groupBy(*by, "scenario").agg(
        *named(
            n_applications="count(1)",
            approval_rate="avg(approved_flag)",
            review_rate="avg(review_flag)",
            decline_rate="avg(decline_flag)",
            avg_limit_approved="try_divide(sum(limit_final), sum(approved_flag))",
            sum_limit_approved="nvl(sum(limit_final), 0)",
            expected_loss_rate="nvl(try_divide(sum(expected_loss), sum(limit_final)), 0)",
        )
    )


def with_scenario_delta(summary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``DELTA`` row (tuned minus baseline) for each group that has both scenarios."""
    columns = [name for name in summary_df.columns if name not in by]
    row_struct = f"struct({', '.join(columns)})"

    def delta_sql(metric: str) -> str:
        return f"IF(abs({metric} - base.{metric}) < abs(base.{metric}) * {literal(DELTA_TOLERANCE)}, 0D, {metric} - base.{metric})"

    delta_exprs = {
        name: delta_sql(name) if name in COMPARISON_METRICS else "NULL"
        for name in columns
    }
    row_and_delta = f"array({row_struct}, {named_struct(delta_exprs | {'scenario': literal(DELTA)})})"
    baseline = F.max(F.expr(f"IF(scenario = '{BASELINE}', {row_struct}, NULL)")).over(
        Window.partitionBy(*by)
    )
    return summary_df.withColumn("base", baseline).selectExpr(
        *by,
        f"inline(IF(scenario = '{TUNED}' AND base IS NOT NULL, {row_and_delta}, array({row_struct})))",
    )


def funded_share_by_group(decisions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of funded applications by sex and by age band for each scenario."""
    agg_exprs = named(n_funded="sum(approved_flag)", approval_rate="avg(approved_flag)")
    return aggregate_by_dimensions(
        decisions_df, BATCH_DIMENSIONS, agg_exprs, [*by, "scenario"]
    )
