"""The approval rate versus expected loss frontier, and selection of the final policy from it.

The expected-loss rate in this module is a simple mean over accounts, not weighted by credit limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.config import (
    FINAL_EL_CAP_PCT,
    FINAL_POLICY_PCTS,
    FRONTIER_PCTS,
    SHORTLIST_EL_CAP_PCT,
    LimitPolicy,
)
from loanloom.functions.decisions import APPROVE, DECLINE
from loanloom.functions.limits import two_step_limit
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.risk import annualize_pd, sanitize_pd
from loanloom.functions.sql import literal, literal_array, literal_rows, named
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.operators.cumulative import order_statistics, totals_at_cutoffs
from loanloom.operators.limits import with_annual_pd
from loanloom.operators.quantiles import (
    approximate_quantiles,
    quantile_rank_sql,
    quantile_value_sql,
)
from loanloom.schema import DEFAULT_LIMIT, require_columns
from loanloom.session import checkpoint, collect_bounded

MAX_POLICIES = 1_000

_IS_APPROVED_SQL = f"decision = '{APPROVE}'"


def trace_frontier(
    cohort: DataFrame,
    pcts: Sequence[int] = FRONTIER_PCTS,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute the loss rate and bad rate at each ``approval_pct``, approving the lowest-risk accounts first.

    The approved count is rounded half to even, and points with no approvals are omitted.
    Tied scores at a cutoff are approved in ascending ``row_id`` order.
    """
    accounts_df = _with_risk_columns(
        require_columns(cohort, "row_id", "pd_month", "target")
    )
    order_stats_df = order_statistics(
        accounts_df,
        "risk",
        literal_array(pcts),
        _prefix_size_sql("probe"),
        ["pd_1y", "target"],
    )
    points_df = checkpoint(
        order_stats_df.selectExpr(
            "probe AS approval_pct",
            "rank AS n_approved",
            f"{_prefix_loss_rate_sql(policy)} AS expected_loss_rate",
            "value AS risk",
            "rank - (cum_n - n) AS taken",
            "cum_target - target AS bad_below",
            "CASE WHEN rank = cum_n OR target = 0 THEN target END AS bad_taken",
        )
    )
    tied_points_df = points_df.filter("bad_taken IS NULL").select(
        "approval_pct", "risk", "taken"
    )
    if tied_cutoffs := [
        row.asDict()
        for row in collect_bounded(tied_points_df, len(pcts), "frontier points")
    ]:
        resolved_df = points_df.join(
            _count_defaults_in_ties(accounts_df, tied_cutoffs), "approval_pct", "left"
        )
        points_df = resolved_df.withColumn(
            "bad_taken", F.coalesce("bad_taken", "bad_in_tie")
        )
    return points_df.selectExpr(
        "approval_pct",
        "n_approved",
        "expected_loss_rate",
        "(bad_below + bad_taken) / n_approved AS approved_bad_rate",
    )


def sketch_frontier(
    cohort: DataFrame,
    pcts: Sequence[int] = FRONTIER_PCTS,
    policy: LimitPolicy = LimitPolicy(),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the frontier in two passes: estimate each ``cutoff``, then compute exact metrics at it."""
    accounts_df = _with_risk_columns(require_columns(cohort, "pd_month", "target"))
    sketch = approximate_quantiles(
        accounts_df, "risk", [pct / 100 for pct in pcts], rank_error
    ).first()
    cutoffs = dict.fromkeys(pcts) | dict(zip(pcts, sketch.quantiles or ()))
    return totals_at_cutoffs(
        accounts_df, "risk", cutoffs, ["pd_1y", "target"]
    ).selectExpr(
        "point AS approval_pct",
        "cutoff",
        "upto_n AS n_approved",
        f"{literal(policy.loss_share)} * try_divide(upto_pd_1y, upto_n) AS expected_loss_rate",
        "try_divide(upto_target, upto_n) AS approved_bad_rate",
    )


def pick_frontier_points(
    frontier_df: DataFrame,
    el_cap_pcts: Sequence[int] = (SHORTLIST_EL_CAP_PCT,),
    max_fallback_points: int = 5,
) -> DataFrame:
    """Select the highest approval rate within each expected-loss cap, falling back to the lowest-loss points."""
    sort_key = F.expr("IF(cap_met, -approval_pct, expected_loss_rate)")
    window_spec = Window.partitionBy("el_cap_pct").orderBy(
        F.desc("cap_met"), sort_key, "approval_pct"
    )
    return (
        frontier_df.selectExpr(
            "*", f"explode({literal_array(el_cap_pcts)}) AS el_cap_pct"
        )
        .withColumn("cap_met", F.expr("expected_loss_rate <= el_cap_pct / 100"))
        .withColumns(
            {
                "pick_no": F.row_number().over(window_spec),
                "any_met": F.first("cap_met").over(window_spec),
            }
        )
        .filter(f"pick_no <= IF(any_met, 1, {max_fallback_points})")
        .select(
            "el_cap_pct",
            "pick_no",
            "cap_met",
            "approval_pct",
            "expected_loss_rate",
            "approved_bad_rate",
        )
    )


def choose_policies(
    cohort: DataFrame,
    el_cap_pcts: Sequence[int] = (FINAL_EL_CAP_PCT,),
    pcts: Sequence[int] = FINAL_POLICY_PCTS,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Select the highest ``approval_pct`` within each ``el_cap_pct``, falling back to the lowest in ``pcts``.
    The output includes ``cap_met`` and ``pd_threshold_1y``, the annual PD quantile at that rate.
    """
    accounts_df = with_annual_pd(require_columns(cohort, "pd_month"))
    probes_sql = literal_rows(
        {"pct": pct, "is_cut": is_cutoff} for pct in pcts for is_cutoff in (False, True)
    )
    rank_sql = f"IF(probe.is_cut, {quantile_rank_sql('probe.pct / 100')}, {_prefix_size_sql('probe.pct')})"
    aggregates = named(
        loss_rate=f"max(IF(probe.is_cut, NULL, {_prefix_loss_rate_sql(policy)}))",
        threshold=f"max(IF(probe.is_cut, {quantile_value_sql('probe.pct / 100')}, NULL))",
    )
    candidates_df = (
        order_statistics(accounts_df, "pd_1y", probes_sql, rank_sql, ["pd_1y"])
        .groupBy("probe.pct")
        .agg(*aggregates)
    )
    return (
        candidates_df.selectExpr(
            "*", f"explode({literal_array(el_cap_pcts)}) AS el_cap_pct"
        )
        .withColumn("cap_met", F.expr("nvl(loss_rate <= el_cap_pct / 100, false)"))
        .filter(f"cap_met OR pct = {min(pcts)}")
        .groupBy("el_cap_pct")
        .agg(
            *named(
                best="max(struct(cap_met, pct AS approval_pct, threshold AS pd_threshold_1y))"
            )
        )
        .select("el_cap_pct", "best.*")
    )


def apply_policies(cohort: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Apply each policy from ``choose_policies`` to every account, adding ``pd_1y``, ``decision`` and
    ``limit_final``. Accounts exactly at the threshold are approved. No shuffle is required.
    """
    policy_rows = [
        row.asDict()
        for row in collect_bounded(
            policies_df, MAX_POLICIES, "policies to apply at once"
        )
    ]
    inline_policies_sql = f"inline(cast({literal_rows(policy_rows)} AS array<{policies_df.schema.simpleString()}>))"
    accounts_df = with_annual_pd(fill_missing_columns(cohort, DEFAULT_LIMIT)).drop(
        *policies_df.columns
    )
    return accounts_df.selectExpr("*", inline_policies_sql).withColumns(
        {
            "decision": F.expr(
                f"IF(pd_1y <= pd_threshold_1y, '{APPROVE}', '{DECLINE}')"
            ),
            "limit_final": two_step_limit(
                finite_or_null("limit_bal"), "pd_1y", F.col("pd_threshold_1y")
            ),
        }
    )


def summarize_final_portfolio(
    decisions_df: DataFrame, policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Summarize ``apply_policies`` output per policy: approval rate, loss rate, and total and mean limit."""
    return decisions_df.groupBy(
        "el_cap_pct", "cap_met", "approval_pct", "pd_threshold_1y"
    ).agg(
        *named(
            approval_rate=f"avg(int({_IS_APPROVED_SQL}))",
            expected_loss_rate=_approved_loss_rate_sql(policy),
            sum_limit=f"nvl(sum(limit_final) FILTER (WHERE {_IS_APPROVED_SQL}), 0)",
            avg_limit=f"nvl(avg(limit_final) FILTER (WHERE {_IS_APPROVED_SQL}), 0)",
        )
    )


def policy_outcome_aggregates(policy: LimitPolicy = LimitPolicy()) -> list[Column]:
    """Return aggregates comparing a policy's expected loss with observed defaults among approved accounts."""
    return named(
        n_accounts="count(1)",
        n_approved=f"count_if({_IS_APPROVED_SQL})",
        approval_rate=f"avg(int({_IS_APPROVED_SQL}))",
        expected_loss_rate=_approved_loss_rate_sql(policy),
        approved_bad_rate=f"avg(target) FILTER (WHERE {_IS_APPROVED_SQL})",
    )


def _with_risk_columns(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("risk", sanitize_pd("pd_month")).withColumn(
        "pd_1y", annualize_pd("risk")
    )


def _count_defaults_in_ties(
    accounts_df: DataFrame, cutoffs: Sequence[dict]
) -> DataFrame:
    """Count defaults among the first ``taken`` accounts tied at each cutoff. Ties may be arbitrarily large."""
    tied_df = accounts_df.filter(
        f"array_contains({literal_array(sorted({cutoff['risk'] for cutoff in cutoffs}))}, risk)"
    )
    rank_sql = "IF(probe.risk = risk, probe.taken, NULL)"
    order_stats_df = order_statistics(
        tied_df, "row_id", literal_rows(cutoffs), rank_sql, ["target"], by=["risk"]
    )
    return order_stats_df.selectExpr("probe.approval_pct", "cum_target AS bad_in_tie")


def _prefix_size_sql(pct_sql: str) -> str:
    return f"rint({pct_sql} * total_n / 100)"


def _prefix_loss_rate_sql(policy: LimitPolicy) -> str:
    """Build SQL for the mean loss rate of the first ``rank`` accounts, evaluated on an ``order_statistics`` row.

    Expressing it as the last account's PD minus a shortfall keeps it non-decreasing across cutoffs within a tie.
    """
    shortfall_sql = "((cum_n - n) * (pd_1y / n) - (cum_pd_1y - pd_1y))"
    return f"{literal(policy.loss_share)} * (pd_1y / n - {shortfall_sql} / rank)"


def _approved_loss_rate_sql(policy: LimitPolicy) -> str:
    return (
        f"{literal(policy.loss_share)} * avg(pd_1y) FILTER (WHERE {_IS_APPROVED_SQL})"
    )
