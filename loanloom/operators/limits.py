"""Add annual PD, credit limits and expected loss to scored accounts. None of these transformations shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions import limits
from loanloom.functions.decisions import decision_flags
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.risk import annualize_pd, risk_band, sanitize_pd


def with_annual_pd(df: DataFrame, score_col: str = "pd_month") -> DataFrame:
    """Add ``pd_1y`` from the monthly score, which is clipped to [0, 1] and treated as 0 if missing."""
    return df.withColumn("pd_1y", annualize_pd(sanitize_pd(score_col)))


def recommend_limits(df: DataFrame, policy: LimitPolicy = LimitPolicy()) -> DataFrame:
    """Add ``risk_band``, ``baseline_limit``, ``el_cap_multiplier`` and the recommended limit ``limit_rec``,
    derived from ``pd_1y`` and ``limit_bal``."""
    pd_1y = F.col("pd_1y")
    banded_df = df.withColumns(
        {
            "risk_band": risk_band(pd_1y, policy),
            "baseline_limit": limits.baseline_limit(
                finite_or_null("limit_bal"), pd_1y, policy
            ),
            "el_cap_multiplier": limits.el_cap_multiplier(
                limits.loss_rate(pd_1y, policy), policy.el_budget
            ),
        }
    )
    return banded_df.withColumn(
        "limit_rec",
        limits.el_capped_limit("baseline_limit", "el_cap_multiplier", policy),
    )


def grant_limits(
    decisions_df: DataFrame, fund_reviews: bool, policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Apply ``recommend_limits``, then add ``limit_final`` and its ``expected_loss``.

    If ``fund_reviews`` is set, all decisions except declines are funded; otherwise only approvals are.
    """
    funding_rule = (
        limits.fund_unless_declined if fund_reviews else limits.fund_approved_only
    )
    limits_df = recommend_limits(decisions_df, policy).withColumn(
        "limit_final", funding_rule("decision", "limit_rec")
    )
    return limits_df.withColumn(
        "expected_loss", limits.expected_loss("pd_1y", "limit_final", policy)
    )


def recompute_scenario_limits(
    decisions_df: DataFrame, policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Grant limits to approvals only and add the 0/1 decision flags aggregated by scenario reports."""
    limits_df = grant_limits(
        with_annual_pd(decisions_df), fund_reviews=False, policy=policy
    )
    return limits_df.withColumns(decision_flags("decision", "limit_final"))


def with_exposure(df: DataFrame, policy: LimitPolicy = LimitPolicy()) -> DataFrame:
    """Add each account's contribution if approved, as non-null measures for running totals:
    ``funded`` (1 if it has a limit), ``exposure`` and ``loss``."""
    exposure_df = recommend_limits(with_annual_pd(df), policy).selectExpr(
        "*", "int(limit_rec IS NOT NULL) AS funded", "nvl(limit_rec, 0D) AS exposure"
    )
    return exposure_df.withColumns(
        {
            "pd_month": finite_or_null("pd_month"),
            "loss": limits.expected_loss("pd_1y", "exposure", policy),
        }
    )
