"""Expressions for per-account credit limits and expected loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions.decisions import APPROVE, DECLINE, is_decision
from loanloom.functions.numbers import clip
from loanloom.functions.sql import ColumnOrName, to_column

# Tier rule: multipliers for the current limit, and the minimum limit for a High-tier account.
LOW_TIER_FACTOR = 1.1
HIGH_TIER_FACTOR = 0.6
HIGH_TIER_FLOOR = 10_000.0

# Frozen policy multipliers for accounts at or below half the threshold, and for other approved accounts.
SAFEST_FACTOR = 1.2
APPROVED_FACTOR = 0.8


def baseline_limit(
    limit_bal: ColumnOrName, pd_1y: ColumnOrName, policy: LimitPolicy = LimitPolicy()
) -> Column:
    """Scale the current limit by the multiplier of the account's risk band."""
    pd_1y = to_column(pd_1y)
    band_multipliers = [
        F.when(pd_1y <= band.upper, band.multiplier) for band in policy.bands
    ]
    return to_column(limit_bal) * F.coalesce(
        *band_multipliers, F.lit(policy.unknown_band_multiplier)
    )


def loss_rate(pd_1y: ColumnOrName, policy: LimitPolicy = LimitPolicy()) -> Column:
    """Return the expected loss per unit of credit limit."""
    return to_column(pd_1y) * policy.loss_share


def expected_loss(
    pd_1y: ColumnOrName, limit: ColumnOrName, policy: LimitPolicy = LimitPolicy()
) -> Column:
    """Return the expected loss on a credit limit over the horizon."""
    return loss_rate(pd_1y, policy) * to_column(limit)


def el_cap_multiplier(rate: ColumnOrName, budget: Column | float) -> Column:
    """Return the multiplier, capped at 1, that scales a loss rate down to the budget, or null if the rate is 0."""
    rate, budget = to_column(rate), F.lit(budget)
    return F.when(rate > 0, budget / F.greatest(rate, budget))


def el_capped_limit(
    baseline: ColumnOrName,
    multiplier: ColumnOrName,
    policy: LimitPolicy = LimitPolicy(),
) -> Column:
    """Return the recommended limit. The floor is applied last, so the result can exceed its loss budget."""
    capped = to_column(baseline) * F.coalesce(to_column(multiplier), F.lit(1.0))
    return clip(capped, policy.floor, policy.ceiling)


def fund_unless_declined(decision: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return 0 if declined and the limit otherwise, so reviews and unknown decisions are funded."""
    return F.when(is_decision(decision, DECLINE), 0.0).otherwise(to_column(limit))


def fund_approved_only(decision: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return the limit if approved and 0 otherwise."""
    return F.when(is_decision(decision, APPROVE), to_column(limit)).otherwise(0.0)


def tier_limit(limit_bal: ColumnOrName, tier: ColumnOrName) -> Column:
    """Adjust the limit by risk tier: increase for Low, keep for Medium, and reduce for High, subject to a floor."""
    limit_bal = to_column(limit_bal)
    tier = to_column(tier)
    high_tier_limit = F.greatest(limit_bal * HIGH_TIER_FACTOR, F.lit(HIGH_TIER_FLOOR))
    adjusted_limit = F.when(tier == "Low", limit_bal * LOW_TIER_FACTOR).when(
        tier == "High", high_tier_limit
    )
    return F.when(limit_bal.isNotNull(), adjusted_limit.otherwise(limit_bal))


def two_step_limit(
    limit_bal: ColumnOrName, pd_1y: ColumnOrName, threshold: Column | float
) -> Column:
    """Return the frozen policy's limit: increased up to half the threshold, reduced up to the threshold, else 0."""
    limit_bal = to_column(limit_bal)
    pd_1y = to_column(pd_1y)
    return (
        F.when(pd_1y <= threshold / 2, limit_bal * SAFEST_FACTOR)
        .when(pd_1y <= threshold, limit_bal * APPROVED_FACTOR)
        .otherwise(0.0)
    )
