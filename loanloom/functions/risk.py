"""Probability of default (PD) and the risk grades derived from it."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.config import HORIZON_MONTHS, LimitPolicy
from loanloom.functions.sql import ColumnOrName, to_column

# Minimum annual PD for the High and Medium risk tiers.
HIGH_TIER_MIN_PD = 0.20
MEDIUM_TIER_MIN_PD = 0.05


def sanitize_pd(probability: ColumnOrName, missing: float | None = 0.0) -> Column:
    """Clip a probability to [0, 1], replacing null and non-finite values with ``missing``.

    The default ranks unscored accounts as lowest risk; pass 1.0 to rank them as highest risk.
    """
    value = to_column(probability).try_cast("double")
    clipped = F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
    return F.when(F.abs(value) < math.inf, clipped).otherwise(missing)


def annualize_pd(pd_month: ColumnOrName, months: int = HORIZON_MONTHS) -> Column:
    """Convert a monthly PD to the cumulative PD over the horizon, assuming independent months."""
    return 1.0 - (1.0 - to_column(pd_month)) ** float(months)


def monthly_pd(pd_1y: ColumnOrName, months: int = HORIZON_MONTHS) -> Column:
    """Invert ``annualize_pd``, returning null for values outside [0, 1]."""
    pd_1y = to_column(pd_1y)
    return F.when(pd_1y.between(0.0, 1.0), 1.0 - (1.0 - pd_1y) ** (1.0 / months))


def risk_tier(pd_1y: ColumnOrName) -> Column:
    """Map an annual PD to High, Medium or Low. A null PD maps to Low."""
    pd_1y = to_column(pd_1y)
    return (
        F.when(pd_1y >= HIGH_TIER_MIN_PD, "High")
        .when(pd_1y >= MEDIUM_TIER_MIN_PD, "Medium")
        .otherwise("Low")
    )


def risk_band(pd_1y: ColumnOrName, policy: LimitPolicy = LimitPolicy()) -> Column:
    """Return the label of the first band containing the PD (upper bound inclusive), or null for a null PD."""
    pd_1y = to_column(pd_1y)
    return F.coalesce(
        *[F.when(pd_1y <= band.upper, band.label) for band in policy.bands]
    )


def classify(score: ColumnOrName, threshold: Column | float) -> Column:
    """Return 1 (predicted default) for scores at or above the threshold, and 0 for scores below it."""
    return (to_column(score) >= threshold).cast("int")
