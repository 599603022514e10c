"""Lending policy and model settings. Operators and jobs take these as parameters."""

import math
from dataclasses import dataclass
from enum import Enum

SEED = 42
HORIZON_MONTHS = 12

# Quantiles at which outliers are clipped.
CLIP_QUANTILES = (0.001, 0.999)

# Expected-loss caps, in percent, for shortlisted policies and for the final frozen policy.
SHORTLIST_EL_CAP_PCT = 10
FINAL_EL_CAP_PCT = 12

# Approval rates, in percent, reported on the frontier and allowed for a frozen policy.
FRONTIER_PCTS = range(5, 81)
FINAL_POLICY_PCTS = range(3, 81)


@dataclass(frozen=True)
class RiskBand:
    """A band of annual default probabilities up to ``upper``, with the multiplier applied to the current limit."""

    label: str
    upper: float
    multiplier: float


@dataclass(frozen=True)
class LimitPolicy:
    """Loss assumptions and the bounds of a recommended credit limit."""

    loss_given_default: float = 0.85
    utilization: float = 0.40
    el_budget: float = 0.03
    floor: float = 1_000.0
    ceiling: float = 200_000.0
    bands: tuple[RiskBand, ...] = (
        RiskBand("A (<=2%)", 0.02, 1.2),
        RiskBand("B (2–5%)", 0.05, 1.0),
        RiskBand("C (5–10%)", 0.10, 0.8),
        RiskBand("D (>10%)", math.inf, 0.5),
    )
    unknown_band_multiplier: float = 0.7

    @property
    def loss_share(self) -> float:
        """The fraction of a credit limit that is lost on default."""
        return self.loss_given_default * self.utilization


class Share(Enum):
    """How a threshold search interprets its target percentage.

    With ``COMPLEMENT`` a target of t% selects the lowest-risk (100 - t)%, so lowering it selects more accounts.
    With ``TARGET`` it selects the lowest-risk t%, so lowering it selects fewer.
    """

    COMPLEMENT = "complement"
    TARGET = "target"

    def selected_pct(self, target_pct: int) -> int:
        """Return the percentage of accounts selected by ``target_pct``."""
        return target_pct if self is Share.TARGET else 100 - target_pct


@dataclass(frozen=True)
class ThresholdSearch:
    """Settings for a search that lowers the target in 1-point steps until the selection meets the bad-rate cap."""

    target_pct: int = 55
    lowest_pct: int = 20
    max_bad_rate: float = 0.10
    review_width_pct: int = 10
    share: Share = Share.COMPLEMENT

    def __post_init__(self) -> None:
        if not 0 <= self.lowest_pct <= self.target_pct <= 100:
            raise ValueError("a search needs 0 <= lowest_pct <= target_pct <= 100")


@dataclass(frozen=True)
class SweepGrid:
    """Parameter grid with one threshold search per combination of starting target and bad-rate cap."""

    target_pcts: tuple[int, ...] = (35, 40, 45, 50, 55, 60, 65, 70)
    bad_cap_pcts: tuple[int, ...] = (6, 8, 10, 12)
    lowest_pct: int = 20
    share: Share = Share.COMPLEMENT

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.lowest_pct
            <= min(self.target_pcts)
            <= max(self.target_pcts)
            <= 100
        ):
            raise ValueError("a sweep needs 0 <= lowest_pct <= every target_pct <= 100")


@dataclass(frozen=True)
class BatchRule:
    """Quantile rule that approves the lowest-risk fraction of a batch and sends the next band to review."""

    approval_rate: float = 0.05
    review_band: float = 0.10
    max_review_quantile: float = 0.99


@dataclass(frozen=True)
class FixedThresholds:
    """Cutoffs on the monthly default probability, applied to each applicant independently."""

    approve: float = 0.05
    review_upper: float = 0.0725


# Review cutoff as a multiple of the approval threshold, used when a policy file does not specify one.
REVIEW_UPPER_FACTOR = 1.45
# Used when a policy file is missing or unreadable.
FALLBACK_THRESHOLDS = FixedThresholds(approve=0.05, review_upper=0.07)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the gradient-boosted credit default model.

    ``early_stopping_share`` of each class is held out for validation. Training stops once ``patience`` consecutive
    rounds fail to reduce the validation loss by more than the tolerance. A share of 0 fits all ``max_trees``.
    ``start_at_base_rate`` applies balanced class weights, which widens the score spread of the lowest-risk accounts.
    """

    learning_rate: float = 0.05
    max_depth: int = 7
    min_leaf_rows: int = 25
    start_at_base_rate: bool = False
    max_trees: int = 100
    max_bins: int = 255
    early_stopping_share: float = 0.10
    early_stopping_tolerance: float = 1e-7
    patience: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.patience, self.max_trees) < 1
            or not 0 <= self.early_stopping_share < 1
        ):
            raise ValueError(
                "boosting needs a tree, a patience of at least 1, and rows that are not set aside"
            )
