"""Expressions that derive Approve, Review and Decline decisions from cutoffs and parse recorded decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, to_column

APPROVE = "Approve"
REVIEW = "Review"
DECLINE = "Decline"
DECISIONS = (APPROVE, REVIEW, DECLINE)
RATE_NAMES = ("approval_rate", "review_rate", "decline_rate")


def decide_fixed(
    score: ColumnOrName, approve: Column | float, review_upper: Column | float
) -> Column:
    """Return Approve up to ``approve``, Review up to ``review_upper``, and Decline for higher or null scores."""
    score = to_column(score)
    return (
        F.when(score <= approve, APPROVE)
        .when(score <= review_upper, REVIEW)
        .otherwise(DECLINE)
    )


def decide_with_review(
    score: ColumnOrName,
    approve: Column,
    review_cutoff: Column,
    higher_is_riskier: Column,
) -> Column:
    """Return the decision for a score whose direction is set by ``higher_is_riskier``. Null scores return null.

    A score equal to a cutoff falls in the lower interval. Approval is checked first, so an approval threshold
    beyond the review cutoff produces no Review decisions.
    """
    score = to_column(score)
    reversed_rule = (
        F.when(score > approve, APPROVE)
        .when(score > review_cutoff, REVIEW)
        .otherwise(DECLINE)
    )
    decision = F.when(
        higher_is_riskier, decide_fixed(score, approve, review_cutoff)
    ).otherwise(reversed_rule)
    return F.when(score.isNotNull(), decision)


def is_decision(
    column: ColumnOrName, decision: str, ignore_case: bool = True
) -> Column:
    """Check whether ``column`` equals ``decision``. The comparison is null-safe and does not trim whitespace."""
    column = to_column(column)
    return (
        F.lower(column).eqNullSafe(decision.lower())
        if ignore_case
        else column.eqNullSafe(decision)
    )


def normalize_decision(column: ColumnOrName) -> Column:
    """Return the canonical spelling of a decision, or Other if it is not recognized."""
    return F.coalesce(
        *[F.when(is_decision(column, name), name) for name in DECISIONS], F.lit("Other")
    )


def decision_flags(
    column: ColumnOrName, limit_final: ColumnOrName
) -> dict[str, Column]:
    """Return 0/1 indicator columns for ``withColumns``. An account counts as approved only if its limit is positive."""
    return {
        "approved_flag": F.when(to_column(limit_final) > 0, 1).otherwise(0),
        "review_flag": is_decision(column, REVIEW).cast("int"),
        "decline_flag": is_decision(column, DECLINE).cast("int"),
    }


def decision_rates(
    column: ColumnOrName = "decision", ignore_case: bool = True
) -> list[Column]:
    """Return aggregates for the rate of each decision. Other values and nulls count only in the denominator."""
    column = to_column(column)
    return [
        F.avg(is_decision(column, decision, ignore_case).cast("int")).alias(name)
        for decision, name in zip(DECISIONS, RATE_NAMES)
    ]


def decision_counts(column: ColumnOrName = "decision") -> list[Column]:
    """Return the ``n_approve``, ``n_review`` and ``n_decline`` aggregates. Only canonical spellings are counted."""
    column = to_column(column)
    return [
        F.count_if(column == decision).alias(f"n_{decision.lower()}")
        for decision in DECISIONS
    ]
