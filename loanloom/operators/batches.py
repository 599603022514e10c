"""Batch decisioning based on each batch's score distribution or a saved policy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.config import BatchRule, LimitPolicy
from loanloom.functions.decisions import APPROVE, decide_fixed, decision_rates
from loanloom.functions.demographics import BATCH_DIMENSIONS, OVERALL_DIMENSION
from loanloom.functions.numbers import finite_or_null, finite_or_null_sql
from loanloom.functions.sql import literal, named
from loanloom.operators.limits import grant_limits, with_annual_pd
from loanloom.operators.lookup import attach_thresholds, lookup_join
from loanloom.operators.quantiles import approximate_quantiles, quantile_table
from loanloom.operators.slices import aggregate_by_dimensions
from loanloom.schema import require_columns
from loanloom.session import checkpoint

BATCH_KEYS = ("batch_id",)


def get_batch_keys(df: DataFrame) -> tuple[str, ...]:
    """Return ``BATCH_KEYS`` if ``batch_id`` exists, otherwise no keys, so all rows form a single batch."""
    return BATCH_KEYS if "batch_id" in df.columns else ()


def checkpoint_batch_scores(
    scored_df: DataFrame, by: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Checkpoint only the columns needed for cutoffs and summaries, to avoid rescoring on later passes."""
    return checkpoint(scored_df.select(*by, "pd_month", "limit_bal"))


def compute_batch_cutoffs(
    scored_df: DataFrame, by: Sequence[str] = BATCH_KEYS, rule: BatchRule = BatchRule()
) -> DataFrame:
    """Compute ``thr_approve`` and ``review_upper`` per batch as exact quantiles of ``pd_month``.

    Saved policy columns take precedence where present and non-null: ``approval_rate`` overrides the
    rule's rate, and ``thr_batch`` overrides the approval quantile.
    """
    policy_cols = [
        name for name in ("approval_rate", "thr_batch") if name in scored_df.columns
    ]
    approval_sql = literal(rule.approval_rate)
    if "approval_rate" in policy_cols:
        approval_sql = f"nvl(approval_rate, {approval_sql})"
    review_sql = f"least({approval_sql} + {literal(rule.review_band)}, {literal(rule.max_review_quantile)})"
    quantiles = {"thr_approve": approval_sql, "review_upper": review_sql}
    cutoffs_df = quantile_table(
        _nullify_non_finite_scores(scored_df),
        "pd_month",
        quantiles,
        [*by, *policy_cols],
    )
    if "thr_batch" in policy_cols:
        cutoffs_df = cutoffs_df.withColumn(
            "thr_approve", F.coalesce("thr_batch", "thr_approve")
        )
    return cutoffs_df.select(*by, *quantiles)


def sketch_batch_cutoffs(
    scored_df: DataFrame,
    by: Sequence[str] = BATCH_KEYS,
    rule: BatchRule = BatchRule(),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the rule's approval and review cutoffs per batch in a single pass."""
    quantiles = [
        rule.approval_rate,
        min(rule.approval_rate + rule.review_band, rule.max_review_quantile),
    ]
    sketch_df = approximate_quantiles(
        _nullify_non_finite_scores(scored_df), "pd_month", quantiles, rank_error, by
    )
    return sketch_df.selectExpr(
        *by, "quantiles[0] AS thr_approve", "quantiles[1] AS review_upper"
    )


def decide_by_cutoffs(
    scored_df: DataFrame, cutoffs_df: DataFrame, by: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Add the batch's ``thr_approve`` and ``review_upper`` and the resulting ``decision`` to each row."""
    decision = decide_fixed(
        finite_or_null("pd_month"), F.col("thr_approve"), F.col("review_upper")
    )
    return attach_thresholds(scored_df, cutoffs_df, by).withColumn("decision", decision)


def decide_batch(
    scored_df: DataFrame, by: Sequence[str] = BATCH_KEYS, rule: BatchRule = BatchRule()
) -> DataFrame:
    """Assign decisions using ``compute_batch_cutoffs``. Checkpoint the input first if rescoring is expensive."""
    return decide_by_cutoffs(scored_df, compute_batch_cutoffs(scored_df, by, rule), by)


def grant_by_cutoffs(
    scored_df: DataFrame,
    cutoffs_df: DataFrame,
    by: Sequence[str] = BATCH_KEYS,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Apply ``decide_by_cutoffs``, add annual PD and assign a credit limit to each approved application."""
    return grant_limits(
        with_annual_pd(decide_by_cutoffs(scored_df, cutoffs_df, by)),
        fund_reviews=False,
        policy=policy,
    )


def rethreshold(
    scored_df: DataFrame,
    by: Sequence[str] = BATCH_KEYS,
    target_rate: float = 0.10,
    review_width: float = 0.05,
) -> DataFrame:
    """Recompute decisions for scored batches, with a review band from ``q_low`` to ``q_high``.

    The band is centred on ``thr_pd_month``, the quantile at ``target_rate``, so the automatic approval
    rate is ``target_rate - review_width / 2``. An existing decision is renamed to ``previous_decision``.
    """
    quantiles = {
        "thr_pd_month": target_rate,
        "q_low": max(target_rate - review_width / 2, 0.0),
        "q_high": min(target_rate + review_width / 2, 1.0),
    }
    cutoffs_df = quantile_table(
        _nullify_non_finite_scores(scored_df), "pd_month", quantiles, by
    )
    previous_df = scored_df.drop("previous_decision").withColumnRenamed(
        "decision", "previous_decision"
    )
    decision = decide_fixed(finite_or_null("pd_month"), F.col("q_low"), F.col("q_high"))
    return attach_thresholds(previous_df, cutoffs_df, by).withColumn(
        "decision", decision
    )


def mark_late(applications_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Add ``is_late``, which flags applications received after their batch closed (false for unknown batches)."""
    joined_df = lookup_join(
        applications_df, batches_df.select("batch_id", "closed_at"), BATCH_KEYS
    )
    return joined_df.withColumn(
        "is_late", F.expr("nvl(received_at > closed_at, false)")
    ).drop("closed_at")


def summarize_batches(
    decisions_df: DataFrame, by: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Summarize cutoff-based decisions per batch: row count, decision rates, cutoffs and approved limits."""
    return decisions_df.groupBy(*by).agg(
        *named(n_applications="count(1)"),
        *decision_rates(ignore_case=False),
        *named(thr_pd_month="max(thr_approve)", review_upper="max(review_upper)"),
        *_approved_limit_aggregates("limit_final"),
    )


def summarize_rethreshold(
    decisions_df: DataFrame, by: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Summarize ``rethreshold`` output per batch: row count, new decision rates and cutoffs."""
    return decisions_df.groupBy(*by).agg(
        *named(n_applications="count(1)"),
        *decision_rates(ignore_case=False),
        *named(
            thr_pd_month="max(thr_pd_month)", q_low="max(q_low)", q_high="max(q_high)"
        ),
    )


def batch_slices(
    decisions_df: DataFrame, limit_col: str | None, by: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Compute decision rates, mean score and approved limits per batch: overall, by sex and by age band.

    Decision values must match exactly to be counted. ``limit_col`` is the optional granted limit column.
    """
    aggregates = decision_rates(ignore_case=False)
    if "pd_month" in decisions_df.columns:
        aggregates += named(avg_pd=f"avg({finite_or_null_sql('pd_month')})")
    if limit_col:
        aggregates += _approved_limit_aggregates(limit_col)
    return aggregate_by_dimensions(
        require_columns(decisions_df, "decision"),
        (OVERALL_DIMENSION, *BATCH_DIMENSIONS),
        aggregates,
        by,
    )


def _approved_limit_aggregates(limit_col: str) -> list[Column]:
    approved_limit_sql = (
        f"IF(decision = '{APPROVE}', {finite_or_null_sql(limit_col)}, NULL)"
    )
    return named(
        avg_limit_approved=f"avg({approved_limit_sql})",
        sum_limit_approved=f"nvl(sum({approved_limit_sql}), 0)",
    )


def _nullify_non_finite_scores(scored_df: DataFrame) -> DataFrame:
    return require_columns(scored_df, "pd_month").withColumn(
        "pd_month", finite_or_null("pd_month")
    )
