"""Resolve saved policy files into effective thresholds.

A policy consists of two JSON strings, ``threshold_json`` and ``portfolio_json``. Either may be absent (null)
or malformed, and a key whose value is not a JSON number is treated as absent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.config import (
    FALLBACK_THRESHOLDS,
    REVIEW_UPPER_FACTOR,
    BatchRule,
    FixedThresholds,
)
from loanloom.functions.decisions import decide_fixed
from loanloom.functions.risk import monthly_pd
from loanloom.functions.text import parse_json_numbers
from loanloom.operators.batches import BATCH_KEYS, get_batch_keys
from loanloom.operators.lookup import attach_thresholds
from loanloom.schema import require_columns

# Keys that may hold the monthly threshold for batch scoring, in order of precedence.
BATCH_THRESHOLD_KEYS = ("thr_pd_m", "thr_approve", "threshold", "threshold_approve")
_THRESHOLD_KEYS = (
    *BATCH_THRESHOLD_KEYS,
    "thr_pd_month",
    "review_upper",
    "pd_threshold_1y",
)


def resolve_policy(policy_files_df: DataFrame, use_frozen: bool = False) -> DataFrame:
    """Replace the two JSON columns with each row's effective policy settings.

    - ``threshold_file``: absent, malformed or read. If malformed, both files are ignored.
    - For batches: ``thr_batch`` (the first non-zero threshold, or null) and ``approval_rate``.
    - For single applicants: ``thr_request``, ``review_upper_request`` and their ``thr_source``.

    The annual threshold saved with a frozen policy is used only if ``use_frozen`` is set. It is then
    converted to a monthly threshold and used as a fallback wherever the file has none.
    """
    parsed_df = policy_files_df.withColumns(
        {
            "_thresholds": parse_json_numbers("threshold_json", _THRESHOLD_KEYS),
            "_portfolio": parse_json_numbers("portfolio_json", ["approval_rate"]),
        }
    )
    is_absent = F.col("threshold_json").isNull()
    is_parsed = F.col("_thresholds").isNotNull()
    monthly_thr = F.col("_thresholds.thr_pd_month")
    frozen_thr = (
        monthly_pd(F.col("_thresholds.pd_threshold_1y"))
        if use_frozen
        else F.lit(None).cast("double")
    )
    batch_thresholds = [
        F.nullifzero(F.col(f"_thresholds.{key}")) for key in BATCH_THRESHOLD_KEYS
    ]
    rate = F.col("_portfolio.approval_rate")
    approve_thr = F.coalesce(monthly_thr, frozen_thr, F.lit(FixedThresholds().approve))
    review_upper = F.coalesce(
        F.col("_thresholds.review_upper"), approve_thr * REVIEW_UPPER_FACTOR
    )
    source = (
        F.when(~is_parsed, "fallback")
        .when(monthly_thr.isNotNull(), "monthly")
        .when(frozen_thr.isNotNull(), "annual")
    )
    return parsed_df.withColumns(
        {
            "threshold_file": F.when(is_absent, "absent")
            .when(is_parsed, "read")
            .otherwise("malformed"),
            "thr_batch": F.coalesce(*batch_thresholds, frozen_thr),
            "approval_rate": F.when(
                (is_absent | is_parsed) & rate.between(0, 1), rate
            ).otherwise(BatchRule().approval_rate),
            "thr_source": source.otherwise("default"),
            "thr_request": F.when(is_parsed, approve_thr).otherwise(
                FALLBACK_THRESHOLDS.approve
            ),
            "review_upper_request": F.when(is_parsed, review_upper).otherwise(
                FALLBACK_THRESHOLDS.review_upper
            ),
        }
    ).drop("threshold_json", "portfolio_json", "_thresholds", "_portfolio")


def batch_policies(
    batches_df: DataFrame, policy_files_df: DataFrame, use_frozen: bool = False
) -> DataFrame:
    """Apply ``resolve_policy`` to each batch. A null or unknown ``policy_id`` is treated as having no files."""
    json_df = policy_files_df.select("policy_id", "threshold_json", "portfolio_json")
    return resolve_policy(
        batches_df.select("batch_id", "policy_id").join(json_df, "policy_id", "left"),
        use_frozen,
    )


def with_batch_policy(scores_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Add the columns ``compute_batch_cutoffs`` needs from resolved policies (one per batch, or one global row)."""
    keys = get_batch_keys(policies_df)
    return attach_thresholds(
        require_columns(scores_df, *keys),
        policies_df.select(*keys, "approval_rate", "thr_batch"),
        keys,
    )


def decide_by_policy(scores_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Decide each application independently, using the fixed thresholds of its batch's policy."""
    thresholds_df = policies_df.selectExpr(
        *BATCH_KEYS,
        "thr_source",
        "thr_request AS thr_approve",
        "review_upper_request AS review_upper",
    )
    fallback_values = {
        "thr_source": "fallback",
        "thr_approve": FALLBACK_THRESHOLDS.approve,
        "review_upper": FALLBACK_THRESHOLDS.review_upper,
    }
    joined_df = attach_thresholds(scores_df, thresholds_df, BATCH_KEYS).fillna(
        fallback_values
    )
    return joined_df.withColumn(
        "decision",
        decide_fixed("pd_month", F.col("thr_approve"), F.col("review_upper")),
    )
