"""Scoring and decisioning queries for batches of new applications."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.decisions import decision_counts
from loanloom.functions.sql import named
from loanloom.jobs.batches import apply_policy, retune_batches
from loanloom.jobs.late_batches import decide_at_closing, redo_late_batches
from loanloom.jobs.policy import freeze_policy
from loanloom.models.scoring import load_model
from loanloom.operators.batches import (
    compute_batch_cutoffs,
    checkpoint_batch_scores,
    decide_by_cutoffs,
    grant_by_cutoffs,
    sketch_batch_cutoffs,
    summarize_batches,
)
from loanloom.operators.policies import (
    batch_policies,
    decide_by_policy,
    with_batch_policy,
)
from loanloom.operators.slices import rank_groups_by_size
from loanloom.session import new_staging_path
from loanloom.sources.policy_pack import read_policy_pack
from loanloom.sources.readers import read_table, table_path


def resolve_batch_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's application count and effective thresholds after applying all fallbacks."""
    batch_counts = (
        read_table(spark, data_dir, "applications").groupBy("batch_id").count()
    )
    return (
        _load_batch_policies(spark, data_dir)
        .join(batch_counts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "policy_id",
            "nvl(count, 0) AS n_applications",
            "threshold_file",
            "thr_batch",
            "approval_rate",
            "thr_request",
            "review_upper_request",
        )
    )


def apply_policy_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's score, decision and credit limit under its batch's saved policy."""
    decisions = apply_policy(
        spark,
        table_path(data_dir, "applications"),
        table_path(data_dir, "saved_model"),
        new_staging_path(spark, "apply_policy_to_batches"),
        batches=table_path(data_dir, "batches"),
        policy_files=table_path(data_dir, "policy_files"),
    )
    return decisions.select(
        "row_id",
        "batch_id",
        "pd_month",
        "pd_1y",
        "thr_approve",
        "review_upper",
        "decision",
        "limit_final",
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's thresholds, decision rates and approved limits under its saved policy."""
    return _summarize_with_policies(
        _load_batch_policies(spark, data_dir), _score_applications(spark, data_dir)
    )


def apply_frozen_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the policy's frozen threshold to each application, independently of the rest of its batch."""
    decisions = decide_by_policy(
        _score_applications(spark, data_dir),
        _load_batch_policies(spark, data_dir, use_frozen=True),
    )
    return decisions.select(
        "row_id",
        "batch_id",
        "pd_month",
        "thr_source",
        "thr_approve",
        "review_upper",
        "decision",
    )


def apply_frozen_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze a policy pack on the scored cohort, reload it and summarize each batch under that policy."""
    pack_dir = new_staging_path(spark, "apply_frozen_pack")
    freeze_policy(spark, table_path(data_dir, "scored_cohort"), pack_dir)
    return _summarize_with_policies(
        read_policy_pack(spark, pack_dir, use_frozen=True),
        _score_applications(spark, data_dir),
    )


def approx_batch_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate approval and review thresholds per batch, with exact counts of the resulting decisions."""
    scores = checkpoint_batch_scores(_score_applications(spark, data_dir))
    agg_exprs = named(
        n="count(1)", thr_approve="max(thr_approve)", review_upper="max(review_upper)"
    )
    return (
        decide_by_cutoffs(scores, sketch_batch_cutoffs(scores))
        .groupBy("batch_id")
        .agg(*agg_exprs, *decision_counts())
    )


def rerun_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process batches at close, reprocess those with late-arriving applications and return the stored decisions."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("applications", "batches", "saved_model")
    ]
    out_dir = new_staging_path(spark, "rerun_late_batches")
    decide_at_closing(spark, *input_paths, out_dir)
    return redo_late_batches(spark, *input_paths, out_dir)


def rethreshold_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune each batch's baseline decisions to a 10% target with a 5% review window."""
    tuned = retune_batches(
        spark,
        table_path(data_dir, "decision_log"),
        new_staging_path(spark, "rethreshold_batches"),
    )
    return tuned.select(
        "entry_id",
        "row_id",
        "batch_id",
        "previous_decision",
        "decision",
        "thr_pd_month",
        "q_low",
        "q_high",
    )


def ranked_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each batch's sex and age groups by ascending size for the batch charts."""
    return rank_groups_by_size(
        read_table(spark, data_dir, "applications"), by=["batch_id"]
    )


def _score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, table_path(data_dir, "saved_model")).score(
        read_table(spark, data_dir, "applications")
    )


def _summarize_with_policies(
    policies: DataFrame, scored_applications: DataFrame
) -> DataFrame:
    scores = checkpoint_batch_scores(scored_applications)
    return summarize_batches(
        grant_by_cutoffs(
            scores, compute_batch_cutoffs(with_batch_policy(scores, policies))
        )
    )


def _load_batch_policies(
    spark: SparkSession, data_dir: str, use_frozen: bool = False
) -> DataFrame:
    batches = read_table(spark, data_dir, "batches")
    policy_files = read_table(spark, data_dir, "policy_files")
    return batch_policies(batches, policy_files, use_frozen)
