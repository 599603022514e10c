"""Batch scoring and decisioning jobs for new applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import BatchRule, LimitPolicy
from loanloom.models.scoring import load_model
from loanloom.operators.batches import (
    BATCH_KEYS,
    compute_batch_cutoffs,
    get_batch_keys,
    grant_by_cutoffs,
    rethreshold,
    summarize_batches,
    summarize_rethreshold,
)
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.line_files import parse_application_lines
from loanloom.operators.policies import batch_policies, with_batch_policy
from loanloom.operators.portfolio import BASELINE
from loanloom.schema import FEATURES
from loanloom.session import owns_staging, run_concurrently
from loanloom.sources.policy_pack import read_policy_pack
from loanloom.sources.readers import scan_applications, scan_lines, scan_typed
from loanloom.sources.writers import write_csv, write_json_report, write_parquet
from loanloom.staging import store

TUNED_DECISIONS_FILE = "tuned_decisions.csv"


@owns_staging
def apply_policy(
    spark: SparkSession,
    applications: str,
    model: str,
    out_dir: str,
    policy_pack: str | None = None,
    batches: str | None = None,
    policy_files: str | None = None,
    use_frozen: bool = False,
    rule: BatchRule = BatchRule(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Score applications, apply each batch's saved policy and assign limits to approved applications.

    The policy comes from a single ``policy_pack`` for all batches, or is looked up per batch in the ``batches``
    and ``policy_files`` tables. If neither is given, ``rule`` applies. Feature columns missing from a file get
    their default values, and other columns pass through. Writes ``batch_decisions`` as ``.csv`` and as
    ``.parquet``, and ``batch_summary.json``.
    """
    if bool(batches) != bool(policy_files) or (batches and policy_pack):
        raise ValueError(
            "give either policy_pack, or batches together with policy_files"
        )
    applications_df = scan_applications(
        spark, applications, only=[*FEATURES, *(BATCH_KEYS if batches else ())]
    )
    scored_df = load_model(spark, model).score(applications_df)
    batch_keys = get_batch_keys(applications_df)
    policies_df = None
    if batches:
        policies_df = batch_policies(
            scan_typed(spark, batches), scan_typed(spark, policy_files), use_frozen
        )
    elif policy_pack:
        policies_df = read_policy_pack(spark, policy_pack, use_frozen)
    return _decide_and_write(
        scored_df, batch_keys, policies_df, rule, policy, f"{out_dir}/batch"
    )


@owns_staging
def score_files(
    spark: SparkSession,
    files: str,
    model: str,
    out_dir: str,
    rule: BatchRule = BatchRule(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Score application files with differing headers and assign decisions, treating each file as one batch.

    Writes ``file_decisions`` as ``.csv`` and as ``.parquet``, and ``file_summary.json`` with a document per file.
    """
    scorer = load_model(spark, model)
    scored_df = scorer.score(parse_application_lines(scan_lines(spark, files)))
    return _decide_and_write(
        scored_df, ["file_name"], None, rule, policy, f"{out_dir}/file"
    )


def retune_batches(
    spark: SparkSession,
    decisions: str,
    out_dir: str,
    target: float = 0.10,
    review_width: float = 0.05,
    scenario: str = BASELINE,
) -> DataFrame:
    """Recompute the decisions of scored batches for a target approval rate, without rescoring.

    Writes ``tuned_decisions.csv`` and each batch's new rates and cutoffs as ``tuned_summary.json``.
    """
    scored_df = filter_by_scenario(scan_typed(spark, decisions), scenario)
    batch_keys = get_batch_keys(scored_df)
    tuned_df = rethreshold(scored_df, batch_keys, target, review_width)
    run_concurrently(
        spark,
        lambda: write_csv(tuned_df, f"{out_dir}/{TUNED_DECISIONS_FILE}"),
        lambda: write_json_report(
            summarize_rethreshold(tuned_df, batch_keys), f"{out_dir}/tuned_summary.json"
        ),
    )
    return tuned_df


def _decide_and_write(
    scored_df: DataFrame,
    batch_keys: Sequence[str],
    policies_df: DataFrame | None,
    rule: BatchRule,
    policy: LimitPolicy,
    prefix: str,
) -> DataFrame:
    """Assign decisions and limits, then write the results and batch summaries.

    Scores are materialized so that the model runs once. The cutoff and summary passes read only the columns they need.
    """
    staged_df = store(scored_df, "scored")
    scores_df = staged_df.select(*batch_keys, "pd_month")
    cutoffs_df = compute_batch_cutoffs(
        scores_df if policies_df is None else with_batch_policy(scores_df, policies_df),
        batch_keys,
        rule,
    )
    with_limits_df = grant_by_cutoffs(staged_df, cutoffs_df, batch_keys, policy)
    decisions_df, *_ = run_concurrently(
        scored_df.sparkSession,
        lambda: write_parquet(with_limits_df, f"{prefix}_decisions.parquet"),
        lambda: write_csv(with_limits_df, f"{prefix}_decisions.csv"),
        lambda: write_json_report(
            summarize_batches(with_limits_df, batch_keys), f"{prefix}_summary.json"
        ),
    )
    return decisions_df
