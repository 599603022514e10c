"""Queries for searching for and finalizing a lending policy on the scored cohort."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import Share, SweepGrid, ThresholdSearch
from loanloom.functions.risk import sanitize_pd
from loanloom.jobs.end_to_end import raw_to_policy
from loanloom.jobs.policy import (
    decide_at_youden,
    freeze_policy,
    run_frontier,
    run_sweep,
    search_threshold,
)
from loanloom.operators import frontier, sweep, thresholds
from loanloom.operators.quantiles import restore_column_names, stack_columns
from loanloom.operators.ranking import with_global_row_number
from loanloom.operators.splitting import VALID, filter_by_split
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path

_COHORT_TABLE = "scored_cohort"
_SCORE_COLUMNS = ("pd_month", "risk_score")
_SEARCH_COLUMNS = ("row_id", "decision", "thr_approve", "score_direction", "cap_met")
_SWEEP_METRICS = (
    "cap_met",
    "approval_rate",
    "approved_bad_rate",
    "expected_loss_rate",
    "sum_limit",
    "avg_limit",
)


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from the outcomes whether higher values mean higher risk, for each score column."""
    scores = stack_columns(
        read_table(spark, data_dir, _COHORT_TABLE), _SCORE_COLUMNS, keep=["target"]
    )
    directions = thresholds.infer_score_direction(
        scores, "value", "target", ["column_no"]
    )
    return restore_column_names(directions, _SCORE_COLUMNS, "score_col").fillna(
        {"n": 0, "higher_is_riskier": True}
    )


def pick_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold search with a 10% bad-rate cap and return each account's decision."""
    decisions = search_threshold(
        spark,
        table_path(data_dir, _COHORT_TABLE),
        new_staging_path(spark, "pick_thresholds"),
    )
    return decisions.select(*_SEARCH_COLUMNS)


def pick_thresholds_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign decisions by ``risk_score``, lowering the approval target from 55% to meet the bad-rate cap."""
    cohort = read_table(spark, data_dir, _COHORT_TABLE)
    search_config = ThresholdSearch(share=Share.TARGET)
    return thresholds.decide_by_search(
        cohort, "risk_score", "target", search_config
    ).select(*_SEARCH_COLUMNS)


def threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the threshold search and the resulting decisions for each score column."""
    scores = stack_columns(
        read_table(spark, data_dir, _COHORT_TABLE), _SCORE_COLUMNS, keep=["target"]
    )
    decisions = thresholds.decide_by_search(scores, "value", "target", by=["column_no"])
    summary = restore_column_names(
        thresholds.summarize_search(decisions, ["column_no"]),
        _SCORE_COLUMNS,
        "score_col",
    )
    count_columns = [name for name in summary.columns if name.startswith("n_")]
    return summary.fillna(
        {"higher_is_riskier": True, "cap_met": False, **dict.fromkeys(count_columns, 0)}
    )


def risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by ascending risk, across the cohort and within each split."""
    cohort = read_table(spark, data_dir, _COHORT_TABLE).select(
        "row_id", "split", sanitize_pd("pd_month").alias("pd_clean")
    )
    globally_ranked = with_global_row_number(
        cohort, ["pd_clean", "row_id"], name="risk_rank"
    )
    ranked = with_global_row_number(
        globally_ranked, ["risk_rank"], by=["split"], name="split_rank"
    )
    return ranked.selectExpr("*", f"risk_rank / {cohort.count()} AS rank_share")


def cumulative_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cutoff table: cumulative accounts, defaults, exposure and expected loss at each distinct score."""
    return sweep.cutoff_table(read_table(spark, data_dir, _COHORT_TABLE))


def evaluate_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio metrics at each whole-percent cutoff on the monthly PD."""
    return sweep.portfolio_at_cutoffs(read_table(spark, data_dir, _COHORT_TABLE))


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio metrics for each combination of approval target and bad-rate cap."""
    sweep_results = run_sweep(
        spark,
        table_path(data_dir, _COHORT_TABLE),
        new_staging_path(spark, "policy_sweep"),
    )
    return sweep_results.select("bad_cap_pct", "target_pct", *_SWEEP_METRICS)


def policy_sweep_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sweep with the target as the approval rate, so lowering it approves fewer accounts."""
    sweep_results = sweep.sweep_policies(
        read_table(spark, data_dir, _COHORT_TABLE), SweepGrid(share=Share.TARGET)
    )
    return sweep_results.select(
        "bad_cap_pct", "target_pct", "final_pct", *_SWEEP_METRICS
    )


def best_sweep_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten policies by total limit per loss cap (1%, 7%, 10%), or by lowest loss rate if none meets it."""
    return sweep.shortlist_policies(
        sweep.sweep_policies(read_table(spark, data_dir, _COHORT_TABLE)), (1, 7, 10)
    )


def policy_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected-loss rate and bad rate by approval rate, approving the lowest-risk accounts first."""
    return run_frontier(
        spark,
        table_path(data_dir, _COHORT_TABLE),
        new_staging_path(spark, "policy_frontier"),
    )


def approx_policy_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frontier from approximate cutoffs, each directly usable as a threshold."""
    return frontier.sketch_frontier(read_table(spark, data_dir, _COHORT_TABLE))


def best_frontier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest approval rate per loss cap (0%, 5%, 10%, 12%), or the closest points if none meets it."""
    return frontier.pick_frontier_points(
        frontier.trace_frontier(read_table(spark, data_dir, _COHORT_TABLE)),
        (0, 5, 10, 12),
    )


def finalize_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions and limits at the highest approval rate that meets the 12% expected-loss cap."""
    decisions = freeze_policy(
        spark,
        table_path(data_dir, _COHORT_TABLE),
        new_staging_path(spark, "finalize_policy"),
    )
    return decisions.select(
        "row_id",
        "pd_1y",
        "decision",
        "limit_final",
        "approval_pct",
        "pd_threshold_1y",
        "cap_met",
    )


def final_portfolio_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final policy's threshold and portfolio metrics for loss caps from 0% to 20%."""
    cohort = read_table(spark, data_dir, _COHORT_TABLE)
    return frontier.summarize_final_portfolio(
        frontier.apply_policies(
            cohort, frontier.choose_policies(cohort, range(0, 21, 2))
        )
    )


def holdout_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a policy using only the validation split and backtest it on each split."""
    cohort = read_table(spark, data_dir, _COHORT_TABLE)
    decisions = frontier.apply_policies(
        cohort, frontier.choose_policies(filter_by_split(cohort, VALID))
    )
    return decisions.groupBy("split", "pd_threshold_1y").agg(
        *frontier.policy_outcome_aggregates()
    )


def raw_to_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, training, scoring and policy selection in one job and return each valid account's decision."""
    decisions = raw_to_policy(
        spark,
        table_path(data_dir, "raw_accounts"),
        new_staging_path(spark, "raw_to_policy_run"),
    )
    return decisions.select(
        "row_id", "target", "split", "pd_month", "pd_1y", "pd_threshold_1y", "decision"
    )


def decide_at_youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign decisions to all accounts using the threshold that maximizes Youden's J on the validation split."""
    decisions = decide_at_youden(
        spark,
        table_path(data_dir, _COHORT_TABLE),
        new_staging_path(spark, "decide_at_youden_threshold"),
    )
    return decisions.select(
        "row_id", "split", "decision", "threshold_star", "review_upper", "youden_j"
    )
