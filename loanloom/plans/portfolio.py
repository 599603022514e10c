"""Queries for credit limits, exposure and expected loss."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import FixedThresholds
from loanloom.functions.limits import expected_loss
from loanloom.functions.numbers import finite_or_null
from loanloom.jobs.batches import TUNED_DECISIONS_FILE, retune_batches
from loanloom.jobs.limits import compare_portfolios, read_decisions, set_limits
from loanloom.jobs.policy import SEARCH_DECISIONS_FILE, search_threshold
from loanloom.operators import portfolio
from loanloom.operators.batches import decide_batch
from loanloom.operators.cohort import grade_cohort, roll_up_tiers, slice_cohort
from loanloom.operators.limits import (
    grant_limits,
    recommend_limits,
    recompute_scenario_limits,
    with_annual_pd,
)
from loanloom.operators.sweep import compute_loss_sensitivity
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path

_LIMIT_COLUMNS = (
    "pd_1y",
    "risk_band",
    "baseline_limit",
    "el_cap_multiplier",
    "limit_rec",
)


def exposure_by_decision_and_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exposure and expected loss with the lowest-risk 5% of accounts approved and the next 10% reviewed."""
    decisions = decide_batch(read_table(spark, data_dir, "scored_cohort"), by=())
    return portfolio.summarize_exposure(
        grant_limits(with_annual_pd(decisions), fund_reviews=False)
    )


def el_capped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's risk band and recommended limit under the expected-loss cap, before any decision."""
    recommended = recommend_limits(
        with_annual_pd(read_table(spark, data_dir, "scored_cohort"))
    )
    return recommended.select(
        "row_id",
        *_LIMIT_COLUMNS,
        expected_loss("pd_1y", "limit_rec").alias("expected_loss"),
    )


def loss_assumption_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of approved accounts' exposure and expected loss to the loss assumptions."""
    cohort = read_table(spark, data_dir, "scored_cohort")
    return compute_loss_sensitivity(
        cohort.filter(finite_or_null("pd_month") <= FixedThresholds().approve)
    )


def tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the limit changes suggested by the tier rule, by risk tier."""
    return roll_up_tiers(grade_cohort(read_table(spark, data_dir, "scored_cohort")))


def cohort_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted risk, tier mix, limits and actual defaults by sex, by age band and by both."""
    return slice_cohort(grade_cohort(read_table(spark, data_dir, "scored_cohort")))


def assign_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a limit under the expected-loss cap to every baseline decision except declines."""
    limits = set_limits(
        spark,
        *_decision_input_paths(data_dir),
        new_staging_path(spark, "assign_limits"),
    )
    return limits.select(
        "entry_id", "row_id", "decision", *_LIMIT_COLUMNS, "limit_final"
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approvals, exposure and expected loss for the funded baseline portfolio."""
    return portfolio.summarize_portfolio(_compute_baseline_limits(spark, data_dir))


def portfolio_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funded baseline portfolio by risk band."""
    return portfolio.summarize_bands(_compute_baseline_limits(spark, data_dir))


def searched_policy_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold search, assign limits from its decisions file and summarize exposure and expected loss."""
    cohort_path = table_path(data_dir, "scored_cohort")
    out_dir = new_staging_path(spark, "searched_policy_portfolio")
    search_threshold(spark, cohort_path, out_dir)
    return portfolio.summarize_exposure(
        set_limits(spark, f"{out_dir}/{SEARCH_DECISIONS_FILE}", cohort_path, out_dir)
    )


def scenario_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit, expected loss and decision flags for each logged decision, funding approvals only."""
    limits = recompute_scenario_limits(
        read_decisions(spark, *_decision_input_paths(data_dir))
    )
    flag_columns = ("approved_flag", "review_flag", "decline_flag")
    return limits.select(
        "entry_id",
        "row_id",
        "scenario",
        "pd_1y",
        "limit_final",
        "expected_loss",
        *flag_columns,
    )


def scenario_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funded approval rates by sex and age band for the baseline and tuned scenarios."""
    limits = recompute_scenario_limits(
        read_decisions(spark, *_decision_input_paths(data_dir))
    )
    return portfolio.funded_share_by_group(limits).drop("group_no")


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's baseline and tuned portfolio metrics and their differences."""
    return compare_portfolios(
        spark,
        *_decision_input_paths(data_dir),
        new_staging_path(spark, "compare_scenarios"),
    )


def retune_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune each batch to a 10% target and compare the resulting portfolio with the baseline."""
    log_path, applications_path = _decision_input_paths(data_dir)
    out_dir = new_staging_path(spark, "retune_and_compare")
    retune_batches(spark, log_path, out_dir)
    return compare_portfolios(
        spark,
        log_path,
        applications_path,
        out_dir,
        tuned=f"{out_dir}/{TUNED_DECISIONS_FILE}",
    )


def _decision_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "decision_log"), table_path(data_dir, "applications")


def _compute_baseline_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = read_decisions(
        spark, *_decision_input_paths(data_dir), portfolio.BASELINE
    )
    return grant_limits(with_annual_pd(decisions), fund_reviews=True)
