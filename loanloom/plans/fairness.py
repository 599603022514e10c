"""Fairness queries that compare decisions across sex and age groups."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.demographics import BATCH_DIMENSIONS
from loanloom.jobs.reports import report_fairness
from loanloom.operators.fairness import overall_rates
from loanloom.operators.frontier import (
    apply_policies,
    choose_policies,
    policy_outcome_aggregates,
)
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.slices import aggregate_by_dimensions
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's decision rates by sex and age group, using the largest group as the reference."""
    return report_fairness(
        spark,
        table_path(data_dir, "decision_log"),
        new_staging_path(spark, "fairness_report"),
    )


def fairness_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's overall decision rates and loss proxy as a benchmark for its groups."""
    return overall_rates(
        filter_by_scenario(read_table(spark, data_dir, "decision_log")), ["batch_id"]
    )


def fairness_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's approval rate, observed bad rate and expected loss under the frozen policy."""
    cohort = read_table(spark, data_dir, "scored_cohort")
    group_metrics = aggregate_by_dimensions(
        apply_policies(cohort, choose_policies(cohort)),
        BATCH_DIMENSIONS,
        policy_outcome_aggregates(),
    )
    return group_metrics.select(
        "dimension",
        "group_value",
        "n_accounts",
        "approval_rate",
        "approved_bad_rate",
        "expected_loss_rate",
    )
