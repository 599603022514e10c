"""Jobs that report on batch decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions.demographics import OVERALL_DIMENSION
from loanloom.jobs import documents
from loanloom.operators.batches import get_batch_keys, batch_slices
from loanloom.operators.fairness import (
    fairness_by_group,
    with_parity_ratio,
    overall_rates,
)
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.outcomes import booked_fairness
from loanloom.operators.portfolio import BASELINE
from loanloom.operators.slices import get_available_dimensions
from loanloom.schema import find_first_column
from loanloom.session import checkpoint
from loanloom.sources.readers import scan_typed
from loanloom.sources.writers import write_csv, write_json_report

# Candidate credit limit columns, in priority order: computed by a job, then recorded by an underwriter.
LIMIT_COLUMNS = ("limit_final", "limit_granted")


def report_batches(
    spark: SparkSession, decisions: str, out_dir: str, scenario: str = BASELINE
) -> DataFrame:
    """Report decision rates, mean score and approved limits per batch.

    Writes ``batch_overview.json``, and ``batch_slices.csv`` partitioned by dimension (sex and age band).
    Slices and metrics are omitted if their source column is missing.
    """
    decisions_df = filter_by_scenario(scan_typed(spark, decisions), scenario)
    report_df = checkpoint(
        batch_slices(
            decisions_df,
            find_first_column(LIMIT_COLUMNS, decisions_df.columns),
            get_batch_keys(decisions_df),
        )
    )
    is_overall = F.col("dimension") == OVERALL_DIMENSION.name
    overview_df = report_df.filter(is_overall).drop(
        "dimension", "group_value", "group_no"
    )
    write_json_report(
        overview_df.withColumnRenamed("n", "n_applications"),
        f"{out_dir}/batch_overview.json",
    )
    _write_by_dimension(report_df.filter(~is_overall), f"{out_dir}/batch_slices.csv")
    return report_df.drop("group_no")


def report_fairness(
    spark: SparkSession,
    decisions: str,
    out_dir: str,
    scenario: str = BASELINE,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compare decisions across sex and age groups within each batch.

    Writes ``fairness_groups.csv``, with one partition per dimension available in the input, and
    the nested ``fairness_summary.json``.
    """
    decisions_df = filter_by_scenario(scan_typed(spark, decisions), scenario)
    batch_keys = get_batch_keys(decisions_df)
    groups_df = checkpoint(
        fairness_by_group(
            decisions_df,
            find_first_column(LIMIT_COLUMNS, decisions_df.columns),
            batch_keys,
        )
    )
    _write_by_dimension(groups_df, f"{out_dir}/fairness_groups.csv")
    summary_df = documents.fairness_summary(
        overall_rates(decisions_df, batch_keys, policy),
        groups_df,
        get_available_dimensions(decisions_df),
        batch_keys,
    )
    write_json_report(summary_df, f"{out_dir}/fairness_summary.json")
    return groups_df.drop("group_no")


def report_booked_fairness(
    spark: SparkSession,
    decisions: str,
    outcomes: str,
    out_dir: str,
    scenario: str = BASELINE,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compare decisions, realised bad rate and expected loss across sex and age groups within each batch.

    ``outcomes`` contains the monthly reports for booked accounts. Writes ``booked_fairness_groups.csv``, with
    one partition per dimension available in the input, and the nested ``booked_fairness_summary.json``.
    """
    decisions_df = filter_by_scenario(scan_typed(spark, decisions), scenario)
    batch_keys = get_batch_keys(decisions_df)
    report_df = checkpoint(
        booked_fairness(decisions_df, scan_typed(spark, outcomes), batch_keys, policy)
    )
    is_overall = F.col("dimension") == OVERALL_DIMENSION.name
    groups_df = with_parity_ratio(report_df.filter(~is_overall), batch_keys)
    overall_df = report_df.filter(is_overall).drop(
        "dimension", "group_value", "group_no"
    )
    overall_df = overall_df.withColumnRenamed("n", "n_applications")
    _write_by_dimension(groups_df, f"{out_dir}/booked_fairness_groups.csv")
    summary_df = documents.fairness_summary(
        overall_df, groups_df, get_available_dimensions(decisions_df), batch_keys
    )
    write_json_report(summary_df, f"{out_dir}/booked_fairness_summary.json")
    return report_df.drop("group_no")


def _write_by_dimension(groups_df: DataFrame, path: str) -> None:
    sorted_df = groups_df.sortWithinPartitions(
        "dimension", *get_batch_keys(groups_df), "group_no"
    )
    write_csv(sorted_df.drop("group_no"), path, ["dimension"])
