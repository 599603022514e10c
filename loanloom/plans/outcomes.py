"""Queries for the performance of approved applications since account opening."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.reports import report_booked_fairness
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.outcomes import booked_performance, vintage_curves
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path

_TABLES = ("decision_log", "application_outcomes")


def booked_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realised and expected defaults and losses for approved applications, by batch and scenario."""
    decision_log, outcomes = (read_table(spark, data_dir, name) for name in _TABLES)
    return booked_performance(decision_log, outcomes, ["batch_id", "scenario"])


def booked_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's decision rates, realised bad rate and expected loss overall, by sex and by age band."""
    log_path, outcomes_path = (table_path(data_dir, name) for name in _TABLES)
    return report_booked_fairness(
        spark,
        log_path,
        outcomes_path,
        new_staging_path(spark, "booked_fairness_report"),
    ).drop("review_rate")


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted first-year cumulative default rates for baseline approvals, by monthly vintage."""
    decision_log, outcomes = (read_table(spark, data_dir, name) for name in _TABLES)
    return vintage_curves(filter_by_scenario(decision_log), outcomes)
