"""Join, upsert and reporting queries for the decision log."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.numbers import finite_or_null
from loanloom.jobs.current_decisions import merge_decisions
from loanloom.jobs.reports import report_batches
from loanloom.operators.history import filter_by_scenario, migration_matrix
from loanloom.operators.joins import join_by_position, join_on_key
from loanloom.operators.portfolio import BASELINE, TUNED
from loanloom.operators.profiling import value_counts
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path

_DECISION_LOG_TABLE = "decision_log"


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decision rates, mean score and approved limits per batch, overall and by sex and age band."""
    return report_batches(
        spark,
        table_path(data_dir, _DECISION_LOG_TABLE),
        new_staging_path(spark, "batch_report"),
    )


def decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw decision values per scenario to expose inconsistent spellings."""
    raw_decisions = read_table(spark, data_dir, _DECISION_LOG_TABLE).selectExpr(
        "scenario", "nvl(decision, '(missing)') AS decision_text"
    )
    return value_counts(raw_decisions, "decision_text", by=["scenario"])


def decision_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline-to-tuned decision migration matrix, with application counts and mean risk."""
    return migration_matrix(read_table(spark, data_dir, _DECISION_LOG_TABLE))


def upsert_current_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the baseline and then the tuned entries into the current decisions table and return it."""
    log_path = table_path(data_dir, _DECISION_LOG_TABLE)
    out_dir = new_staging_path(spark, "upsert_current_decisions")
    merge_decisions(spark, log_path, out_dir, BASELINE)
    return merge_decisions(spark, log_path, out_dir, TUNED)


def join_decisions_to_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join logged decisions to their applications, keeping both columns when names collide."""
    log_cols = ("entry_id", "row_id", "batch_id", "scenario", "decision", "sex", "age")
    applications = read_table(spark, data_dir, "applications").select(
        "row_id",
        "applicant_id",
        finite_or_null("limit_bal").alias("limit_bal"),
        "batch_id",
        "sex",
        "age",
    )
    joined = join_on_key(
        read_table(spark, data_dir, _DECISION_LOG_TABLE).select(*log_cols), applications
    )
    return joined.select(
        *log_cols,
        "matched",
        "applicant_id",
        "limit_bal",
        "batch_id_coh",
        "sex_coh",
        "age_coh"
    )


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join decisions to applications by row position within each batch and flag whether their row IDs match."""
    decisions = filter_by_scenario(
        read_table(spark, data_dir, _DECISION_LOG_TABLE)
    ).select("batch_id", "entry_id", "row_id", "decision")
    applications = read_table(spark, data_dir, "applications").withColumnRenamed(
        "row_id", "paired_row_id"
    )
    cohort = applications.select(
        "batch_id", "paired_row_id", finite_or_null("limit_bal").alias("limit_bal")
    )
    joined = join_by_position(
        decisions, cohort, ["entry_id"], ["paired_row_id"], by=["batch_id"]
    )
    return joined.selectExpr(
        "* EXCEPT (row_id)", "paired_row_id = row_id AS same_application"
    )
