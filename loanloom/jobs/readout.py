"""Job that scores the full cohort, producing the input for the policy jobs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs import documents
from loanloom.models.scoring import load_model
from loanloom.operators.cleaning import select_columns
from loanloom.operators.cohort import (
    ALL,
    COHORT_COLUMNS,
    grade_cohort,
    roll_up_tiers,
    slice_cohort,
)
from loanloom.operators.metrics import DEFAULT_THRESHOLD, evaluate_scores
from loanloom.schema import FEATURES, require_columns
from loanloom.session import checkpoint, run_concurrently
from loanloom.sources.files import read_text
from loanloom.sources.readers import scan_typed
from loanloom.sources.writers import write_json_report, write_rollup, write_table


def read_out_cohort(
    spark: SparkSession,
    accounts: str,
    model: str,
    out_dir: str,
    metrics: str | None = None,
    cohort_file: str = "scored_cohort.csv",
) -> DataFrame:
    """Score every labelled account with a saved model and write the cohort reports.

    Writes ``cohort_file``, ``readout_summary.json`` (using the validation threshold saved in ``metrics``),
    ``slice_by_sex.csv``, ``slice_by_age.csv``, ``slice_by_sex_age.csv`` and ``tier_rollup.csv``.
    """
    scorer = load_model(spark, model)
    labelled_df = require_columns(
        scan_typed(spark, accounts, number_as="row_id"), *FEATURES, "target"
    )
    cohort_df = checkpoint(
        select_columns(
            grade_cohort(scorer.score(labelled_df)), [*COHORT_COLUMNS, "split"]
        )
    )
    run_concurrently(
        spark,
        lambda: write_table(cohort_df, f"{out_dir}/{cohort_file}"),
        lambda: write_readout(cohort_df, load_threshold(spark, metrics), out_dir),
        lambda: _write_slices(cohort_df, out_dir),
        lambda: write_rollup(
            roll_up_tiers(cohort_df), f"{out_dir}/tier_rollup.csv", ["risk_tier"]
        ),
    )
    return cohort_df


def write_readout(cohort_df: DataFrame, threshold: float, out_dir: str) -> DataFrame:
    """Write ``readout_summary.json`` and return the ``evaluate_scores`` row behind it."""
    evaluation_df = checkpoint(
        evaluate_scores(cohort_df, threshold=threshold).drop(
            "at_star", "threshold_star"
        )
    )
    write_json_report(
        documents.build_cohort_summary(evaluation_df), f"{out_dir}/readout_summary.json"
    )
    return evaluation_df


def load_threshold(spark: SparkSession, metrics: str | None) -> float:
    """Load the best validation threshold from a metrics file, falling back to ``DEFAULT_THRESHOLD``."""
    try:
        return float(
            json.loads(metrics and read_text(spark, metrics))["valid"]["threshold_star"]
        )
    except (KeyError, TypeError, ValueError):
        return DEFAULT_THRESHOLD


def _write_slices(cohort_df: DataFrame, out_dir: str) -> None:
    slices_df = checkpoint(slice_cohort(cohort_df))
    is_all_sexes = F.col("sex_label") == ALL
    is_all_ages = F.col("age_band") == ALL
    for name, condition in {
        "sex": is_all_ages,
        "age": is_all_sexes,
        "sex_age": ~is_all_sexes & ~is_all_ages,
    }.items():
        write_rollup(
            slices_df.filter(condition),
            f"{out_dir}/slice_by_{name}.csv",
            ["sex_label", "age_band"],
        )
