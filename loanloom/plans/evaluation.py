"""Model evaluation queries: ranking and default prediction metrics for the scored cohort."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.demographics import COHORT_DIMENSIONS
from loanloom.jobs.readout import write_readout
from loanloom.jobs.training import write_curve
from loanloom.operators import metrics
from loanloom.operators.slices import GROUP_KEYS, expand_groups, label_groups
from loanloom.operators.splitting import VALID, filter_by_split
from loanloom.session import checkpoint, new_staging_path
from loanloom.sources.readers import read_table

_SPLIT_KEYS = ("split",)


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC, average precision, Brier score and optimal threshold for each split."""
    evaluation = metrics.evaluate_scores(
        read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
    )
    return evaluation.select(
        "split", "n", "pos_rate", "auc", "average_precision", "brier", "threshold_star"
    )


def approx_split_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each split's AUC to within 0.002 without sorting, for frequent monitoring."""
    return metrics.approximate_auc(
        read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact ROC curve for each split, omitting redundant points."""
    points = metrics.roc_points(
        read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
    )
    write_curve(points, f"{new_staging_path(spark, 'roc_curve')}/roc.csv")
    return points


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact precision-recall curve for each split."""
    points = checkpoint(
        metrics.precision_recall_points(
            read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
        )
    )
    write_curve(points, f"{new_staging_path(spark, 'pr_curve')}/precision_recall.csv")
    return points


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's confusion matrix at 0.5 and at its optimal threshold."""
    evaluation = metrics.evaluate_scores(
        read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
    )
    return metrics.confusion_by_rule(evaluation, _SPLIT_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each of the ``confusion_matrices``."""
    return metrics.class_report(
        confusion_matrices(spark, data_dir), [*_SPLIT_KEYS, "threshold_rule"]
    )


def cohort_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate scores on the full cohort using the validation split's optimal threshold."""
    cohort = read_table(spark, data_dir, "scored_cohort")
    threshold = metrics.youden_threshold(filter_by_split(cohort, VALID))
    return write_readout(
        cohort, threshold, new_staging_path(spark, "cohort_readout")
    ).selectExpr(
        "n",
        "pos_rate AS base_prevalence",
        "auc",
        "average_precision",
        "brier",
        "at_threshold.thr AS threshold_star",
        *[f"at_threshold.{cell}" for cell in metrics.CONFUSION_CELLS],
        f"{metrics.accuracy_sql('at_threshold.')} AS accuracy",
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by score decile for each split."""
    return metrics.calibration_by_decile(
        read_table(spark, data_dir, "scored_cohort"), by=_SPLIT_KEYS
    )


def model_quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics for each sex and age band."""
    grouped = expand_groups(
        read_table(spark, data_dir, "scored_cohort"), COHORT_DIMENSIONS
    )
    return label_groups(
        metrics.evaluate_scores(grouped, by=GROUP_KEYS), COHORT_DIMENSIONS
    ).selectExpr(
        "dimension",
        "group_value",
        "n",
        "pos_rate AS bad_rate",
        "mean_score AS mean_pd",
        "auc",
        "brier",
    )
