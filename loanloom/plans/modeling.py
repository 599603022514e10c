"""Queries for feature encoding and for training, explaining and scoring probability of default (PD) models."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.calibration import (
    CALIBRATED_MODEL_FOLDER,
    calibrate_model,
    decide_calibrated,
)
from loanloom.jobs.challenger import review_challenger
from loanloom.jobs.readout import read_out_cohort
from loanloom.jobs.training import trace_training, train_model, write_feature_importance
from loanloom.models import encoding, importance
from loanloom.models.boosted import BoostedModel
from loanloom.models.calibration import evaluate_calibration, fit_calibration
from loanloom.models.scoring import load_model
from loanloom.operators.batches import decide_batch
from loanloom.operators.splitting import TRAIN, VALID, filter_by_split
from loanloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanloom.session import checkpoint, new_staging_path
from loanloom.sources.readers import read_table, table_path


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input's vector index, name and scaling parameters, fitted on the train split."""
    train = filter_by_split(read_table(spark, data_dir, "cardholders"), TRAIN)
    return encoding.describe_inputs(spark, encoding.fit_inputs(train))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's active one-hot indicators and its count of categories unseen in training."""
    indicators = encoding.fit_indicators(
        filter_by_split(read_table(spark, data_dir, "cardholders"), TRAIN)
    )
    return encoding.one_hot(
        read_table(spark, data_dir, "applications"), indicators, "names"
    ).selectExpr(
        "row_id",
        "array_join(names, ',') AS indicators",
        f"{len(CATEGORICAL_FEATURES)} - size(names) AS n_unseen",
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features using the train split's median and interquartile range."""
    accounts = read_table(spark, data_dir, "cardholders").selectExpr(
        "row_id", "split", *NUMERIC_FEATURES
    )
    return encoding.robust_scale(
        accounts, encoding.fit_scalers(filter_by_split(accounts, TRAIN))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each cardholder's feature vector, storing the feature names in the column metadata."""
    accounts = read_table(spark, data_dir, "cardholders")
    assembled = encoding.assemble_features(
        accounts, encoding.fit_inputs(filter_by_split(accounts, TRAIN))
    )
    return assembled.select("row_id", "split", "target", "features")


def train_pd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a PD model, save it with its reports and return the holdout scores."""
    return train_model(
        spark,
        table_path(data_dir, "cardholders"),
        new_staging_path(spark, "train_pd_model"),
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a PD model with an early stopping patience of ten rounds, and return the per-round losses."""
    return trace_training(
        spark,
        table_path(data_dir, "cardholders"),
        new_staging_path(spark, "early_stopping_curve"),
    )


def score_with_reloaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application scores and decisions from a reloaded model, alongside its scores before saving."""
    model = BoostedModel.fit(
        filter_by_split(read_table(spark, data_dir, "cardholders"), TRAIN)
    )
    path = new_staging_path(spark, "model")
    model.save(spark, path)
    scored = load_model(spark, path).score(
        model.score(read_table(spark, data_dir, "applications"), "pd_before_save")
    )
    scores = checkpoint(
        scored.select("row_id", "batch_id", "pd_before_save", "pd_month")
    )
    return decide_batch(scores).select(*scores.columns, "decision")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the drop in validation AUC when each input is permuted."""
    accounts = read_table(spark, data_dir, "cardholders")
    model = BoostedModel.fit(filter_by_split(accounts, TRAIN))
    return write_feature_importance(
        model, accounts, new_staging_path(spark, "permutation_importance")
    ).drop("n")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its top ten inputs by permutation importance."""
    return importance.top_features(permutation_importance(spark, data_dir)).drop(
        "base_auc"
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's permutation importance per feature, measured by validation AUC."""
    model = load_model(spark, table_path(data_dir, "saved_model"))
    validation = filter_by_split(read_table(spark, data_dir, "cardholders"), VALID)
    return importance.permutation_importance(model, validation).drop("importance_rank")


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cardholder with the deployed model and add a risk tier and suggested limit."""
    accounts_path = table_path(data_dir, "cardholders")
    model_path = table_path(data_dir, "saved_model")
    return read_out_cohort(
        spark, accounts_path, model_path, new_staging_path(spark, "score_cohort")
    ).drop("split")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the monthly PDs on the validation split and evaluate the effect on each split."""
    cohort = read_table(spark, data_dir, "scored_cohort")
    return evaluate_calibration(cohort, fit_calibration(filter_by_split(cohort, VALID)))


def decide_with_calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate, save and reload the deployed model, then return raw and calibrated application decisions."""
    out_dir = new_staging_path(spark, "decide_with_calibrated_model")
    calibrate_model(
        spark,
        table_path(data_dir, "cardholders"),
        table_path(data_dir, "saved_model"),
        out_dir,
    )
    model_path = f"{out_dir}/{CALIBRATED_MODEL_FOLDER}"
    decisions = decide_calibrated(
        spark, table_path(data_dir, "applications"), model_path, out_dir
    )
    score_columns = ("intercept", "slope", "pd_raw", "pd_month", "pd_1y")
    return decisions.select(
        "row_id", "batch_id", *score_columns, "decision_raw", "decision", "limit_final"
    )


def challenger_model_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled accounts with the deployed model and a retrained challenger, adding both AUCs per split."""
    raw_path = table_path(data_dir, "raw_accounts")
    model_path = table_path(data_dir, "saved_model")
    return review_challenger(
        spark, raw_path, model_path, new_staging_path(spark, "challenger_model_review")
    )
