"""Queries for monitoring the deployed model on new applications whose outcomes are not yet known."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import FixedThresholds
from loanloom.models.reasons import get_top_risk_reasons
from loanloom.models.stumps import StumpModel
from loanloom.operators.splitting import TRAIN, filter_by_split
from loanloom.operators.stability import population_stability
from loanloom.schema import FEATURES
from loanloom.session import checkpoint
from loanloom.sources.readers import read_table


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's scores against the train split."""
    model = StumpModel.from_table(read_table(spark, data_dir, "saved_model"))
    train_scores = checkpoint(
        model.score(_read_train_split(spark, data_dir)).select("pd_month")
    )
    scored = model.score(read_table(spark, data_dir, "applications"))
    return population_stability(
        train_scores, scored, ["pd_month"], by=["batch_id"]
    ).drop("feature")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI against the train split, by application month."""
    applications = read_table(spark, data_dir, "applications").withColumn(
        "month", F.trunc("received_at", "month")
    )
    return population_stability(
        _read_train_split(spark, data_dir), applications, FEATURES, by=["month"]
    )


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing features for each application declined by the fixed thresholds."""
    model = StumpModel.from_table(read_table(spark, data_dir, "saved_model"))
    scored = model.score(read_table(spark, data_dir, "applications"))
    declined = scored.filter(F.col("pd_month") > FixedThresholds().review_upper)
    reasons = get_top_risk_reasons(model, _read_train_split(spark, data_dir), declined)
    return reasons.select(
        "row_id", "pd_month", "reason_no", "feature", "log_odds_added"
    )


def _read_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_split(read_table(spark, data_dir, "cardholders"), TRAIN)
