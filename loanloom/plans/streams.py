"""Streaming queries. Each one processes all available input and returns its stream's output table."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.boosted import BoostedModel
from loanloom.operators.requests import select_responses
from loanloom.operators.splitting import TRAIN, filter_by_split
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path
from loanloom.streaming import monitoring, scoring


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the responses to all valid requests."""
    out_dir = new_staging_path(spark, "score_request_stream")
    scoring.stream_requests(
        spark, *_request_and_model_paths(data_dir), out_dir
    ).awaitTermination()
    return select_responses(scoring.read_outcomes(spark, out_dir))


def stream_daily_decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicant count, mean probability of default and granted limits by day and decision."""
    out_dir = new_staging_path(spark, "stream_daily_decision_mix")
    monitoring.monitor_daily_mix(
        spark, *_request_and_model_paths(data_dir), out_dir
    ).awaitTermination()
    return monitoring.read_daily_mix(spark, out_dir)


def stream_latest_decision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest score and decision for each non-null applicant ID."""
    out_dir = new_staging_path(spark, "stream_latest_decision_upsert")
    scoring.track_latest_decisions(
        spark, *_request_and_model_paths(data_dir), out_dir
    ).awaitTermination()
    return scoring.read_latest_decisions(spark, out_dir).drop("sent_at")


def stream_parity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly approval parity of the baseline decisions by sex and age band."""
    out_dir = new_staging_path(spark, "stream_parity_monitor")
    monitoring.monitor_parity(
        spark, table_path(data_dir, "decision_log"), out_dir
    ).awaitTermination()
    return monitoring.read_parity(spark, out_dir)


def stream_trained_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then assign a score and decision to each streamed application."""
    out_dir = new_staging_path(spark, "stream_trained_model_scores")
    model_path = f"{out_dir}/model"
    BoostedModel.fit(
        filter_by_split(read_table(spark, data_dir, "cardholders"), TRAIN)
    ).save(spark, model_path)
    scoring.stream_applications(
        spark, table_path(data_dir, "applications"), model_path, out_dir
    ).awaitTermination()
    return scoring.read_scores(spark, out_dir)


def _request_and_model_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "scoring_requests"), table_path(data_dir, "saved_model")
