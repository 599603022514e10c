"""Queries that validate, flatten and score a table of JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.requests import answer_requests, check_requests
from loanloom.operators.requests import explode_records, validate_applicants
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result and any invalid fields."""
    return check_requests(
        spark,
        table_path(data_dir, "scoring_requests"),
        new_staging_path(spark, "validate_requests"),
    )


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into a typed applicant table, deduplicating retried requests."""
    validated_df = validate_applicants(read_table(spark, data_dir, "scoring_requests"))
    return explode_records(validated_df, ["request_id"]).distinct()


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of default, decision and limit for each applicant in a valid request."""
    requests_path = table_path(data_dir, "scoring_requests")
    model_path = table_path(data_dir, "saved_model")
    return answer_requests(
        spark, requests_path, model_path, new_staging_path(spark, "score_requests")
    )
