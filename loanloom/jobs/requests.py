"""Jobs that validate and process a table of JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.models.scoring import load_model
from loanloom.operators.requests import (
    VALID,
    VERDICT_COLUMNS,
    select_responses,
    count_deliveries,
    nullify_valid_payloads,
    process_requests,
    validate_applicants,
)
from loanloom.session import checkpoint
from loanloom.sources.policy_pack import load_request_thresholds
from loanloom.sources.readers import scan_typed
from loanloom.sources.writers import write_parquet

OUTCOMES_FILE = "outcomes.parquet"


def answer_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    out_dir: str,
    policy_file: str | None = None,
    use_frozen: bool = False,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Score every valid request and return a probability, decision and limit per applicant.

    Thresholds are loaded from ``policy_file`` if provided. A single pass writes responses to
    ``outcomes.parquet/outcome=answered`` and rejected requests, with a reason, to ``outcome=rejected``.
    """
    thresholds = load_request_thresholds(spark, policy_file, use_frozen)
    outcomes_df = process_requests(
        scan_typed(spark, requests), load_model(spark, model).score, thresholds, policy
    )
    return select_responses(
        write_parquet(outcomes_df, f"{out_dir}/{OUTCOMES_FILE}", ["outcome"])
    )


def check_requests(spark: SparkSession, requests: str, out_dir: str) -> DataFrame:
    """Judge each distinct request and write the rejected ones, unchanged, to ``quarantine.parquet``."""
    validated_df = nullify_valid_payloads(
        validate_applicants(scan_typed(spark, requests))
    ).drop("records")
    results_df = checkpoint(count_deliveries(validated_df))
    write_parquet(
        results_df.filter(F.col("verdict") != VALID), f"{out_dir}/quarantine.parquet"
    )
    return results_df.select("request_id", "n_deliveries", *VERDICT_COLUMNS)
