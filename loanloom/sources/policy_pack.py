"""Read and write policy packs: directories with a frozen policy's decisions, threshold and portfolio metrics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import FixedThresholds
from loanloom.operators.policies import resolve_policy
from loanloom.session import checkpoint, run_concurrently
from loanloom.sources.files import read_text
from loanloom.sources.readers import resolve_input_path
from loanloom.sources.versions import in_force, publishing
from loanloom.sources.writers import write_csv, write_json_report

DECISIONS_FILE = "policy_decisions.csv"
THRESHOLD_FILE = "policy_threshold.json"
PORTFOLIO_FILE = "policy_portfolio.json"

_log = logging.getLogger(__name__)


def write_policy_pack(
    decisions_df: DataFrame, portfolio_df: DataFrame, folder: str
) -> None:
    """Publish a policy pack from the account decisions and their single ``summarize_final_portfolio`` row.

    Readers continue to see the previous version until all three new files are fully written.
    """
    spark = decisions_df.sparkSession
    with publishing(spark, folder) as (_, staging_dir):
        portfolio_df, _ = run_concurrently(
            spark,
            partial(checkpoint, portfolio_df),
            partial(write_csv, decisions_df, f"{staging_dir}/{DECISIONS_FILE}"),
        )
        metrics_df = portfolio_df.select(
            "approval_rate", "expected_loss_rate", "sum_limit", "avg_limit"
        )
        write_json_report(metrics_df, f"{staging_dir}/{PORTFOLIO_FILE}")
        threshold_df = portfolio_df.select(
            "pd_threshold_1y", "approval_rate", "el_cap_pct", "cap_met"
        )
        write_json_report(threshold_df, f"{staging_dir}/{THRESHOLD_FILE}")


def read_policy(
    spark: SparkSession,
    threshold_path: str,
    portfolio_path: str | None = None,
    use_frozen: bool = False,
) -> DataFrame:
    """Return the single ``resolve_policy`` row for the given policy files, which may be missing or malformed."""
    paths = {"threshold_json": threshold_path, "portfolio_json": portfolio_path}
    json_columns = [
        F.lit(path and read_text(spark, path)).cast("string").alias(name)
        for name, path in paths.items()
    ]
    return resolve_policy(
        spark.range(1, numPartitions=1).select(*json_columns), use_frozen
    )


def read_policy_pack(
    spark: SparkSession, folder: str, use_frozen: bool = False
) -> DataFrame:
    """Call ``read_policy`` with both files taken from the pack's current version. ``folder`` must exist."""
    folder = resolve_input_path(spark, folder)
    return read_policy(
        spark, f"{folder}/{THRESHOLD_FILE}", f"{folder}/{PORTFOLIO_FILE}", use_frozen
    )


def load_request_thresholds(
    spark: SparkSession, policy_file: str | None, use_frozen: bool = False
) -> FixedThresholds:
    """Load the thresholds for serving requests from ``policy_file``, or return the defaults if it is None."""
    if policy_file is None:
        return FixedThresholds()
    policy = read_policy(
        spark, in_force(spark, policy_file), use_frozen=use_frozen
    ).first()
    if policy.threshold_file != "read":
        _log.warning(
            "%s is %s; the fallback thresholds apply",
            policy_file,
            policy.threshold_file,
        )
    return FixedThresholds(policy.thr_request, policy.review_upper_request)
