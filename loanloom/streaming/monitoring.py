"""Streaming aggregations that include late-arriving rows and ignore duplicate deliveries.

The aggregates have only a few rows per day or week, so each micro-batch overwrites the entire table.
This makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.config import LimitPolicy
from loanloom.functions.decisions import APPROVE, is_decision
from loanloom.functions.demographics import BATCH_DIMENSIONS
from loanloom.functions.sql import named
from loanloom.operators.fairness import with_parity_ratio
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.portfolio import BASELINE
from loanloom.operators.slices import aggregate_by_dimensions
from loanloom.schema import DECISION_LOG_SCHEMA
from loanloom.sources.policy_pack import load_request_thresholds
from loanloom.sources.writers import write_parquet
from loanloom.streaming.runtime import (
    StreamOptions,
    deduplicate_stream,
    read_file_stream,
    read_output,
    start,
)
from loanloom.streaming.scoring import score_applicant_stream

_DAILY_MIX_TABLE = "daily_mix.parquet"
_DAILY_MIX_SCHEMA = "request_date date, decision string, n_applicants bigint, avg_pd double, sum_limit double"
_PARITY_TABLE = "weekly_parity.parquet"
_PARITY_SCHEMA = (
    "week_start date, dimension string, group_value string, n bigint, approval_rate double, "
    "reference_group string, approval_rate_ratio_vs_ref double"
)


def monitor_daily_mix(
    spark: SparkSession,
    requests: str,
    model: str,
    out_dir: str,
    policy_file: str | None = None,
    use_frozen: bool = False,
    policy: LimitPolicy = LimitPolicy(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain applicant count, mean score and total granted limit per day and decision in ``daily_mix.parquet``."""
    thresholds = load_request_thresholds(spark, policy_file, use_frozen)
    responses = score_applicant_stream(
        spark, requests, model, thresholds, policy, options
    ).selectExpr(
        "request_id",
        "applicant_no",
        "date(sent_at) AS request_date",
        "decision",
        "pd_month",
        "limit_final",
    )
    metrics = (
        deduplicate_stream(responses, ["request_id", "applicant_no"], options)
        .groupBy("request_date", "decision")
        .agg(
            *named(
                n_applicants="count(1)",
                avg_pd="avg(pd_month)",
                sum_limit="sum(limit_final)",
            )
        )
    )
    output_path = f"{out_dir}/{_DAILY_MIX_TABLE}"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_parquet(batch_df.repartition(1), output_path)

    return start(
        spark,
        metrics.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_path,
        options,
    )


def read_daily_mix(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output table of ``monitor_daily_mix``."""
    return read_output(spark, f"{out_dir}/{_DAILY_MIX_TABLE}", _DAILY_MIX_SCHEMA)


def monitor_parity(
    spark: SparkSession,
    decisions: str,
    out_dir: str,
    scenario: str = BASELINE,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain weekly approval rates and parity ratios by sex and age band in ``weekly_parity.parquet``."""
    entries = filter_by_scenario(
        read_file_stream(spark, decisions, DECISION_LOG_SCHEMA, options), scenario
    ).select(
        "entry_id",
        "sex",
        "age",
        F.trunc(F.to_date("decided_at"), "week").alias("week_start"),
        is_decision("decision", APPROVE).alias("approved"),
    )
    deduped_df = deduplicate_stream(entries, ["entry_id"], options)
    metrics = aggregate_by_dimensions(
        deduped_df,
        BATCH_DIMENSIONS,
        named(approval_rate="avg(int(approved))"),
        ["week_start"],
    )
    output_path = f"{out_dir}/{_PARITY_TABLE}"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_parquet(
            with_parity_ratio(batch_df.repartition(1), ["week_start"]).drop("group_no"),
            output_path,
        )

    return start(
        spark,
        metrics.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_path,
        options,
    )


def read_parity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output table of ``monitor_parity``."""
    return read_output(spark, f"{out_dir}/{_PARITY_TABLE}", _PARITY_SCHEMA)
