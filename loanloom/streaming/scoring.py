"""Streaming queries that score incoming applicants and assign decisions.

Only fixed thresholds are used, because per-micro-batch quantiles would make a decision depend on
arrival time. The model and thresholds are loaded once, when the query starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.config import FixedThresholds, LimitPolicy
from loanloom.functions.decisions import decide_fixed
from loanloom.models.scoring import load_model
from loanloom.operators.requests import (
    build_responses,
    process_requests,
    explode_records,
    validate_applicants,
)
from loanloom.schema import APPLICATION_SCHEMA, REQUEST_SCHEMA
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.policy_pack import load_request_thresholds
from loanloom.streaming.runtime import (
    StreamOptions,
    read_file_stream,
    read_output,
    start,
)

_OUTCOMES_TABLE = "streamed_outcomes.parquet"
_OUTCOME_SCHEMA = (
    "request_id bigint, verdict string, bad_fields string, payload string, applicant_no int, applicant_id string, "
    "pd_month double, pd_1y double, decision string, limit_final double, outcome string"
)
_SCORES_TABLE = "scores.parquet"
_SCORE_SCHEMA = "row_id bigint, batch_id bigint, pd_month double, decision string"
_LATEST_SCHEMA = "applicant_id string, sent_at timestamp_ntz, request_id bigint, applicant_no int, pd_month double, decision string"
_LATEST_ORDER_COLUMNS = (
    "sent_at",
    "request_id",
    "applicant_no",
    "pd_month",
    "decision",
)


def stream_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    out_dir: str,
    policy_file: str | None = None,
    use_frozen: bool = False,
    policy: LimitPolicy = LimitPolicy(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Process scoring requests as they arrive.

    Responses and rejected requests are appended to the two partitions of ``streamed_outcomes.parquet``,
    so a single commit covers both. The query is stateless and does not shuffle.
    """
    requests_df = read_file_stream(spark, requests, REQUEST_SCHEMA, options)
    thresholds = load_request_thresholds(spark, policy_file, use_frozen)
    outcomes = process_requests(
        requests_df, load_model(spark, model).score, thresholds, policy
    )
    output_path = f"{out_dir}/{_OUTCOMES_TABLE}"
    writer = (
        outcomes.writeStream.format("parquet")
        .option("path", output_path)
        .partitionBy("outcome")
    )
    return start(spark, writer, output_path, options)


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the outcomes that ``stream_requests`` has committed so far."""
    return read_output(spark, f"{out_dir}/{_OUTCOMES_TABLE}", _OUTCOME_SCHEMA)


def stream_applications(
    spark: SparkSession,
    applications: str,
    model: str,
    out_dir: str,
    policy_file: str | None = None,
    use_frozen: bool = False,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score incoming application files and append the scores and decisions to ``scores.parquet``."""
    applications_df = read_file_stream(spark, applications, APPLICATION_SCHEMA, options)
    thresholds = load_request_thresholds(spark, policy_file, use_frozen)
    decision = decide_fixed(
        "pd_month", thresholds.approve, thresholds.review_upper
    ).alias("decision")
    scores = (
        load_model(spark, model)
        .score(applications_df)
        .select("row_id", "batch_id", "pd_month", decision)
    )
    output_path = f"{out_dir}/{_SCORES_TABLE}"
    return start(
        spark,
        scores.writeStream.format("parquet").option("path", output_path),
        output_path,
        options,
    )


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the scores that ``stream_applications`` has committed so far."""
    return read_output(spark, f"{out_dir}/{_SCORES_TABLE}", _SCORE_SCHEMA)


def track_latest_decisions(
    spark: SparkSession,
    requests: str,
    model: str,
    out_dir: str,
    policy_file: str | None = None,
    use_frozen: bool = False,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the latest score and decision for each non-null applicant ID into ``latest_decisions``.

    Records are ordered by event time (``sent_at``) rather than arrival time, so late requests and retries
    never overwrite a newer decision. The table is the only state.
    """
    thresholds = load_request_thresholds(spark, policy_file, use_frozen)
    responses = score_applicant_stream(
        spark, requests, model, thresholds, options=options
    )
    updates = responses.filter("applicant_id IS NOT NULL").select(
        "applicant_id", *_LATEST_ORDER_COLUMNS
    )
    table = _latest_decisions_table(out_dir)
    return start(
        spark,
        updates.writeStream.foreachBatch(lambda batch, _: table.merge(batch)),
        table.folder,
        options,
    )


def read_latest_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output table of ``track_latest_decisions``."""
    return _latest_decisions_table(out_dir).read(spark)


def score_applicant_stream(
    spark: SparkSession,
    requests: str,
    model: str,
    thresholds: FixedThresholds = FixedThresholds(),
    policy: LimitPolicy = LimitPolicy(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """A stream of the records of valid requests, each with its score, decision and limit."""
    validated_df = validate_applicants(
        read_file_stream(spark, requests, REQUEST_SCHEMA, options)
    )
    scored_df = load_model(spark, model).score(
        explode_records(validated_df, ["request_id", "sent_at"])
    )
    return build_responses(scored_df, thresholds, policy)


def _latest_decisions_table(out_dir: str) -> KeyedTable:
    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct(*_LATEST_ORDER_COLUMNS)).alias("latest")
        return (
            df.groupBy("applicant_id")
            .agg(latest_record)
            .select("applicant_id", "latest.*")
        )

    return KeyedTable(f"{out_dir}/latest_decisions", _LATEST_SCHEMA, get_latest_records)
