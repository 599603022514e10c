"""Test that streaming results match batch results regardless of input order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.config import Boosting
from loanloom.models.boosted import BoostedModel
from loanloom.operators.requests import select_responses, select_rejections
from loanloom.operators.splitting import TRAIN, filter_by_split
from loanloom.plans import streams, streams_sql
from loanloom.plans.requests_sql import VALIDATE_REQUESTS_SQL
from loanloom.sources.readers import read_table, table_path
from loanloom.streaming import monitoring, scoring
from loanloom.streaming.runtime import STATE_SETTINGS, StreamOptions
from tests.support import assert_same_rows, decide, run_sql

SINGLE_FILE_BATCH_OPTIONS = StreamOptions(max_files_per_batch=1)


@pytest.fixture
def model(awkward_tables) -> str:
    return table_path(awkward_tables, "saved_model")


@pytest.fixture
def feed(awkward_tables, tmp_path, setting):
    """Provide a function that streams a table as three files of shuffled rows and returns the output directory.

    The query stops after two files and its last checkpoint commit is deleted to simulate a crash just
    after writing that micro-batch. On restart, it must replay the batch and process the third file.
    """
    setting("spark.sql.shuffle.partitions", "2")

    def run_stream(table_name: str, start_query) -> str:
        arrow_table = pq.read_table(table_path(awkward_tables, table_name))
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        input_dir.mkdir()
        for part in (0, 1):
            pq.write_table(
                arrow_table.take(shuffled_indices[part::3]),
                input_dir / f"{part}.parquet",
            )
        start_query(str(input_dir), str(output_dir)).awaitTermination()
        delete_checkpoint_commit(output_dir, 1)
        pq.write_table(
            arrow_table.take(shuffled_indices[2::3]), input_dir / "2.parquet"
        )
        start_query(str(input_dir), str(output_dir)).awaitTermination()
        return str(output_dir)

    return run_stream


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    (commits_dir,) = output_dir.glob("*.checkpoint/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_each_delivery_is_scored_or_rejected_exactly_once(
    spark, feed, model, awkward_tables
):
    def start_query(input_dir: str, output_dir: str):
        return scoring.stream_requests(
            spark, input_dir, model, output_dir, options=SINGLE_FILE_BATCH_OPTIONS
        )

    output_dir = feed("scoring_requests", start_query)
    outcomes_df = scoring.read_outcomes(spark, output_dir)
    assert_same_rows(
        select_responses(outcomes_df).collect(),
        run_sql(streams_sql.SCORE_REQUEST_STREAM_SQL, awkward_tables)[1],
    )
    rejections_sql = f"""
        SELECT request_id, verdict, bad_fields, payload
        FROM scoring_requests JOIN ({VALIDATE_REQUESTS_SQL}) USING (request_id) WHERE verdict <> 'valid'"""
    assert_same_rows(
        select_rejections(outcomes_df).collect(),
        run_sql(rejections_sql, awkward_tables)[1],
    )


def test_late_requests_do_not_overwrite_newer_decisions(
    spark, feed, model, awkward_tables
):
    def start_query(input_dir: str, output_dir: str):
        return scoring.track_latest_decisions(
            spark, input_dir, model, output_dir, options=SINGLE_FILE_BATCH_OPTIONS
        )

    latest_df = scoring.read_latest_decisions(
        spark, feed("scoring_requests", start_query)
    ).drop("sent_at")
    assert_same_rows(
        latest_df.collect(),
        run_sql(streams_sql.STREAM_LATEST_DECISION_UPSERT_SQL, awkward_tables)[1],
    )


def test_daily_metrics_deduplicate_retries(spark, feed, model, awkward_tables):
    def start_query(input_dir: str, output_dir: str):
        return monitoring.monitor_daily_mix(
            spark, input_dir, model, output_dir, options=SINGLE_FILE_BATCH_OPTIONS
        )

    daily_mix_df = monitoring.read_daily_mix(
        spark, feed("scoring_requests", start_query)
    )
    assert_same_rows(
        daily_mix_df.collect(),
        run_sql(streams_sql.STREAM_DAILY_DECISION_MIX_SQL, awkward_tables)[1],
    )


@pytest.mark.parametrize("retry_horizon", [None, "1 day"])
def test_weekly_parity_includes_late_records(
    spark, feed, awkward_tables, retry_horizon
):
    options = StreamOptions(max_files_per_batch=1, retry_horizon=retry_horizon)
    output_dir = feed(
        "decision_log",
        lambda source, sink: monitoring.monitor_parity(
            spark, source, sink, options=options
        ),
    )
    expected = run_sql(streams_sql.STREAM_PARITY_MONITOR_SQL, awkward_tables)[1]
    assert_same_rows(monitoring.read_parity(spark, output_dir).collect(), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_trained_model_streaming_scores_match_batch_scores(
    spark, feed, awkward_tables, tmp_path
):
    train_df = filter_by_split(read_table(spark, awkward_tables, "cardholders"), TRAIN)
    fitted = BoostedModel.fit(train_df, Boosting(max_trees=2, max_depth=3))
    path = str(tmp_path / "model")
    fitted.save(spark, path)

    def start_query(input_dir: str, output_dir: str):
        return scoring.stream_applications(
            spark, input_dir, path, output_dir, options=SINGLE_FILE_BATCH_OPTIONS
        )

    output_dir = feed("applications", start_query)
    expected_df = fitted.score(
        read_table(spark, awkward_tables, "applications")
    ).select("row_id", "batch_id", "pd_month")
    assert sorted(
        scoring.read_scores(spark, output_dir).drop("decision").collect()
    ) == sorted(expected_df.collect())


def test_stream_trained_model_scores_returns_decision_for_every_application(
    spark, small_tables
):
    rows = streams.stream_trained_model_scores(spark, small_tables).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        run_sql("SELECT row_id, batch_id FROM applications", small_tables)[1],
    )
    for row in rows:
        assert row.decision == decide(row.pd_month, 0.05, 0.0725)


def test_stream_without_input_produces_empty_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    monitoring.monitor_parity(
        spark, str(tmp_path / "inbox"), str(tmp_path)
    ).awaitTermination()
    assert monitoring.read_parity(spark, str(tmp_path)).collect() == []
