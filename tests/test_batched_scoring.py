"""Tests for scoring large forests on Arrow batches, using synthetic accounts."""

import math

import pytest

from loanloom.config import Boosting
from loanloom.models import boosted
from loanloom.models.forest import Forest
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.sources.readers import read_table, table_path
from loanloom.streaming.scoring import read_scores, stream_applications
from tests.test_histogram_trees import make_training_data


@pytest.fixture(scope="module")
def model(spark) -> boosted.BoostedModel:
    return boosted.BoostedModel.fit(
        make_training_data(spark, 2_000),
        Boosting(max_trees=3, early_stopping_share=0.0),
    )


def force_batched_scoring(monkeypatch) -> None:
    monkeypatch.setattr(boosted, "MAX_GENERATED_NODES", 0)
    monkeypatch.setattr(
        Forest,
        "margin_sql",
        lambda *_: pytest.fail("too slow to plan for this many nodes"),
    )


def test_batched_scores_match_generated_sql_scores(spark, frame, model, monkeypatch):
    edge_cases = [
        (-1, None, None),
        (-2, math.nan, 2),
        (-3, -math.inf, None),
        (-4, 1e300, 99),
        (-4, 1e300, 99),
    ]
    applicants_df = fill_missing_columns(
        frame(edge_cases, "row_id bigint, limit_bal double, pay_1 int")
    )
    df = make_training_data(spark, 500).drop("target").unionByName(applicants_df)
    expected_df = model.score(model.score(df, "first"))
    force_batched_scoring(monkeypatch)
    actual_df = model.score(model.score(df, "first"))
    scores = [
        sorted(scored_df.select("row_id", "first", "pd_month").collect())
        for scored_df in (actual_df, expected_df)
    ]
    assert actual_df.schema == expected_df.schema and scores[0] == scores[1]
    assert model.score(df.filter("row_id < -9")).collect() == []


def test_streaming_scores_match_table_scores_for_large_forest(
    spark, model, small_tables, tmp_path, monkeypatch
):
    expected = (
        model.score(read_table(spark, small_tables, "applications"))
        .select("row_id", "pd_month")
        .collect()
    )
    model.save(spark, model_path := str(tmp_path / "model"))
    force_batched_scoring(monkeypatch)
    stream_applications(
        spark, table_path(small_tables, "applications"), model_path, str(tmp_path)
    ).awaitTermination()
    assert sorted(
        read_scores(spark, str(tmp_path)).select("row_id", "pd_month").collect()
    ) == sorted(expected)
