"""Tests for early stopping: the patience rule, the holdout split, and the loss curve compared with MLlib and NumPy."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from loanloom.config import SEED, Boosting
from loanloom.jobs.training import trace_training
from loanloom.models import boosted
from loanloom.models.early_stopping import compute_staged_losses, find_stopping_round
from loanloom.models.forest import Forest
from loanloom.models.scoring import load_model
from loanloom.operators.splitting import (
    TRAIN,
    VALID,
    filter_by_split,
    with_holdout_flag,
)
from loanloom.plans.modeling import early_stopping_curve
from loanloom.sources.readers import read_table, table_path
from tests.support import read_csv


@pytest.fixture(scope="module")
def traced(spark, medium_tables, tmp_path_factory):
    """Train with the default settings and return the accounts, output directory and loss curve."""
    output_dir = tmp_path_factory.mktemp("traced")
    curve = trace_training(
        spark, table_path(medium_tables, "cardholders"), str(output_dir)
    ).collect()
    return read_table(spark, medium_tables, "cardholders"), output_dir, sorted(curve)


@pytest.fixture(scope="module")
def model(spark, traced) -> boosted.BoostedModel:
    return load_model(spark, str(traced[1] / "model"))


def log_loss(scores: np.ndarray, targets: np.ndarray) -> float:
    return -np.mean(np.log(np.where(targets == 1, scores, 1 - scores)))


@pytest.mark.parametrize(
    "losses, expected",
    [
        ([5, 4, 3, 2, 1], None),
        ([5, 6, 6], None),
        ([5, 6, 6, 5], 3),
        ([5, 6, 6, 4, 5, 5, 5], 6),
        ([5, 4, 4 - 9e-8, 4, 4], 4),
        ([5, 4, 4 - 2e-7, 4, 4], None),
    ],
)
def test_stops_when_patience_is_exhausted(losses, expected):
    assert find_stopping_round(losses, Boosting(patience=3)) == expected


def test_holdout_takes_ten_percent_of_each_class_rounded_up(spark):
    accounts_df = spark.range(62).selectExpr(
        "id AS row_id", "int(id >= 30) + int(id >= 61) AS target"
    )
    first_df, second_df = (
        with_holdout_flag(df, 0.1, SEED, "aside").where("aside")
        for df in (accounts_df, accounts_df.repartition(5))
    )
    assert sorted(row.target for row in first_df.collect()) == [0, 0, 0, 1, 1, 1, 1, 2]
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_loss_curve_ends_ten_rounds_after_last_improvement(traced, model):
    _, output_dir, curve = traced
    losses = [row.stop_loss for row in curve]
    plateau_rounds = [
        r
        for r in range(10, len(curve))
        if min(losses[r - 9 : r + 1]) >= losses[r - 10] - 1e-7
    ]
    assert [row.round_no for row in curve] == list(range(len(curve)))
    assert plateau_rounds == [len(curve) - 1] == [model.trees.getNumTrees]
    assert (
        curve[-1].fit_loss < curve[0].fit_loss
        and curve[-1].valid_loss < curve[0].valid_loss
    )
    assert [row.mean_pd for row in curve] == pytest.approx(
        [curve[0].mean_pd] * len(curve), abs=0.001
    )
    assert [
        float(record["stop_loss"]) for record in read_csv(output_dir / "loss_curve.csv")
    ] == losses


def test_loss_curve_starts_at_base_rate_and_ends_at_saved_model(traced, model):
    accounts_df, _, (first_round, *_, last_round) = traced
    flagged_df = with_holdout_flag(
        filter_by_split(accounts_df, TRAIN), 0.1, SEED, "aside"
    )
    splits = {
        "fit": flagged_df.where("NOT aside"),
        "stop": flagged_df.where("aside"),
        "valid": filter_by_split(accounts_df, VALID),
    }
    scored = {
        name: model.score(df).select("pd_month", "target").toPandas()
        for name, df in splits.items()
    }
    bad_rate = scored["fit"].target.mean()
    assert (last_round.n_fit, last_round.n_stop) == (
        len(scored["fit"]),
        len(scored["stop"]),
    )
    assert (first_round.mean_pd, last_round.mean_pd) == pytest.approx(
        (bad_rate, scored["fit"].pd_month.mean()), abs=1e-11
    )
    for name, pdf in scored.items():
        expected = log_loss(bad_rate, pdf.target), log_loss(pdf.pd_month, pdf.target)
        assert (
            first_round[f"{name}_loss"],
            last_round[f"{name}_loss"],
        ) == pytest.approx(expected, abs=1e-11)


def test_staged_losses_match_mllib_without_intercepts(traced, model):
    validation_df = model.encode(filter_by_split(traced[0], VALID))
    mllib_losses = model.trees.evaluateEachIteration(
        validation_df.withColumn("_features", array_to_vector("inputs"))
    )
    actual = compute_staged_losses(
        Forest.of(model.trees), np.zeros(len(mllib_losses) + 1), validation_df
    )
    assert actual.loss == pytest.approx(
        [math.log(2), *(doubled_loss / 2 for doubled_loss in mllib_losses)], abs=1e-11
    )


def test_feature_swap_margin_changes_match_full_rescoring(traced, model):
    inputs = np.array(
        [
            row.inputs
            for row in model.encode(filter_by_split(traced[0], VALID)).collect()
        ]
    )
    forest = Forest.of(model.trees)
    donor_inputs = np.random.default_rng(0).permutation(inputs)
    margins = forest.tree_margins(inputs)
    changes = forest.swap_changes(inputs, donor_inputs, margins)
    for slot in range(inputs.shape[1]):
        swapped_inputs = np.where(
            np.arange(inputs.shape[1]) == slot, donor_inputs, inputs
        )
        assert (
            changes[:, slot]
            == (forest.tree_margins(swapped_inputs) - margins).sum(axis=1)
        ).all()


def test_fit_is_independent_of_held_out_rows_and_initial_tree_count(
    spark, small_tables, tmp_path, monkeypatch
):
    settings = Boosting(
        learning_rate=0.5, max_depth=2, min_leaf_rows=5, max_trees=12, patience=2
    )
    filter_by_split(
        read_table(spark, small_tables, "cardholders"), TRAIN
    ).write.parquet(f"{tmp_path}/train.parquet")
    full_data_curve = trace_training(
        spark, table_path(small_tables, "cardholders"), str(tmp_path), settings
    )
    monkeypatch.setattr(boosted, "ROUNDS_PER_ROOT_OF_ROWS", 0)
    train_only_curve = trace_training(
        spark, f"{tmp_path}/train.parquet", str(tmp_path), settings
    )
    assert (
        full_data_curve.drop("valid_loss").collect()
        == train_only_curve.drop("valid_loss").collect()
    )
    assert 3 < full_data_curve.count() < 13 and {
        row.valid_loss for row in train_only_curve.collect()
    } == {None}


def test_loss_curve_is_empty_without_both_classes(
    spark, small_tables, empty_tables, tmp_path
):
    read_table(spark, small_tables, "cardholders").where("target = 0").write.parquet(
        f"{tmp_path}/cardholders.parquet"
    )
    assert [
        early_stopping_curve(spark, input_dir).count()
        for input_dir in (str(tmp_path), empty_tables)
    ] == [0, 0]
