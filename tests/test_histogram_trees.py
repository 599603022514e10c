"""Tests comparing histogram-based trees with MLlib trees, using synthetic accounts."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from loanloom.config import Boosting
from loanloom.models import boosted, histogram_trees
from loanloom.models.binning import Bins
from loanloom.models.forest import Forest
from loanloom.models.scoring import load_model
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.session import checkpoint

BOOSTING_PARAMS = Boosting(
    learning_rate=0.3, max_trees=3, max_depth=4, max_bins=40, early_stopping_share=0.0
)


def make_training_data(spark, n_rows: int):
    features_df = spark.range(n_rows).selectExpr(
        "id AS row_id",
        "nullif(pmod(hash(id, 1), 6), 5) AS pay_1",
        "pmod(hash(id, 2), 30) + 20 AS age",
        "double(pmod(hash(id, 3), 100000)) AS limit_bal",
    )
    risk_sql = "5 + 30 * int(pay_1 <=> 2) + 15 * int(pay_1 IS NULL) + age / 3 + limit_bal / 4000"
    return fill_missing_columns(
        features_df.selectExpr(
            "*", f"int(pmod(hash(row_id, 4), 100) < {risk_sql}) AS target"
        )
    )


@pytest.mark.parametrize("n_rows, weighted", [(3_000, True), (14_000, False)])
def test_histogram_trees_match_mllib_on_training_data(
    spark, monkeypatch, n_rows, weighted
):
    train_df = make_training_data(spark, n_rows)
    settings = replace(BOOSTING_PARAMS, start_at_base_rate=weighted)
    expected = boosted.train_boosted_model(train_df, settings)
    monkeypatch.setattr(boosted, "MAX_MLLIB_ROWS", 0)
    actual = boosted.train_boosted_model(train_df, settings)
    inputs = np.array(actual.rows.select("inputs").toArrow()["inputs"].to_pylist())
    histogram_margins, mllib_margins = (
        Forest.of(result.model.trees).staged_margins(inputs)
        for result in (actual, expected)
    )
    assert np.abs(histogram_margins - mllib_margins).max() < 1e-9
    assert actual.intercepts == pytest.approx(expected.intercepts, abs=1e-9)


def test_large_table_uses_histogram_training_and_produces_mllib_model(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("too slow for this many rows")
    )
    boosted.BoostedModel.fit(make_training_data(spark, 100_001), BOOSTING_PARAMS).save(
        spark, str(tmp_path / "model")
    )
    model = load_model(spark, str(tmp_path / "model"))
    scored_df = model.pipeline.transform(make_training_data(spark, 500)).select(
        "pd_month", vector_to_array("_probability")[1]
    )
    scores, raw_probs = np.array(scored_df.collect()).T
    assert (model.trees.treeWeights, model.trees.getMinInstancesPerNode()) == (
        [1, 0.3, 0.3],
        25,
    )
    assert scores == pytest.approx(
        raw_probs / (raw_probs + (1 - raw_probs) * model.trees.getThresholds()[1]),
        abs=1e-12,
    )


def test_training_is_independent_of_task_count_and_leaks_no_resources(
    spark, monkeypatch
):
    def get_storage_state() -> tuple[set, int]:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        return (
            set(checkpoint_dir.iterdir()),
            spark.sparkContext._jsc.getPersistentRDDs().size(),
        )

    def fit_and_dump_trees() -> str:
        trees = histogram_trees.fit_histogram_gbt(
            GBTClassifier(maxIter=3, maxDepth=4), train_df, [[0], [1]], BOOSTING_PARAMS
        )
        return trees.toDebugString.partition("\n")[2]

    columns = (
        "array(double(id % 97), 1D) AS inputs",
        "int(pmod(hash(id), 200) < id % 97) AS target",
    )
    train_df = checkpoint(spark.range(2_000).selectExpr(*columns))
    (checkpoint_files, n_cached), single_task_dump = (
        get_storage_state(),
        fit_and_dump_trees(),
    )
    monkeypatch.setattr(histogram_trees, "MIN_TASK_ROWS", 400)
    monkeypatch.setattr(histogram_trees, "MAX_DIRECT_TASKS", 1)
    monkeypatch.setattr(histogram_trees, "ROUNDS_PER_CHECKPOINT", 1)
    assert fit_and_dump_trees() == single_task_dump
    assert (
        get_storage_state()[0] <= checkpoint_files
        and get_storage_state()[1] <= n_cached
    )


def test_one_hot_indicators_share_single_bin_code_column():
    bins = Bins(
        [[0, 1, 2], [3]],
        [np.array([0.5]), np.array([]), np.array([0.5]), np.array([1.0, 2.0])],
    )
    inputs = np.array([[1, 0, 0, 1.0], [0, 1, 0, 1.5], [0, 0, 1, 9.0]])
    codes = bins.encode(inputs)
    assert codes.tolist() == [[1, 0, 2], [0, 1, 2]]
    for slot, threshold, column, min_code, max_code in bins.splits().tolist():
        assert ((codes[column] >= min_code) & (codes[column] <= max_code)).tolist() == (
            inputs[:, slot] > threshold
        ).tolist()
