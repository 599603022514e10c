"""Test task inputs and per-task computation during training passes. All account data is synthetic."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD

from loanloom.config import Boosting
from loanloom.models import boosted, histogram_trees
from loanloom.schema import FEATURES
from loanloom.workers import to_matrix
from tests.test_histogram_trees import make_training_data


def test_tasks_receive_unencoded_features_and_blocks_are_cached_deserialized(
    spark, monkeypatch
):
    def spy_map_in_arrow(df, *args):
        input_widths.append(len(df.first()[0]))
        return map_in_arrow(df, *args)

    def spy_persist(rdd, level):
        storage_levels.append(level)
        return persist(rdd, level)

    input_widths = []
    storage_levels = []
    train_df = make_training_data(spark, 300)
    map_in_arrow = type(train_df).mapInArrow
    persist = RDD.persist
    monkeypatch.setattr(type(train_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(RDD, "persist", spy_persist)
    monkeypatch.setattr(boosted, "MAX_MLLIB_ROWS", 0)
    training = boosted.train_boosted_model(train_df, Boosting(max_trees=2, max_depth=2))
    assert training.losses(training.rows)[0].n == 300
    assert set(input_widths) == {len(FEATURES)} and len(FEATURES) < len(
        training.model.input_names
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


def test_task_side_encoding_matches_saved_encoder(spark):
    train_df = (
        make_training_data(spark, 300)
        .drop("bill_amt1")
        .selectExpr("*", "double(NULL) AS bill_amt1")
    )
    training = boosted.train_boosted_model(train_df, Boosting(max_trees=1, max_depth=1))
    edge_case_expr = "array(NULL, double('nan'), double('inf'), double('-inf'), -0D, 2D, 0.1D, 77D)[row_id % 8]"
    edge_case_cols = ["pay_1", "sex", "limit_bal", "bill_amt1"]
    df = train_df.drop(*edge_case_cols).selectExpr(
        "*", *(f"{edge_case_expr} AS {name}" for name in edge_case_cols)
    )
    matrices = [
        training.reader.matrix(batch)
        for batch in training.reader.select(df).toArrow().to_batches()
    ]
    assert np.array_equal(
        np.vstack(matrices), to_matrix(training.model.encode(df).toArrow()["inputs"])
    )


@pytest.mark.parametrize("options, n_passes", [({}, 6), ({"count": False}, 3)])
def test_low_cardinality_columns_share_a_pass_and_produce_separate_histograms(
    monkeypatch, options, n_passes
):
    rng = np.random.default_rng(0)
    cardinalities = [13, 13, 3, 1, 4, 255]
    bincount = np.bincount
    codes = np.array(
        [rng.integers(n_bins, size=2_000, dtype=np.uint8) for n_bins in cardinalities]
    )
    block = histogram_trees.BinnedBlock(
        codes, rng.choice(np.int8([-1, 1]), 2_000), np.zeros(2_000)
    )
    monkeypatch.setattr(histogram_trees, "settle_worker", Mock())
    monkeypatch.setattr(np, "bincount", Mock(wraps=bincount))
    residuals = histogram_trees.Residuals(True, 1, 1.0)
    ((counts, sums),) = histogram_trees._compute_partition_histograms(
        {0: (1, 5, 50, 254)}, [2, 1], cardinalities, residuals, [block], **options
    )
    assert np.bincount.call_count == n_passes
    for position, mask in enumerate([codes[5] >= 50, codes[5] < 50]):
        for actual, weights in [
            (counts, np.full(2_000, options.get("count", True))),
            (sums, block.signs),
        ]:
            expected = [
                bincount(column[mask], weights[mask], n_bins)
                for column, n_bins in zip(codes, cardinalities)
            ]
            assert np.array_equal(actual[position], np.hstack(expected))
