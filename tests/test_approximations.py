"""Tests that approximate queries stay within their error bounds and are exact where documented."""

import numpy as np
import pytest

from loanloom.operators.metrics import approximate_auc, roc_auc
from loanloom.operators.quantiles import approximate_quantiles
from loanloom.plans import batches, evaluation, policy, preparation
from loanloom.plans.common_sql import COHORT, scored
from loanloom.plans.evaluation_sql import EVALUATE_SPLITS_SQL
from loanloom.schema import FEATURES
from tests.support import run_sql


def assert_near_quantile(
    values: np.ndarray, estimate: float, p: float, relative_error: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


def columns(statement: str, data_dir: str) -> np.ndarray:
    return np.array(run_sql(statement, data_dir)[1], dtype=float).T


def test_quantile_sketch_stays_within_error_bound_after_compaction(spark):
    size = 1_000_000
    probabilities = [0.001, 0.05, 0.5, 0.999]
    permuted_df = spark.range(size, numPartitions=24).selectExpr(
        f"id * 7919 % {size} AS x"
    )
    row = approximate_quantiles(permuted_df, "x", probabilities, 0.001).first()
    assert row.n == size
    for estimate, p in zip(row.quantiles, probabilities):
        assert_near_quantile(np.arange(size), estimate, p, 0.001)


def test_approx_clip_bounds_are_within_tolerance(spark, medium_tables):
    feature_values = dict(
        zip(
            FEATURES,
            columns(f"SELECT {', '.join(FEATURES)} FROM applications", medium_tables),
        )
    )
    rows = preparation.approx_clip_bounds(spark, medium_tables).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for feature, n, *estimates in rows:
        values = feature_values[feature][np.isfinite(feature_values[feature])]
        assert n == len(values)
        for estimate, p in zip(estimates, (0.001, 0.5, 0.999)):
            assert_near_quantile(values, estimate, p, 0.0002)


def test_all_null_group_has_null_quantiles(frame):
    df = frame([("a", None), ("b", 2.0)], "team string, x double")
    assert sorted(approximate_quantiles(df, "x", [0.5], 0.01, ["team"]).collect()) == [
        ("a", 0, None),
        ("b", 1, [2]),
    ]


def test_approx_batch_thresholds_are_within_tolerance(spark, awkward_tables):
    batch_ids, all_scores = columns(
        f"SELECT batch_id, round(pd_month, 12) FROM {scored('applications')}",
        awkward_tables,
    )
    rows = batches.approx_batch_thresholds(spark, awkward_tables).collect()
    assert sorted(row.batch_id for row in rows) == sorted(set(batch_ids))
    for row in rows:
        scores = all_scores[batch_ids == row.batch_id]
        approve, review = (
            scores[np.abs(scores - cutoff).argmin()]
            for cutoff in (row.thr_approve, row.review_upper)
        )
        assert (row.thr_approve, row.review_upper) == pytest.approx(
            (approve, review), abs=1e-11
        )
        assert_near_quantile(scores, approve, 0.05, 0.001)
        assert_near_quantile(scores, review, 0.15, 0.001)
        assert (row.n, row.n_approve, row.n_decline) == (
            len(scores),
            (scores <= approve).sum(),
            (scores > review).sum(),
        )
        assert row.n_approve + row.n_review + row.n_decline == row.n


def test_approx_policy_frontier_is_within_tolerance(spark, awkward_tables):
    risk, annual_pd, target = columns(
        f"SELECT m, pd_1y, target FROM {COHORT}", awkward_tables
    )
    rows = sorted(policy.approx_policy_frontier(spark, awkward_tables).collect())
    assert [row.approval_pct for row in rows] == list(range(5, 81))
    for row in rows:
        assert_near_quantile(risk, row.cutoff, row.approval_pct / 100, 0.001)
        approved = risk <= row.cutoff
        assert row[2:] == pytest.approx(
            (approved.sum(), 0.34 * annual_pd[approved].mean(), target[approved].mean())
        )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_split_auc_is_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(
        run_sql(
            f"SELECT split, n, round(n * pos_rate), auc FROM ({EVALUATE_SPLITS_SQL})",
            data_dir,
        )[1]
    )
    actual = sorted(evaluation.approx_split_auc(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row.auc for row in actual] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )


def test_auc_is_exact_for_group_concentrated_in_one_bin(spark):
    scores_df = spark.range(100_000).selectExpr(
        "IF(id < 20, 'rare', 'common') AS team",
        "IF(id < 20, 0.5 + id * 1e-12, id / 1e5) AS pd_month",
        "IF(id < 20, int(id > 9), int(id % 3 = 0)) AS target",
    )
    exact = dict(roc_auc(scores_df, by=["team"]).collect())
    actual = {
        row.team: row.auc for row in approximate_auc(scores_df, by=["team"]).collect()
    }
    assert actual == {"rare": 1.0, "common": pytest.approx(exact["common"], abs=0.002)}
