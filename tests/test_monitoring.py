"""Tests for drift metrics and decline reasons against hand-computed values."""

import math
from datetime import datetime

import numpy as np
import pytest

from loanloom.operators.stability import population_stability
from loanloom.plans import monitoring
from tests.tables import make_accounts

TREE_SCHEMA = "feature string, cut double, low_value double, high_value double, missing_value double"


def test_computes_psi_and_critical_value(frame):
    baseline_df = frame([(1,)] * 50 + [(2,)] * 50, "sex int")
    current_df = frame([(1,)] * 80 + [(2,)] * 20, "sex int")
    row = population_stability(baseline_df, current_df, ["sex"]).first()
    # With two bins, smoothing adds one row per sample, split 65/35. The 99% chi-squared critical value (1 dof) is 6.63.
    assert row.psi == pytest.approx(
        30 / 101 * (math.log(80.65 / 50.65) + math.log(50.35 / 20.35))
    )
    assert (row.n, row.critical_psi, row.shift) == (
        100,
        pytest.approx(6.63 * 0.02, rel=0.01),
        "major",
    )


def test_small_batches_are_flagged_only_for_significant_drift(spark, tables):
    rng = np.random.default_rng(1)
    stable_rows = [
        {"batch_id": n // 40, "limit_bal": x}
        for n, x in enumerate(rng.uniform(0, 100, 4_000))
    ]
    shifted_rows = [{"batch_id": -1, "limit_bal": x} for x in rng.uniform(50, 100, 40)]
    data_dir = tables(
        saved_model=(
            [
                ("limit_bal", float(threshold), 0.0, 0.05, 0.0)
                for threshold in range(0, 100, 2)
            ],
            TREE_SCHEMA,
        ),
        cardholders=make_accounts(
            [{"limit_bal": x} for x in rng.uniform(0, 100, 2_000)]
        ),
        applications=make_accounts(stable_rows + shifted_rows),
    )
    shift_by_batch = dict(
        monitoring.score_stability(spark, data_dir)
        .select("batch_id", "shift")
        .collect()
    )
    assert shift_by_batch.pop(-1) == "major"
    assert (
        len(shift_by_batch) == 100
        and sum(shift != "stable" for shift in shift_by_batch.values()) <= 5
    )


def test_recoded_category_is_flagged_as_major_drift(spark, tables):
    baseline = [
        {"sex": 1 if n % 100 < 44 else 2, "age": 20 + n % 50} for n in range(300)
    ]
    recoded = [
        row | {"sex": 0 if row["sex"] == 1 else 2, "received_at": datetime(2025, 2, 9)}
        for row in baseline
    ]
    null_age = [
        row | {"age": None, "received_at": datetime(2025, 3, 9)} for row in baseline
    ]
    data_dir = tables(
        cardholders=make_accounts(baseline),
        applications=make_accounts(baseline + recoded + null_age),
    )
    rows = monitoring.feature_drift(spark, data_dir).collect()
    assert len(rows) == 3 * 23
    drifted = {
        (row.month.month, row.feature, row.shift)
        for row in rows
        if row.psi > 0 or row.shift != "stable"
    }
    assert drifted == {(2, "sex", "major"), (3, "age", "major")}


def test_decline_reasons_rank_features_by_contribution_above_baseline(spark, tables):
    trees = [
        ("pay_1", 0.0, -4.0, 0.0, 0.0),
        ("age", 25.0, 1.0, 0.0, 0.0),
        ("limit_bal", 1e4, 0.5, 0.0, 3.0),
    ]
    trees.append(("pay_2", 0.0, 0.0, 0.25, 0.0))
    data_dir = tables(
        saved_model=(trees, TREE_SCHEMA),
        cardholders=make_accounts([{}, {"pay_1": 2, "age": 20}]),
        applications=make_accounts(
            [{}, {"pay_1": 1}, {"pay_1": 1, "pay_2": 1, "age": 20, "limit_bal": None}]
        ),
    )
    reasons = monitoring.decline_reasons(spark, data_dir).drop("pd_month").collect()
    assert sorted(reasons) == [
        (1, 1, "pay_1", 2),
        (2, 1, "limit_bal", 3),
        (2, 2, "pay_1", 2),
        (2, 3, "age", 0.5),
    ]
