"""Tests for classification and fairness metrics against hand-computed values."""

import pytest

from loanloom.operators import metrics
from loanloom.operators.fairness import fairness_by_group

SCHEMA = "pd_month double, target int"
TIED_SCORE_ROWS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
]
INVALID_SCORE_ROWS = [(None, 1), (float("nan"), 0), (float("inf"), 1)]


def test_metrics_with_tied_scores(frame):
    row = metrics.evaluate_scores(
        frame(TIED_SCORE_ROWS + INVALID_SCORE_ROWS, SCHEMA)
    ).first()
    assert (row.n, row.auc, row.average_precision, row.brier) == pytest.approx(
        (8, 0.78125, 0.770833, 0.19375)
    )
    assert row.threshold_star == 0.6
    assert tuple(row.at_threshold) == (0.5, 3, 1, 1, 3)
    assert (
        tuple(
            metrics.confusion_matrix(
                frame(TIED_SCORE_ROWS + INVALID_SCORE_ROWS, SCHEMA), 0.6
            ).first()
        )
        == tuple(row.at_star)[1:]
    )


def test_ranking_metrics_are_null_for_single_class(frame):
    single_class_df = frame([(0.2, 0), (0.7, 0)], SCHEMA)
    evaluation_df = metrics.evaluate_scores(single_class_df)
    row = evaluation_df.first()
    assert (row.auc, row.average_precision, row.threshold_star) == (None, None, None)
    assert [
        row.threshold_rule for row in metrics.confusion_by_rule(evaluation_df).collect()
    ] == ["half"]
    assert metrics.youden_threshold(single_class_df) == 0.5


def test_roc_curve_drops_collinear_points(frame):
    scores_df = frame([(score / 10, int(score > 5)) for score in range(1, 10)], SCHEMA)
    points = sorted(metrics.roc_points(scores_df).collect())
    assert points == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.25),
        (2, 0.6, 0, 1),
        (3, 0.1, 1, 1),
    ]


def test_precision_recall_curve_ends_at_precision_one(frame):
    points = sorted(
        metrics.precision_recall_points(
            frame([(0.1, 1), (0.5, 0), (0.5, 1), (0.9, 0)], SCHEMA)
        ).collect()
    )
    assert points == [
        (1, 0.1, 0.5, 1),
        (2, 0.5, 1 / 3, 0.5),
        (3, 0.9, 0, 0),
        (4, None, 1, 0),
    ]


def test_class_report_computes_per_class_and_average_metrics(frame):
    counts = [("full", 4445, 228, 902, 425), ("no_bad", 5, 0, 0, 0)]
    confusion_df = frame(counts, "name string, tn int, fp int, fn int, tp int")
    report = {
        (row.name, row.report_line): row[2:]
        for row in metrics.class_report(confusion_df, ["name"]).collect()
    }
    assert report["full", "1"] == pytest.approx(
        (0.650842, 0.320271, 0.429293, 1327, 0.811667), abs=1e-6
    )
    assert report["full", "weighted avg"] == pytest.approx(
        (0.791394, 0.811667, 0.785946, 6000, 0.811667), abs=1e-6
    )
    assert report["no_bad", "1"] == (0, 0, 0, 0, 1)
    assert report["no_bad", "macro avg"] == (0.5, 0.5, 0.5, 5, 1)


def test_parity_uses_largest_group_as_reference(frame):
    counts = {1: (20, 31, 308), 2: (30, 69, 542)}
    rows = [
        (sex, decision, 0.1)
        for sex, decision_counts in counts.items()
        for decision, count in zip(["approve", "Review", "DECLINE"], decision_counts)
        for _ in range(count)
    ]
    fairness_df = fairness_by_group(
        frame(rows, "sex int, decision string, pd_month double"), limit=None
    )
    actual = sorted(
        fairness_df.select(
            "group_value", "reference_group", "approval_rate_ratio_vs_ref"
        ).collect()
    )
    assert actual == [("1", "2", pytest.approx(1.190344)), ("2", "2", 1)]
