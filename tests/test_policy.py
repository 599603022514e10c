"""Test policy searches on 100 accounts with evenly spaced scores, where the 40 riskiest accounts default."""

from collections import Counter

import pytest

from loanloom.config import Share, SweepGrid, ThresholdSearch
from loanloom.operators import batches, frontier, sweep, thresholds
from loanloom.operators.policies import resolve_policy
from loanloom.schema import MissingColumnError

SCHEMA = "row_id bigint, pd_month double, target int, limit_bal double"


@pytest.fixture(scope="module")
def ladder(frame):
    return frame([(n, n / 1000, int(n > 60), 100_000.0) for n in range(1, 101)], SCHEMA)


def count_decisions(decisions_df) -> tuple[int, int, int]:
    counts = Counter(row.decision for row in decisions_df.select("decision").collect())
    return counts["Approve"], counts["Review"], counts["Decline"]


def test_default_search_approves_complement_of_target_share(ladder):
    decisions_df = thresholds.decide_by_search(ladder, "pd_month", "target")
    assert count_decisions(decisions_df) == (45, 10, 45)
    assert decisions_df.first().thr_approve == pytest.approx(0.04555)


def test_target_share_search_tightens_threshold_until_cap_is_met(ladder):
    search = ThresholdSearch(target_pct=80, share=Share.TARGET)
    row = thresholds.pick_threshold(ladder, "pd_month", "target", search).first()
    assert (row.target_pct, row.n_selected, row.selected_bad_rate, row.cap_met) == (
        66,
        66,
        6 / 66,
        True,
    )


def test_search_handles_reversed_scores_null_labels_and_null_scores(ladder):
    df = ladder.selectExpr(
        """stack(3, 'reversed', -pd_month, target, 'unlabelled', pd_month, NULL, 'unscored', NULL, target)
           AS (name, score, label)"""
    )
    summary_df = thresholds.summarize_search(
        thresholds.decide_by_search(df, "score", "label", by=["name"]), ["name"]
    )
    actual_df = summary_df.select(
        "name", "higher_is_riskier", "cap_met", "n_approve", "n_review", "n_undecided"
    )
    assert sorted(actual_df.collect()) == [
        ("reversed", False, True, 45, 10, 0),
        ("unlabelled", True, None, 45, 10, 0),
        ("unscored", True, False, 0, 0, 100),
    ]


def test_search_configs_reject_invalid_grid():
    with pytest.raises(ValueError):
        ThresholdSearch(target_pct=10)
    with pytest.raises(ValueError):
        SweepGrid(target_pcts=(120,))


def test_sweep_falls_back_to_last_step_when_cap_cannot_be_met(ladder):
    cells = {row[:2]: row for row in sweep.sweep_policies(ladder).collect()}
    assert len(cells) == 32
    assert (
        cells[6, 35].n_approved,
        cells[6, 35].approved_bad_rate,
        cells[6, 35].cap_met,
    ) == (80, 0.25, False)
    assert (
        cells[8, 35].n_approved,
        cells[8, 35].approved_bad_rate,
        cells[8, 35].cap_met,
    ) == (65, 5 / 65, True)


def test_picks_best_frontier_point_or_falls_back_to_points_closest_to_cap(ladder):
    points_df = frontier.pick_frontier_points(frontier.trace_frontier(ladder), [0, 10])
    actual = sorted(
        points_df.select("el_cap_pct", "pick_no", "cap_met", "approval_pct").collect()
    )
    assert actual == [*[(0, n, False, 4 + n) for n in range(1, 6)], (10, 1, True, 59)]


def test_frontier_breaks_ties_by_row_id_and_rounds_half_to_even(frame):
    df = frame([(n, 0.1, int(n in (2, 3, 9)), 1.0) for n in range(10, 0, -1)], SCHEMA)
    points_df = frontier.trace_frontier(df, [5, 15, 25, 35]).select(
        "approval_pct", "n_approved", "approved_bad_rate"
    )
    assert sorted(points_df.collect()) == [(15, 2, 0.5), (25, 2, 0.5), (35, 4, 0.5)]


def test_chooses_highest_approval_rate_within_cap_or_falls_back_to_lowest(ladder):
    summary_df = frontier.summarize_final_portfolio(
        frontier.apply_policies(ladder, frontier.choose_policies(ladder, [0, 12]))
    )
    actual = sorted(
        summary_df.select(
            "el_cap_pct", "cap_met", "approval_pct", "approval_rate"
        ).collect()
    )
    assert actual == [(0, False, 3, 0.03), (12, True, 75, 0.75)]


@pytest.mark.parametrize("search", [sweep.sweep_policies, frontier.trace_frontier])
@pytest.mark.parametrize("column", ["pd_month", "target"])
def test_searches_require_score_and_label_columns(ladder, search, column):
    with pytest.raises(MissingColumnError, match=column):
        search(ladder.drop(column))


def test_batch_rules(ladder):
    assert count_decisions(batches.decide_batch(ladder, by=())) == (5, 10, 85)
    assert count_decisions(batches.rethreshold(ladder, by=())) == (8, 5, 87)
    with_policy_df = ladder.selectExpr(
        "*", "0.05D AS thr_batch", "0.95D AS approval_rate"
    )
    assert count_decisions(batches.decide_batch(with_policy_df, by=())) == (50, 49, 1)


def test_resolve_policy_parses_files_and_applies_fallbacks(frame):
    # Synthetic policy files, some of them deliberately corrupted.
    rate = '{"approval_rate": 0.3}'
    annual_policy = '{"review_upper": 1, "review_upper": 0.5, "pd_threshold_1y": 0.4}'
    cases = {
        (None, rate): ("absent", None, 0.3, "fallback", 0.05, 0.07),
        ('{"thr_pd_m": 0.1', rate): ("malformed", None, 0.05, "fallback", 0.05, 0.07),
        ("[]", rate): ("malformed", None, 0.05, "fallback", 0.05, 0.07),
        ('{"thr_pd_m": 0, "thr_approve": "0.2", "threshold": 3e-1}', "x"): (
            "read",
            0.3,
            0.05,
            "default",
            0.05,
            0.0725,
        ),
        ('{"thr_pd_m": true, "thr_pd_month": 0}', '{"approval_rate": 7}'): (
            "read",
            None,
            0.05,
            "monthly",
            0,
            0,
        ),
        (annual_policy, None): ("read", None, 0.05, "default", 0.05, 0.5),
    }
    files_df = frame(list(cases), "threshold_json string, portfolio_json string")
    assert [tuple(row) for row in resolve_policy(files_df).collect()] == [
        pytest.approx(row) for row in cases.values()
    ]
    frozen_policy = resolve_policy(files_df, use_frozen=True).collect()[-1]
    assert (frozen_policy.thr_source, frozen_policy.thr_batch) == (
        "annual",
        pytest.approx(1 - 0.6 ** (1 / 12)),
    )
