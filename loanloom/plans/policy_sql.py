"""DuckDB reference SQL for the policy queries."""

from loanloom.plans.common_sql import COHORT, frozen_policies, quantile, sorted_list


def _score_direction_ctes(score_col: str) -> str:
    """Build the ``scores``, ``ordered`` and single-row ``direction`` CTEs for a score column."""
    return f"""
        scores AS (SELECT row_id, {score_col}::DOUBLE AS score, target FROM {COHORT}),
        ordered AS (SELECT {sorted_list("score")} AS v FROM scores),
        direction AS (
            SELECT '{score_col}' AS score_col, count(score) AS n, q_low, q_high,
                avg(target) FILTER (WHERE score <= q_low) AS bad_rate_low,
                avg(target) FILTER (WHERE score >= q_high) AS bad_rate_high,
                coalesce(bad_rate_high >= bad_rate_low, true) AS higher_is_riskier
            FROM (SELECT {quantile("v", 0.1)} AS q_low, {quantile("v", 0.9)} AS q_high FROM ordered)
            LEFT JOIN scores ON true
            GROUP BY q_low, q_high)"""


def _search_thresholds(score_col: str, selected_pct: str) -> str:
    """Build a subquery of per-account threshold search results, where target ``t`` approves ``selected_pct`` percent."""
    return f"""(
        WITH {_score_direction_ctes(score_col)},
        steps AS (
            SELECT t, score_col, higher_is_riskier, {quantile("v", "IF(higher_is_riskier, 0.55, 0.45)")} AS edge,
                {quantile("v", f"IF(higher_is_riskier, {selected_pct}, 100 - ({selected_pct})) * 0.01")} AS thr_approve
            FROM ordered, direction, range(20, 56) r(t)),
        tried AS (
            SELECT steps.*, avg(target) FILTER (WHERE IF(higher_is_riskier, score <= thr_approve, score >= thr_approve))
                AS approved_bad_rate
            FROM steps LEFT JOIN scores ON true GROUP BY ALL),
        stop AS (
            SELECT *, coalesce(approved_bad_rate <= 1e-1, false) AS cap_met FROM tried
            WHERE cap_met OR t = 20 ORDER BY t DESC LIMIT 1)
        SELECT *, IF(higher_is_riskier, 'higher_is_riskier', 'higher_is_safer') AS score_direction,
            CASE WHEN score IS NULL THEN NULL WHEN (score <= thr_approve) = higher_is_riskier THEN 'Approve'
                 WHEN (score <= edge) = higher_is_riskier THEN 'Review' ELSE 'Decline' END AS decision
        FROM stop LEFT JOIN scores ON true)"""


def _portfolio_by_cutoff(cutoffs: str) -> str:
    """Build a subquery of portfolio metrics per cutoff; ``cutoffs`` must have columns ``cutoff`` and ``t`` (the step)."""
    return f"""(
        SELECT t::INT AS t, count(row_id) AS n_approved,
            count(row_id) / (SELECT greatest(1, count(*)) FROM scored_cohort) AS approval_rate,
            coalesce(avg(target), 0) AS approved_bad_rate, coalesce(avg(lim ORDER BY row_id), 0) AS avg_limit,
            coalesce(sum(lim ORDER BY row_id), 0) AS sum_limit,
            coalesce(sum(34e-2 * pd_1y * lim ORDER BY row_id), 0) AS expected_loss_total,
            expected_loss_total / greatest(1, sum_limit) AS expected_loss_rate
        FROM {cutoffs} LEFT JOIN {COHORT} ON pd_month <= cutoff GROUP BY t)"""


def _sweep(selected_pct: str) -> str:
    cutoffs = f"""(
        SELECT t, {quantile("v", f"({selected_pct}) * 0.01")} AS cutoff
        FROM (SELECT {sorted_list("pd_month")} AS v FROM {COHORT}), range(20, 71) r(t))"""
    return f"""(
        SELECT bad_cap_pct::INT AS bad_cap_pct, target_pct::INT AS target_pct, t AS final_pct,
            n_approved > 0 AND approved_bad_rate <= bad_cap_pct / 100 AS cap_met,
            approval_rate, approved_bad_rate, expected_loss_rate, sum_limit, avg_limit
        FROM {_portfolio_by_cutoff(cutoffs)}, range(6, 13, 2) c(bad_cap_pct), range(35, 71, 5) g(target_pct)
        WHERE t <= target_pct AND (cap_met OR t = 20)
        QUALIFY row_number() OVER (PARTITION BY bad_cap_pct, target_pct ORDER BY t DESC) = 1)"""


SCORE_DIRECTION_SQL = f"""
    (WITH {_score_direction_ctes("pd_month")} SELECT * FROM direction)
    UNION ALL (WITH {_score_direction_ctes("risk_score")} SELECT * FROM direction)"""

PICK_THRESHOLDS_SQL = f"""
    SELECT row_id, decision, thr_approve, score_direction, cap_met
    FROM {_search_thresholds("pd_month", "100 - t")} WHERE row_id IS NOT NULL"""

PICK_THRESHOLDS_TARGET_SHARE_SQL = f"""
    SELECT row_id, decision, thr_approve, score_direction, cap_met
    FROM {_search_thresholds("risk_score", "t")} WHERE row_id IS NOT NULL"""

THRESHOLD_SUMMARY_SQL = f"""
    SELECT score_col, higher_is_riskier, thr_approve, cap_met, approved_bad_rate,
        count(*) FILTER (WHERE decision = 'Approve') / nullif(count(row_id), 0) AS approval_rate,
        count(*) FILTER (WHERE decision = 'Approve') AS n_approve,
        count(*) FILTER (WHERE decision = 'Review') AS n_review,
        count(*) FILTER (WHERE decision = 'Decline') AS n_decline, count(row_id) - count(decision) AS n_undecided
    FROM ({_search_thresholds("pd_month", "100 - t")} UNION ALL {_search_thresholds("risk_score", "100 - t")}) GROUP BY ALL"""

RISK_RANK_SQL = f"""
    SELECT row_id, split, m AS pd_clean, row_number() OVER (ORDER BY m, row_id) AS risk_rank,
        row_number() OVER (PARTITION BY split ORDER BY m, row_id) AS split_rank,
        risk_rank / count(*) OVER () AS rank_share
    FROM {COHORT}"""

CUMULATIVE_BY_SCORE_SQL = f"""
    SELECT pd_month, count(*) AS n, sum(target)::BIGINT AS n_bad, (sum(count(*)) OVER w)::BIGINT AS cum_n,
        (sum(sum(target)) OVER w)::BIGINT AS cum_bad, sum(sum(pd_1y)) OVER w AS cum_pd_1y,
        sum(sum(coalesce(lim, 0))) OVER w AS cum_limit,
        sum(sum(34e-2 * pd_1y * coalesce(lim, 0))) OVER w AS cum_expected_loss
    FROM {COHORT} WHERE pd_month IS NOT NULL GROUP BY pd_month WINDOW w AS (ORDER BY pd_month)"""

EVALUATE_CUTOFFS_SQL = f"""
    SELECT t AS cutoff_pct, * EXCLUDE (t) FROM {_portfolio_by_cutoff("(SELECT t, t / 100 AS cutoff FROM range(101) r(t))")}"""

POLICY_SWEEP_SQL = f"SELECT * EXCLUDE (final_pct) FROM {_sweep('100 - t')}"

POLICY_SWEEP_TARGET_SHARE_SQL = f"SELECT * FROM {_sweep('t')}"

BEST_SWEEP_POLICIES_SQL = f"""
    SELECT el_cap_pct, (row_number() OVER (
            PARTITION BY el_cap_pct
            ORDER BY IF(el_cap_met, -sum_limit, expected_loss_rate), sum_limit, bad_cap_pct, target_pct
        ))::INT AS pick_no,
        el_cap_met, bad_cap_pct, target_pct, expected_loss_rate, sum_limit
    FROM (
        SELECT *, expected_loss_rate <= el_cap_pct / 100 AS el_cap_met
        FROM {_sweep("100 - t")}, unnest([1, 7, 10]) e(el_cap_pct)
        QUALIFY el_cap_met OR NOT bool_or(el_cap_met) OVER (PARTITION BY el_cap_pct))
    QUALIFY pick_no <= 10"""

POLICY_FRONTIER_SQL = f"""
    SELECT a::INT AS approval_pct, count(*) AS n_approved, avg(34e-2 * pd_1y) AS expected_loss_rate,
        avg(target) AS approved_bad_rate
    FROM (SELECT *, row_number() OVER (ORDER BY m, row_id) AS place, count(*) OVER () AS n FROM {COHORT}),
        range(5, 81) r(a)
    WHERE place <= round_even(a * n / 100, 0) GROUP BY a"""

BEST_FRONTIER_POINTS_SQL = f"""
    WITH points AS (
        SELECT el_cap_pct, expected_loss_rate <= el_cap_pct / 100 AS cap_met, approval_pct, expected_loss_rate,
            approved_bad_rate
        FROM ({POLICY_FRONTIER_SQL}), unnest([0, 5, 10, 12]) e(el_cap_pct))
    SELECT el_cap_pct, 1 AS pick_no, * EXCLUDE (el_cap_pct) FROM points WHERE cap_met
    QUALIFY approval_pct = max(approval_pct) OVER (PARTITION BY el_cap_pct)
    UNION ALL
    SELECT el_cap_pct,
        (row_number() OVER (
            PARTITION BY el_cap_pct ORDER BY round(expected_loss_rate, 13), approval_pct))::INT AS pick_no,
        * EXCLUDE (el_cap_pct)
    FROM points WHERE el_cap_pct NOT IN (SELECT el_cap_pct FROM points WHERE cap_met) QUALIFY pick_no <= 5"""

FINALIZE_POLICY_SQL = f"""
    SELECT row_id, pd_1y, IF(pd_1y <= pd_threshold_1y, 'Approve', 'Decline') AS decision,
        IF(decision = 'Decline', 0, limit_bal * IF(pd_1y <= pd_threshold_1y / 2, 12e-1, 8e-1)) AS limit_final,
        approval_pct, pd_threshold_1y, cap_met
    FROM {COHORT}, {frozen_policies(COHORT, "[12]")}"""

FINAL_PORTFOLIO_BY_CAP_SQL = f"""
    SELECT el_cap_pct, cap_met, approval_pct, pd_threshold_1y,
        count(*) / (SELECT count(*) FROM scored_cohort) AS approval_rate, avg(34e-2 * pd_1y) AS expected_loss_rate,
        coalesce(sum(granted), 0) AS sum_limit, coalesce(avg(granted), 0) AS avg_limit
    FROM (
        SELECT *, limit_bal * IF(pd_1y <= pd_threshold_1y / 2, 12e-1, 8e-1) AS granted
        FROM {COHORT}, {frozen_policies(COHORT, "range(0, 21, 2)")} WHERE pd_1y <= pd_threshold_1y)
    GROUP BY el_cap_pct, cap_met, approval_pct, pd_threshold_1y"""

HOLDOUT_POLICY_BACKTEST_SQL = f"""
    SELECT split, pd_threshold_1y, count(*) AS n_accounts, count(*) FILTER (WHERE approved) AS n_approved,
        n_approved / n_accounts AS approval_rate, avg(34e-2 * pd_1y) FILTER (WHERE approved) AS expected_loss_rate,
        avg(target) FILTER (WHERE approved) AS approved_bad_rate
    FROM (
        SELECT *, pd_1y <= pd_threshold_1y AS approved
        FROM {COHORT}, {frozen_policies(f"(SELECT * FROM {COHORT} WHERE split = 'valid')", "[12]")})
    GROUP BY split, pd_threshold_1y"""

DECIDE_AT_YOUDEN_THRESHOLD_SQL = """
    WITH valid AS (SELECT pd_month, target FROM scored_cohort WHERE split = 'valid' AND isfinite(pd_month)),
    tried AS (
        SELECT thr, count(*) FILTER (target = 1) AS bad, count(*) - bad AS good,
            count(*) FILTER (pd_month >= thr AND target = 1) * good
                - count(*) FILTER (pd_month >= thr AND target <> 1) * bad AS gap
        FROM valid, (SELECT DISTINCT pd_month AS thr FROM valid) GROUP BY thr),
    best AS (
        SELECT coalesce(first(thr ORDER BY gap DESC, thr DESC), 5e-1) AS threshold_star,
            145e-2 * threshold_star AS review_upper, max(gap / bad / good) AS youden_j
        FROM tried WHERE bad > 0 AND good > 0)
    SELECT row_id, split,
        CASE WHEN NOT isfinite(pd_month) THEN NULL WHEN pd_month < threshold_star THEN 'Approve'
            WHEN pd_month <= review_upper THEN 'Review' WHEN pd_month > review_upper THEN 'Decline' END AS decision,
        best.*
    FROM scored_cohort, best"""
