"""DuckDB reference SQL for the portfolio queries."""

from loanloom.plans.batches_sql import RETHRESHOLD_BATCHES_SQL
from loanloom.plans.common_sql import (
    BASELINE_LOG,
    COHORT,
    explode_by_group,
    decide,
    render_for_each,
    with_risk_tier,
    quantile,
    sorted_list,
    with_risk,
)
from loanloom.plans.policy_sql import PICK_THRESHOLDS_SQL


def _with_limit(log: str) -> str:
    return with_risk(
        f"(SELECT d.*, a.limit_bal FROM {log} d LEFT JOIN applications a USING (row_id))"
    )


def _with_decision_flags(log: str) -> str:
    return f"""(
        SELECT *, IF(lower(decision) = 'approve', lim, 0) AS limit_final, nullif(limit_final, 0) AS funded,
            34e-2 * pd_1y * limit_final AS expected_loss, (funded IS NOT NULL)::INT AS approved_flag,
            IF(lower(decision) = 'review', 1, 0) AS review_flag, IF(lower(decision) = 'decline', 1, 0) AS decline_flag
        FROM {_with_limit(log)})"""


def _compare_scenarios(log: str) -> str:
    delta_template = "IF(abs(t.@ - b.@) < 1e-9 * abs(b.@), 0, t.@ - b.@) AS @"
    return f"""
        WITH summary AS (
            SELECT batch_id, scenario, count(*) AS n_applications, avg(approved_flag) AS approval_rate,
                avg(review_flag) AS review_rate, avg(decline_flag) AS decline_rate, avg(funded) AS avg_limit_approved,
                coalesce(sum(funded), 0) AS sum_limit_approved,
                coalesce(sum(expected_loss) / sum(funded), 0) AS expected_loss_rate
            FROM {_with_decision_flags(log)} GROUP BY ALL)
        SELECT * FROM summary
        UNION ALL BY NAME
        SELECT batch_id, 'delta' AS scenario,
            {render_for_each(delta_template, ["approval_rate", "avg_limit_approved", "sum_limit_approved", "expected_loss_rate"])}
        FROM summary b JOIN summary t USING (batch_id) WHERE b.scenario = 'baseline' AND t.scenario = 'tuned'"""


_BASELINE = f"""(
    SELECT *, IF(lower(decision) = 'decline', 0, lim) AS limit_final, nullif(limit_final, 0) AS funded
    FROM {_with_limit(BASELINE_LOG)})"""
_SCENARIOS = _with_decision_flags("decision_log")
_LIMITS = """
    pd_1y, risk_band, limit_bal * factor AS baseline_limit,
    CASE WHEN pd_1y > 0 THEN least(1, 3e-2 / (34e-2 * pd_1y)) END AS el_cap_multiplier, lim AS limit_rec"""

EXPOSURE_BY_DECISION_AND_BAND_SQL = f"""
    WITH cuts AS (
        SELECT {quantile("v", 0.05)} AS approve, {quantile("v", 0.15)} AS review
        FROM (SELECT {sorted_list("pd_month")} AS v FROM {COHORT}))
    SELECT decision, risk_band, count(*) AS n_accounts, sum(granted) AS sum_limit,
        sum(34e-2 * pd_1y * granted) AS expected_loss
    FROM (
        SELECT *, {decide("approve", "review")} AS decision, IF(decision = 'Approve', coalesce(lim, 0), 0) AS granted
        FROM {COHORT}, cuts)
    GROUP BY ALL"""

EL_CAPPED_LIMITS_SQL = (
    f"SELECT row_id, {_LIMITS}, 34e-2 * pd_1y * lim AS expected_loss FROM {COHORT}"
)

LOSS_ASSUMPTION_GRID_SQL = f"""
    SELECT lgd_pct, util_pct, budget_pct, count(r) AS n_funded, coalesce(sum(granted), 0) AS sum_limit,
        coalesce(sum(r * granted), 0) AS expected_loss_total,
        expected_loss_total / greatest(1, sum_limit) AS expected_loss_rate
    FROM (
        SELECT *, pd_1y * lgd_pct / 100 * util_pct / 100 AS r, budget_pct / 100 AS b,
            IF(r IS NULL, NULL, least(200000, greatest(1000, limit_bal * factor * b / greatest(b, r)))) AS granted
        FROM (
            SELECT *
            FROM unnest([70, 85, 100]) l(lgd_pct), unnest([20, 40, 60]) u(util_pct), unnest([2, 3, 5]) c(budget_pct))
        LEFT JOIN (SELECT * FROM {COHORT} WHERE pd_month <= 5e-2 AND limit_bal IS NOT NULL) ON true)
    GROUP BY lgd_pct, util_pct, budget_pct"""

TIER_ROLLUP_SQL = f"""
    SELECT risk_tier, count(*) AS n, n / (SELECT count(*) FROM scored_cohort) AS share, avg(pd_year) AS avg_pd_year,
        avg(limit_bal) AS current_limit, avg(limit_suggested) AS suggested_limit,
        suggested_limit - current_limit AS avg_limit_delta
    FROM {with_risk_tier("scored_cohort")} GROUP BY risk_tier"""

COHORT_SLICES_SQL = f"""
    SELECT * FROM (
        SELECT IF(by_sex, sex_label, 'all') AS sex_label, IF(by_age, age_band, 'all') AS age_band, count(*) AS n,
            avg(pd_month) AS mean_pd_month, avg(pd_year) AS mean_pd_year, avg((risk_tier = 'High')::INT) AS share_high,
            avg((risk_tier = 'Medium')::INT) AS share_medium, avg((risk_tier = 'Low')::INT) AS share_low,
            avg(limit_bal) AS avg_limit_bal, avg(target) AS actual_default_rate
        FROM {with_risk_tier("scored_cohort")}, (VALUES (true, false), (false, true), (true, true)) s(by_sex, by_age)
        GROUP BY 1, 2)
    WHERE sex_label IS NOT NULL AND age_band IS NOT NULL"""

ASSIGN_LIMITS_SQL = (
    f"SELECT entry_id, row_id, decision, {_LIMITS}, limit_final FROM {_BASELINE}"
)

PORTFOLIO_SUMMARY_SQL = f"""
    SELECT count(*) AS n_applications, count(funded) AS n_approved,
        coalesce(n_approved / nullif(n_applications, 0), 0) AS approval_rate, coalesce(avg(funded), 0) AS avg_limit,
        coalesce(sum(funded), 0) AS sum_limit, coalesce(sum(34e-2 * pd_1y * funded), 0) AS expected_loss_total,
        expected_loss_total / greatest(1, sum_limit) AS expected_loss_rate
    FROM {_BASELINE}"""

PORTFOLIO_BY_BAND_SQL = f"""
    SELECT risk_band, count(*) AS apps, avg(pd_1y) AS avg_pd, avg(funded) AS avg_limit, sum(funded) AS sum_limit,
        sum(34e-2 * pd_1y * funded) AS exp_loss
    FROM {_BASELINE} WHERE funded IS NOT NULL GROUP BY ALL"""

SCENARIO_LIMITS_SQL = f"""
    SELECT entry_id, row_id, scenario, pd_1y, limit_final, expected_loss, approved_flag, review_flag, decline_flag
    FROM {_SCENARIOS}"""

SCENARIO_SLICES_SQL = f"""
    SELECT scenario, dimension, group_value, count(*) AS n, count(funded) AS n_funded, n_funded / n AS approval_rate
    FROM {explode_by_group(_SCENARIOS)} GROUP BY scenario, dimension, group_value"""

COMPARE_SCENARIOS_SQL = _compare_scenarios("decision_log")

RETUNE_AND_COMPARE_SQL = _compare_scenarios(f"""(
    SELECT * FROM {BASELINE_LOG}
    UNION ALL
    SELECT d.* REPLACE ('tuned' AS scenario, r.decision AS decision)
    FROM {BASELINE_LOG} d JOIN (SELECT DISTINCT entry_id, decision FROM ({RETHRESHOLD_BATCHES_SQL})) r
        ON r.entry_id = d.entry_id)""")

SEARCHED_POLICY_PORTFOLIO_SQL = f"""
    SELECT decision, risk_band, count(*) AS n_accounts, sum(granted) AS sum_limit,
        sum(34e-2 * pd_1y * granted) AS expected_loss
    FROM (
        SELECT *, IF(decision = 'Decline', 0, coalesce(lim, 0)) AS granted
        FROM {COHORT} JOIN ({PICK_THRESHOLDS_SQL}) USING (row_id))
    GROUP BY ALL"""
