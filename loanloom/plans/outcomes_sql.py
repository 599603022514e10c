"""DuckDB reference SQL for the booked account queries."""

from loanloom.plans.common_sql import explode_by_group, finite_or_null

_VALID_OUTCOMES = """(
    SELECT * FROM (
        SELECT * FROM application_outcomes
        QUALIFY row_number() OVER (PARTITION BY row_id, month ORDER BY report_id DESC) = 1)
    WHERE month BETWEEN 1 AND 12 AND defaulted IN (0, 1))"""

# Each account's exit record: its first default, or its latest observation if it never defaulted.
_EXITS = f"""(
    SELECT row_id, month AS exit_month, defaulted, greatest(0, coalesce({finite_or_null("balance")}, 0)) AS owed FROM {_VALID_OUTCOMES}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY defaulted DESC, IF(defaulted = 1, month, -month)) = 1)"""

_DECISIONS_WITH_OUTCOMES = f"""(
    SELECT *, coalesce(lower(decision) = 'approve', false) AS approved, approved AND exit_month IS NOT NULL AS observed,
        least(1, greatest(0, coalesce({finite_or_null("pd_month")}, 0))) AS m, 1 - pow(1 - m, 12) AS pd_1y,
        greatest(0, coalesce({finite_or_null("limit_granted")}, 0)) AS granted
    FROM (
        SELECT * FROM decision_log
        QUALIFY row_number() OVER (PARTITION BY row_id, scenario ORDER BY decided_at DESC, entry_id DESC) = 1)
    LEFT JOIN {_EXITS} USING (row_id))"""

BOOKED_OUTCOMES_SQL = f"""
    SELECT batch_id, scenario, count(*) FILTER (approved) AS n_approved, count(*) FILTER (observed) AS n_observed,
        count(*) FILTER (observed AND defaulted = 1) AS n_defaulted,
        n_defaulted / nullif(n_observed, 0) AS default_rate,
        avg(pd_1y) FILTER (observed) AS expected_default_rate,
        coalesce(sum(granted) FILTER (observed), 0) AS sum_limit,
        coalesce(sum(pd_1y * 34e-2 * granted) FILTER (observed), 0) AS expected_loss,
        coalesce(sum(85e-2 * owed) FILTER (observed AND defaulted = 1), 0) AS realised_loss,
        realised_loss / nullif(expected_loss, 0) AS loss_ratio
    FROM {_DECISIONS_WITH_OUTCOMES} GROUP BY batch_id, scenario"""

BOOKED_FAIRNESS_REPORT_SQL = f"""
    WITH baseline AS MATERIALIZED (SELECT * FROM {_DECISIONS_WITH_OUTCOMES} WHERE scenario = 'baseline')
    SELECT batch_id, dimension, group_value, count(*) AS n, avg(approved::INT) AS approval_rate,
        avg(coalesce(lower(decision) = 'decline', false)::INT) AS decline_rate,
        count(*) FILTER (observed) AS n_observed, avg(defaulted) FILTER (observed) AS approved_bad_rate,
        avg(34e-2 * pd_1y) FILTER (approved) AS expected_loss_rate, avg(34e-2 * m) AS expected_loss_rate_proxy
    FROM (SELECT * FROM {explode_by_group("baseline")} UNION ALL SELECT *, 'all', 'all', 0 FROM baseline) GROUP BY ALL"""

VINTAGE_DEFAULT_CURVES_SQL = f"""
    SELECT vintage, month, n_accounts, n_at_risk, n_defaulted,
        IF(n_at_risk > 0, 1 - product(1 - n_defaulted / n_at_risk) OVER so_far, NULL) AS cum_default_rate,
        expected_default_rate
    FROM (
        SELECT date_trunc('month', decided_at)::DATE AS vintage, month::INT AS month, count(*) AS n_accounts,
            count(*) FILTER (exit_month >= month) AS n_at_risk,
            count(*) FILTER (exit_month = month AND defaulted = 1) AS n_defaulted,
            avg(1 - pow(1 - m, month)) AS expected_default_rate
        FROM {_DECISIONS_WITH_OUTCOMES}, range(1, 13) r(month) WHERE scenario = 'baseline' AND observed GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY vintage ORDER BY month)"""
