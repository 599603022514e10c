"""DuckDB reference SQL for the fairness queries."""

from loanloom.plans.common_sql import (
    BASELINE_LOG,
    COHORT,
    explode_by_group,
    finite_or_null,
    frozen_policies,
    decision_rates,
    with_parity,
)

FAIRNESS_REPORT_SQL = f"""
    WITH figures AS (
        SELECT batch_id, dimension, group_value, place, count(*) AS n, {decision_rates("lower(decision)")},
            avg({finite_or_null("pd_month")}) AS avg_pd,
            avg({finite_or_null("limit_granted")}) FILTER (WHERE lower(decision) = 'approve') AS avg_limit_approved
        FROM {explode_by_group(BASELINE_LOG)} GROUP BY ALL)
    {with_parity("figures", "batch_id")}"""

FAIRNESS_OVERALL_SQL = f"""
    SELECT batch_id, count(*) AS n_applications, {decision_rates("lower(decision)")},
        avg(34e-2 * least(1, greatest(0, coalesce({finite_or_null("pd_month")}, 0)))) AS expected_loss_rate_proxy
    FROM {BASELINE_LOG} GROUP BY ALL"""

FAIRNESS_OUTCOMES_SQL = f"""
    WITH decided AS (SELECT *, pd_1y <= pd_threshold_1y AS approved FROM {COHORT}, {frozen_policies(COHORT, "[12]")})
    SELECT dimension, group_value, count(*) AS n_accounts, avg(approved::INT) AS approval_rate,
        avg(target) FILTER (WHERE approved) AS approved_bad_rate,
        avg(34e-2 * pd_1y) FILTER (WHERE approved) AS expected_loss_rate
    FROM {explode_by_group("decided")} GROUP BY ALL"""
