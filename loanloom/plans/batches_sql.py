"""DuckDB reference SQL for the batch queries."""

from loanloom.plans.common_sql import (
    BASELINE_LOG,
    COHORT,
    explode_by_group,
    decide,
    render_for_each,
    finite_or_null,
    frozen_policies,
    quantile,
    decision_rates,
    scored,
    sorted_list,
    with_risk,
)


def _parse_json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def _number(json_expr: str, key: str) -> str:
    is_number = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({json_expr} ->> '$.{key}')::DOUBLE END"


def _with_policy(source: str) -> str:
    """Build a subquery that left-joins the policy files on ``policy_id`` and resolves the effective settings."""
    threshold_exprs = render_for_each(
        f"nullif({_number('t', '@')}, 0)",
        ["thr_pd_m", "thr_approve", "threshold", "threshold_approve"],
    )
    return f"""(
        SELECT *, CASE WHEN threshold_json IS NULL THEN 'absent' WHEN t IS NULL THEN 'malformed'
                       ELSE 'read' END AS threshold_file,
            coalesce({threshold_exprs}) AS thr_batch, {_number("p", "approval_rate")} AS saved_rate,
            IF(threshold_file <> 'malformed' AND saved_rate BETWEEN 0 AND 1, saved_rate, 5e-2) AS approval_rate,
            {_number("t", "thr_pd_month")} AS monthly, {_number("t", "pd_threshold_1y")} AS annual,
            {_number("t", "review_upper")} AS saved_upper
        FROM {source} LEFT JOIN (
            SELECT *, {_parse_json_object("threshold_json")} AS t, {_parse_json_object("portfolio_json")} AS p FROM policy_files)
        USING (policy_id))"""


def _with_decisions(policies: str) -> str:
    """Build a query that assigns each application a decision from its batch's ``thr_batch`` and ``approval_rate``."""
    return f"""
        WITH risks AS MATERIALIZED {with_risk(scored("applications"))},
        cuts AS (
            SELECT batch_id, approval_rate::DECIMAL(16, 15) AS rate,
                coalesce(thr_batch, {quantile("v", "rate")}) AS thr_approve,
                {quantile("v", "least(rate + 0.10, 0.99)")} AS review_upper
            FROM (SELECT batch_id, {sorted_list("pd_month")} AS v FROM risks GROUP BY ALL)
            JOIN {policies} USING (batch_id))
        SELECT row_id, batch_id, pd_month, pd_1y, thr_approve, review_upper,
            {decide("thr_approve", "review_upper")} AS decision, IF(decision = 'Approve', lim, 0) AS limit_final
        FROM risks JOIN cuts USING (batch_id)"""


def _summary(decisions_sql: str) -> str:
    return f"""
        SELECT batch_id, count(*) AS n_applications, {decision_rates("lower(decision)")}, thr_approve AS thr_pd_month,
            review_upper, avg(limit_final) FILTER (WHERE decision = 'Approve') AS avg_limit_approved,
            coalesce(sum(limit_final), 0) AS sum_limit_approved
        FROM ({decisions_sql}) GROUP BY ALL"""


_APPLICATION_BATCHES = "(SELECT DISTINCT batch_id, policy_id FROM applications LEFT JOIN batches USING (batch_id))"

RESOLVE_BATCH_POLICIES_SQL = f"""
    SELECT batch_id, policy_id, (SELECT count(*) FROM applications a WHERE a.batch_id = b.batch_id) AS n_applications,
        threshold_file, thr_batch, approval_rate, coalesce(monthly, 5e-2) AS thr_request,
        IF(t IS NULL, 7e-2, coalesce(saved_upper, 145e-2 * thr_request)) AS review_upper_request
    FROM {_with_policy("batches")} b"""

APPLY_POLICY_TO_BATCHES_SQL = _with_decisions(_with_policy(_APPLICATION_BATCHES))

BATCH_SUMMARY_SQL = _summary(APPLY_POLICY_TO_BATCHES_SQL)

_FROZEN_PACK = f"""(
    SELECT * FROM {_APPLICATION_BATCHES}, (
        SELECT 1 - pow(1 - max(pd_threshold_1y), 1 / 12) AS thr_batch,
            coalesce(avg((pd_1y <= pd_threshold_1y)::INT), 5e-2) AS approval_rate
        FROM {COHORT}, {frozen_policies(COHORT, "[12]")}))"""

APPLY_FROZEN_PACK_SQL = _summary(_with_decisions(_FROZEN_PACK))

APPLY_FROZEN_THRESHOLD_SQL = f"""
    WITH cuts AS (
        SELECT batch_id, CASE WHEN t IS NULL THEN 'fallback' WHEN monthly IS NOT NULL THEN 'monthly'
                              WHEN annual BETWEEN 0 AND 1 THEN 'annual' ELSE 'default' END AS thr_source,
            CASE thr_source WHEN 'monthly' THEN monthly WHEN 'annual' THEN 1 - pow(1 - annual, 1 / 12)
                 ELSE 5e-2 END AS thr_approve,
            IF(t IS NULL, 7e-2, coalesce(saved_upper, 145e-2 * thr_approve)) AS review_upper
        FROM {_with_policy(_APPLICATION_BATCHES)})
    SELECT row_id, batch_id, pd_month, thr_source, thr_approve, review_upper,
        {decide("thr_approve", "review_upper")} AS decision
    FROM {scored("applications")} JOIN cuts USING (batch_id)"""

RERUN_LATE_BATCHES_SQL = f"""
    WITH marked AS MATERIALIZED (
        SELECT row_id, batch_id, coalesce(received_at > closed_at, false) AS is_late, pd_month
        FROM {scored("applications")} LEFT JOIN batches USING (batch_id)),
    cuts AS (
        SELECT batch_id, {quantile("early", 0.05)} AS first_approve, {quantile("early", 0.15)} AS first_review,
            {quantile("v", 0.05)} AS approve, {quantile("v", 0.15)} AS review
        FROM (
            SELECT batch_id, {sorted_list("pd_month")} AS v, {sorted_list("IF(is_late, NULL, pd_month)")} AS early
            FROM marked GROUP BY ALL))
    SELECT marked.*, IF(is_late, NULL, {decide("first_approve", "first_review")}) AS first_decision,
        {decide("approve", "review")} AS decision
    FROM marked JOIN cuts USING (batch_id)"""

RETHRESHOLD_BATCHES_SQL = f"""
    WITH entries AS (SELECT * REPLACE ({finite_or_null("pd_month")} AS pd_month) FROM {BASELINE_LOG}),
    cuts AS (
        SELECT batch_id, {quantile("v", 0.1)} AS thr_pd_month, {quantile("v", 0.075)} AS q_low,
            {quantile("v", 0.125)} AS q_high
        FROM (SELECT batch_id, {sorted_list("pd_month")} AS v FROM entries GROUP BY ALL))
    SELECT entry_id, row_id, batch_id, decision AS previous_decision, {decide("q_low", "q_high")} AS decision,
        thr_pd_month, q_low, q_high
    FROM entries JOIN cuts USING (batch_id)"""

RANKED_GROUP_COUNTS_SQL = f"""
    SELECT batch_id, dimension, group_value, count(*) AS n,
        (row_number() OVER (PARTITION BY batch_id, dimension ORDER BY count(*), place))::INT AS size_rank
    FROM {explode_by_group("applications")} GROUP BY batch_id, dimension, group_value, place"""
