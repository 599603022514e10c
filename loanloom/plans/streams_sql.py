"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from loanloom.plans.common_sql import (
    BASELINE_LOG,
    request_scoring_ctes,
    explode_by_group,
    with_parity,
)
from loanloom.plans.requests_sql import SCORE_REQUESTS_SQL

SCORE_REQUEST_STREAM_SQL = SCORE_REQUESTS_SQL

STREAM_DAILY_DECISION_MIX_SQL = f"""
    WITH {request_scoring_ctes("(SELECT DISTINCT * FROM scoring_requests)")}
    SELECT sent_at::DATE AS request_date, decision, count(*) AS n_applicants, avg(pd_month) AS avg_pd,
        sum(limit_final) AS sum_limit
    FROM answers GROUP BY ALL"""

STREAM_LATEST_DECISION_UPSERT_SQL = f"""
    WITH {request_scoring_ctes("scoring_requests")}
    SELECT applicant_id, request_id, applicant_no, pd_month, decision FROM answers WHERE applicant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY applicant_id ORDER BY sent_at DESC, request_id DESC, applicant_no DESC) = 1"""

STREAM_PARITY_MONITOR_SQL = f"""
    WITH figures AS (
        SELECT date_trunc('week', decided_at)::DATE AS week_start, dimension, group_value, place, count(*) AS n,
            avg(IF(lower(decision) = 'approve', 1, 0)) AS approval_rate
        FROM {explode_by_group(f"(SELECT DISTINCT * FROM {BASELINE_LOG})")} GROUP BY ALL)
    {with_parity("figures", "week_start")}"""
