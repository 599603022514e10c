"""DuckDB reference SQL for the decision log queries."""

from loanloom.plans.common_sql import (
    BASELINE_LOG,
    explode_by_group,
    finite_or_null,
    decision_rates,
)

_LATEST_DECISIONS_CTE = """
    winners AS (
        SELECT *, CASE lower(decision) WHEN 'approve' THEN 'Approve' WHEN 'review' THEN 'Review'
                       WHEN 'decline' THEN 'Decline' ELSE 'Other' END AS class
        FROM decision_log
        QUALIFY row_number() OVER (PARTITION BY row_id, scenario ORDER BY decided_at DESC, entry_id DESC) = 1),
    b AS (SELECT * FROM winners WHERE scenario = 'baseline'),
    t AS (SELECT * FROM winners WHERE scenario = 'tuned')"""

BATCH_REPORT_SQL = f"""
    SELECT batch_id, dimension, group_value, count(*) AS n,
        {decision_rates("IF(decision IN ('Approve', 'Review', 'Decline'), lower(decision), NULL)")},
        avg({finite_or_null("pd_month")}) AS avg_pd,
        avg({finite_or_null("limit_granted")}) FILTER (WHERE decision = 'Approve') AS avg_limit_approved,
        coalesce(sum({finite_or_null("limit_granted")}) FILTER (WHERE decision = 'Approve'), 0) AS sum_limit_approved
    FROM ({explode_by_group(BASELINE_LOG)} UNION ALL SELECT *, 'all', 'all', 0 FROM {BASELINE_LOG}) GROUP BY ALL"""

DECISION_MIX_SQL = """
    SELECT *, n / sum(n) OVER (PARTITION BY scenario) AS share
    FROM (
        SELECT scenario, coalesce(decision, '(missing)') AS decision_text, count(*) AS n
        FROM decision_log GROUP BY ALL)"""

DECISION_MIGRATION_SQL = f"""
    WITH {_LATEST_DECISIONS_CTE}
    SELECT coalesce(b.class, 'Absent') AS baseline_class, coalesce(t.class, 'Absent') AS tuned_class, count(*) AS n,
        n / (SELECT count(DISTINCT row_id) FROM decision_log) AS share, avg({finite_or_null("b.pd_month")}) AS avg_pd
    FROM b FULL JOIN t USING (row_id) GROUP BY 1, 2"""

UPSERT_CURRENT_DECISIONS_SQL = f"""
    WITH {_LATEST_DECISIONS_CTE}
    SELECT row_id, t.entry_id, t.batch_id, t.scenario, t.decision,
        IF(b.entry_id IS NULL, 'inserted', 'updated') AS merge_action, b.decision AS previous_decision
    FROM t LEFT JOIN b USING (row_id)
    UNION ALL
    SELECT row_id, entry_id, batch_id, scenario, decision, 'kept', NULL FROM b ANTI JOIN t USING (row_id)"""

JOIN_DECISIONS_TO_APPLICATIONS_SQL = f"""
    SELECT entry_id, d.row_id, d.batch_id, scenario, decision, d.sex, d.age, a.row_id IS NOT NULL AS matched,
        applicant_id, {finite_or_null("limit_bal")} AS limit_bal, a.batch_id AS batch_id_coh, a.sex AS sex_coh, a.age AS age_coh
    FROM decision_log d LEFT JOIN applications a ON a.row_id = d.row_id"""

ALIGN_BY_POSITION_SQL = f"""
    SELECT batch_id, row_no, entry_id, decision, a.row_id AS paired_row_id, {finite_or_null("limit_bal")} AS limit_bal,
        a.row_id = d.row_id AS same_application
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY entry_id) AS row_no FROM {BASELINE_LOG}) d
    JOIN (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY row_id) AS row_no FROM applications) a
    USING (batch_id, row_no)"""
