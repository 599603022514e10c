"""DuckDB reference SQL for the request queries."""

from loanloom.plans.common_sql import request_scoring_ctes, request_validation_ctes
from loanloom.schema import FEATURE_TYPES

_DISTINCT_REQUESTS = (
    "(SELECT *, count(*) AS n_deliveries FROM scoring_requests GROUP BY ALL)"
)

VALIDATE_REQUESTS_SQL = f"""
    WITH {request_validation_ctes(_DISTINCT_REQUESTS)},
    counts AS (
        SELECT request_id, count(*) AS n, count(*) FILTER (WHERE len(faults) > 0) AS n_bad,
            array_to_string(list_sort(list_distinct(flatten(list(faults)))), ',') AS fields
        FROM records GROUP BY request_id)
    SELECT request_id, n_deliveries,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed' WHEN n IS NULL THEN 'no_applicants'
             WHEN n_bad > 0 THEN 'bad_record' ELSE 'valid' END AS verdict,
        coalesce(n, 0)::INT AS n_records, coalesce(n_bad, 0)::INT AS n_bad_records,
        IF(n_bad > 0, fields, NULL) AS bad_fields
    FROM requests LEFT JOIN counts USING (request_id)"""

FLATTEN_REQUESTS_SQL = f"""
    WITH {request_validation_ctes(_DISTINCT_REQUESTS)}
    SELECT request_id, applicant_no, applicant_id,
        {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in FEATURE_TYPES.items())}
    FROM valid_records"""

SCORE_REQUESTS_SQL = f"""
    WITH {request_scoring_ctes("scoring_requests")}
    SELECT request_id, applicant_no, applicant_id, pd_month, pd_1y, decision, limit_final FROM answers"""
