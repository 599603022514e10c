"""Shared DuckDB SQL fragments for the reference queries.

The reference queries define the expected results as simply as possible, using full-table sorts and
nested loops. They are intended for validating results on small tables and share only the
column name lists with the Spark implementation.
"""

from collections.abc import Iterable

from loanloom.schema import FEATURES, INTEGER_FEATURES


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END)"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite number, or returns null if it is invalid."""
    is_number = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_number} THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END)"


def sorted_list(expr: str) -> str:
    """Build an aggregate that collects non-null values in ascending order."""
    return f"list({expr}::DOUBLE ORDER BY {expr}) FILTER (WHERE {expr} IS NOT NULL)"


def quantile(values: str, p: str | float) -> str:
    """Build an interpolated quantile expression over a sorted list. ``p`` is a decimal, so the position is exact."""
    position = f"((len({values}) - 1) * ({p}))"
    low = f"{values}[floor({position})::BIGINT + 1]"
    high = f"{values}[ceil({position})::BIGINT + 1]"
    return f"({low} + ({position} - floor({position}))::DOUBLE * ({high} - {low}))"


def decide(approve_cutoff: str, review_cutoff: str) -> str:
    """Build an expression that maps ``pd_month`` to a decision using the approval and review cutoffs."""
    return f"CASE WHEN pd_month <= {approve_cutoff} THEN 'Approve' WHEN pd_month <= {review_cutoff} THEN 'Review' ELSE 'Decline' END"


def decision_rates(decision_expr: str) -> str:
    """Build approval, review and decline rate aggregates from a lowercase decision expression."""
    aliases = {
        "approve": "approval_rate",
        "review": "review_rate",
        "decline": "decline_rate",
    }
    return ", ".join(
        f"avg(coalesce({decision_expr} = '{label}', false)::INT) AS {alias}"
        for label, alias in aliases.items()
    )


def with_risk(source: str) -> str:
    """Build a subquery that adds the clipped score ``m``, ``pd_1y``, risk band and credit limit ``lim``.

    Non-finite input scores and limits are replaced with null.
    """
    return f"""(
        SELECT *, CASE WHEN limit_bal IS NOT NULL THEN
            least(200000, greatest(1000, limit_bal * factor * 3e-2 / greatest(3e-2, 34e-2 * pd_1y))) END AS lim
        FROM (
            SELECT *, CASE WHEN pd_month IS NULL THEN 0 ELSE least(1, greatest(0, pd_month)) END AS m,
                1 - pow(1 - m, 12) AS pd_1y,
                1 + (pd_1y > 2e-2)::INT + (pd_1y > 5e-2)::INT + (pd_1y > 1e-1)::INT AS band_no,
                ['A (<=2%)', 'B (2–5%)', 'C (5–10%)', 'D (>10%)'][band_no] AS risk_band,
                [12e-1, 1e0, 8e-1, 5e-1][band_no] AS factor
            FROM (
                SELECT * REPLACE ({finite_or_null("pd_month")} AS pd_month, {finite_or_null("limit_bal")} AS limit_bal)
                FROM {source})))"""


def scored(source: str) -> str:
    """Build a subquery that adds the saved model's predicted probability as ``pd_month``."""
    feature_expr = (
        "CASE t.feature "
        + render_for_each("WHEN '@' THEN s.@::DOUBLE", FEATURES, " ")
        + " END"
    )
    return f"""(
        SELECT s.*, (
            SELECT 1 / (1 + exp(-sum(CASE WHEN NOT coalesce(isfinite(x), false) THEN missing_value
                                          WHEN x <= cut THEN low_value ELSE high_value END)))
            FROM (SELECT t.*, {feature_expr} AS x FROM saved_model t)) AS pd_month
        FROM {source} s)"""


def explode_by_group(source: str) -> str:
    """Build a subquery that explodes rows by sex code and batch age band, with ``place`` as the group sort key."""
    return f"""(
        SELECT *, 'sex' AS dimension, sex::VARCHAR AS group_value, sex AS place FROM {source} WHERE sex IS NOT NULL
        UNION ALL
        SELECT s.*, 'age_band', '[' || low || ', ' || high || ')', low
        FROM {source} s JOIN (VALUES (18, 25), (25, 35), (35, 45), (45, 55), (55, 65), (65, 200)) b(low, high)
            ON age >= low AND age < high)"""


def with_parity(groups: str, period_col: str) -> str:
    """Build a query that adds the ratio of each group's approval rate to that of the period's largest group."""
    return f"""
        SELECT * EXCLUDE (place), first(group_value) OVER w AS reference_group,
            approval_rate / coalesce(nullif(first(approval_rate) OVER w, 0), 1e-9) AS approval_rate_ratio_vs_ref
        FROM {groups} WINDOW w AS (PARTITION BY {period_col}, dimension ORDER BY n DESC, place)"""


def frozen_policies(cohort: str, el_cap_pcts: str) -> str:
    """Build a subquery that selects the frozen policy for each expected loss cap in ``el_cap_pcts``."""
    return f"""(
        WITH ordered AS (SELECT {sorted_list("pd_1y")} AS v FROM {cohort} HAVING count(*) > 0),
        losses AS (
            SELECT a, 34e-2 * list_avg(v[:round_even(a * len(v) / 100, 0)::BIGINT]) AS loss
            FROM ordered, range(3, 81) r(a)),
        widest AS (
            SELECT el_cap_pct, max(a) FILTER (WHERE loss <= el_cap_pct / 100) AS a
            FROM losses, unnest({el_cap_pcts}) c(el_cap_pct) GROUP BY ALL)
        SELECT el_cap_pct::INT AS el_cap_pct, a IS NOT NULL AS cap_met, coalesce(a, 3)::INT AS approval_pct,
            {quantile("v", "approval_pct * 0.01")} AS pd_threshold_1y
        FROM widest, ordered)"""


def file_line_ctes(table: str) -> str:
    """Build CTEs that split each file's first line (``headers``) and remaining lines (``data``) into ``cells``."""
    return f"""
        lines AS (
            SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
                [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
                 FOR c IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS cells
            FROM {table}),
        headers AS (SELECT file_name, cells FROM lines WHERE is_header),
        header_cells AS (
            SELECT file_name, unnest(cells) AS header, generate_subscripts(cells, 1) AS place FROM headers),
        data AS (SELECT * FROM lines WHERE NOT is_header AND line_text <> '')"""


def request_validation_ctes(source: str) -> str:
    """Build the CTEs ``requests`` (one row each), ``records`` (typed, with validation errors) and ``valid_records``."""
    field_template = "IF(json_type(element, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR'), element ->> '$.@', NULL)"
    double_features = [name for name in FEATURES if name not in INTEGER_FEATURES]
    return f"""
        requests AS MATERIALIZED (
            SELECT *, row_number() OVER () AS delivery, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
                CASE WHEN json_type(body, '$.applicants') = 'ARRAY'
                     THEN json_extract(body, '$.applicants[*]') END AS elements
            FROM {source}),
        records AS MATERIALIZED (
            SELECT *, element ->> '$.applicant_id' AS applicant_id, {render_for_each(f"{number(field_template)} AS @", FEATURES)},
                list_distinct([
                    CASE WHEN json_type(element, '$.applicant_id') NOT IN ('VARCHAR', 'NULL') THEN 'applicant_id' END,
                    {render_for_each("CASE WHEN @ IS NULL THEN '@' END", double_features)},
                    {render_for_each("CASE WHEN @ = TRY_CAST(@ AS INT) THEN NULL ELSE '@' END", INTEGER_FEATURES)}]) AS faults
            FROM (
                SELECT delivery, request_id, sent_at, unnest(elements) AS element,
                    generate_subscripts(elements, 1)::INT AS applicant_no
                FROM requests)),
        valid_records AS (
            SELECT * EXCLUDE (element, faults) FROM records
            QUALIFY max(len(faults)) OVER (PARTITION BY delivery) = 0)"""


def request_scoring_ctes(source: str) -> str:
    """Extend ``request_validation_ctes`` with an ``answers`` CTE of scores, decisions and credit limits."""
    return f"""{request_validation_ctes(source)},
        answers AS (
            SELECT *, {decide("5e-2", "725e-4")} AS decision, IF(decision = 'Decline', 0, lim) AS limit_final
            FROM {with_risk(scored("valid_records"))})"""


COHORT = with_risk("scored_cohort")
BASELINE_LOG = "(SELECT * FROM decision_log WHERE scenario = 'baseline')"
SEX_LABEL = "CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE sex::VARCHAR END"
COHORT_AGE_BAND = """
    CASE WHEN age < 0 THEN NULL WHEN age <= 25 THEN '<=25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
         WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65' WHEN age <= 200 THEN '65+' END"""


def with_risk_tier(source: str) -> str:
    """Build a subquery that adds group labels, unclipped annual default probability, risk tier and suggested limit."""
    return f"""(
        SELECT *, {SEX_LABEL} AS sex_label, {COHORT_AGE_BAND} AS age_band, 1 - pow(1 - pd_month, 12) AS pd_year,
            CASE WHEN pd_year >= 2e-1 THEN 'High' WHEN pd_year >= 5e-2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
            CASE WHEN limit_bal IS NULL OR risk_tier = 'Medium' THEN limit_bal WHEN risk_tier = 'Low'
                 THEN 11e-1 * limit_bal ELSE greatest(6e-1 * limit_bal, 10000) END AS limit_suggested
        FROM {with_risk(source)})"""
