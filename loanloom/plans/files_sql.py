"""DuckDB reference SQL for the input file queries."""

from loanloom.plans.common_sql import (
    decide,
    render_for_each,
    file_line_ctes,
    number,
    quantile,
    scored,
    sorted_list,
    with_risk,
)
from loanloom.schema import FEATURES, LABEL_NAMES, SCORE_NAMES

_APPLICATION_FILE_CTES = f"""{file_line_ctes("application_lines")},
    sources AS (
        SELECT f.file_name, field, place, header
        FROM headers f CROSS JOIN unnest({["applicant_id", *FEATURES]}) w(field)
        LEFT JOIN (SELECT *, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS plain FROM header_cells) h
            ON h.file_name = f.file_name AND replace(field, '_', '') = IF(plain = 'pay0', 'pay1', plain)
        QUALIFY row_number() OVER (PARTITION BY f.file_name, field ORDER BY plain, place DESC) = 1),
    fields AS (
        SELECT line_id, file_name, field, place, cells[place] AS cell,
            CASE WHEN place IS NOT NULL THEN {number("cell")} WHEN field = 'limit_bal' THEN 50000
                 WHEN field = 'age' THEN 35 WHEN field IN ('sex', 'education', 'marriage') THEN 2 ELSE 0 END AS x
        FROM data JOIN sources USING (file_name)),
    typed AS (
        SELECT line_id, file_name, nullif(max(cell) FILTER (WHERE field = 'applicant_id'), '') AS applicant_id,
            {render_for_each("max(x) FILTER (WHERE field = '@') AS @", FEATURES)},
            (count(*) FILTER (WHERE place IS NULL AND field <> 'applicant_id'))::INT AS n_defaulted
        FROM fields GROUP BY line_id, file_name)"""

INGEST_APPLICATION_FILES_SQL = f"WITH {_APPLICATION_FILE_CTES} SELECT * FROM typed"

FILE_COLUMN_AUDIT_SQL = f"""
    WITH {_APPLICATION_FILE_CTES}
    SELECT file_name, field AS feature, s.place::INT AS column_no, header AS source_header, count(line_id) AS n_lines,
        CASE WHEN s.place IS NOT NULL THEN count(line_id) - count(x) END AS n_unusable
    FROM sources s LEFT JOIN fields USING (file_name, field) WHERE field <> 'applicant_id'
    GROUP BY file_name, field, s.place, header"""

SCORE_APPLICATION_FILES_SQL = f"""
    WITH {_APPLICATION_FILE_CTES}, risks AS MATERIALIZED {with_risk(scored("typed"))},
    cuts AS (
        SELECT file_name, {quantile("v", 0.05)} AS approve, {quantile("v", 0.15)} AS review
        FROM (SELECT file_name, {sorted_list("pd_month")} AS v FROM risks GROUP BY ALL))
    SELECT line_id, file_name, pd_month, pd_1y, {decide("approve", "review")} AS decision,
        IF(decision = 'Approve', lim, 0) AS limit_final
    FROM risks JOIN cuts USING (file_name)"""

_SCORE_FILE_CTES = f"""{file_line_ctes("score_lines")},
    choices AS (
        SELECT file_name,
            min([coalesce(list_position({list(SCORE_NAMES)}, header), 99), place]) FILTER (
                WHERE header IN {SCORE_NAMES} OR regexp_matches(lower(header), 'pd|prob|score'))[2] AS score_no,
            min([list_position({list(LABEL_NAMES)}, header), place]) FILTER (
                WHERE header IN {LABEL_NAMES})[2] AS label_no
        FROM header_cells GROUP BY file_name),
    scores AS MATERIALIZED (
        SELECT file_name, line_id, {number("cells[score_no]")} AS score,
            CASE WHEN label_no IS NOT NULL THEN coalesce(trunc({number("cells[label_no]")}), 0) END AS label
        FROM data LEFT JOIN choices USING (file_name))"""

DETECT_SCORE_COLUMNS_SQL = f"""
    WITH {_SCORE_FILE_CTES}
    SELECT file_name, cells[score_no] AS score_col, cells[label_no] AS label_col, count(line_id) AS n_rows,
        count(score) AS n_scored, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
        avg(label) AS bad_rate
    FROM headers LEFT JOIN choices USING (file_name) LEFT JOIN scores USING (file_name) GROUP BY ALL"""

INFER_COLUMN_TYPES_SQL = f"""
    WITH {file_line_ctes("score_lines")},
    votes AS (
        SELECT file_name, place::INT AS column_no, header,
            count(line_id) FILTER (WHERE replace(coalesce(cell, ''), ' ', '') = '') AS n_blank, count(x) AS n_number,
            count(line_id) - n_blank - n_number AS n_other, n_number > 0 AND n_number >= 9 * n_other AS is_numeric,
            bool_and(x = floor(x) AND abs(x) < pow(2, 53)) AS is_whole, min(x) AS low, max(x) AS high
        FROM (
            SELECT *, cells[place] AS cell, {number("cell")} AS x FROM header_cells LEFT JOIN data USING (file_name))
        GROUP BY file_name, place, header)
    SELECT file_name, column_no, header, IF(is_numeric, IF(is_whole, 'bigint', 'double'), 'string') AS inferred_type,
        n_blank, n_number, n_other, IF(is_numeric, low, NULL) AS min_value, IF(is_numeric, high, NULL) AS max_value
    FROM votes"""

PICK_THRESHOLDS_PER_FILE_SQL = f"""
    WITH {_SCORE_FILE_CTES},
    files AS (SELECT file_name, {sorted_list("score")} AS v FROM scores GROUP BY ALL HAVING count(score) > 0),
    tails AS (SELECT file_name, {quantile("v", 0.1)} AS low, {quantile("v", 0.9)} AS high FROM files),
    directions AS (
        SELECT file_name,
            coalesce(avg(label) FILTER (WHERE score >= high) >= avg(label) FILTER (WHERE score <= low), true) AS riskier
        FROM scores JOIN tails USING (file_name) GROUP BY ALL),
    steps AS (
        SELECT file_name, len(v) AS n_scored, riskier, t, {quantile("v", "IF(riskier, 100 - t, t) * 0.01")} AS thr
        FROM files JOIN directions USING (file_name), range(20, 56) r(t)),
    tried AS (
        SELECT file_name, n_scored, riskier AS higher_is_riskier, t::INT AS target_pct, thr AS thr_approve,
            count(*) AS n_selected, avg(label) AS selected_bad_rate, avg(label) <= 1e-1 AS cap_met
        FROM steps JOIN scores USING (file_name) WHERE IF(riskier, score <= thr, score >= thr) GROUP BY ALL)
    SELECT * FROM tried WHERE cap_met IS NOT false OR target_pct = 20
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY target_pct DESC) = 1"""
