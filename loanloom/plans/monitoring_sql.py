"""DuckDB reference SQL for the monitoring queries."""

from collections.abc import Sequence

from loanloom.plans.common_sql import (
    render_for_each,
    finite_or_null,
    quantile,
    scored,
    sorted_list,
)
from loanloom.schema import CATEGORICAL_FEATURES, FEATURES

_TRAIN = "(SELECT * FROM cardholders WHERE split = 'train')"
# The 99th percentile of the standard normal distribution.
_Z_99 = "2.3263478740408408e0"


def _unpivot(source: str, key: str, columns: Sequence[str]) -> str:
    template = f"SELECT {key} AS key, '@' AS feature, {finite_or_null('@')}::DOUBLE AS x FROM {source}"
    return f"({render_for_each(template, columns, ' UNION ALL ')})"


def _population_stability(
    reference: str, current: str, key: str, columns: Sequence[str]
) -> str:
    bin_expr = f"""CASE WHEN x IS NULL THEN 'missing'
        WHEN feature NOT IN {CATEGORICAL_FEATURES} THEN len([cut FOR cut IN cuts IF cut < x])::VARCHAR
        WHEN list_contains(v, x) THEN x::VARCHAR ELSE 'unseen' END"""
    return f"""(
        WITH known AS MATERIALIZED {_unpivot(reference, "0", columns)},
        later AS MATERIALIZED {_unpivot(current, key, columns)},
        cuts AS (
            SELECT feature, list({quantile("v", "tenth * 0.1")}) AS cuts, list_distinct(any_value(v)) AS v
            FROM (SELECT feature, {sorted_list("x")} AS v FROM known GROUP BY ALL), range(1, 10) r(tenth)
            GROUP BY feature),
        bins AS (
            SELECT key, feature, place, sum(a) AS a, sum(b) AS b
            FROM (
                SELECT key, feature, {bin_expr} AS place, 1 AS a, 0 AS b FROM later JOIN cuts USING (feature)
                UNION ALL
                SELECT key, feature, place, 0, b
                FROM (
                    SELECT feature, {bin_expr} AS place, count(*) AS b
                    FROM known JOIN cuts USING (feature) GROUP BY ALL),
                    (SELECT DISTINCT key FROM later))
            GROUP BY ALL),
        shares AS (
            SELECT *, (a + k / 2 * (a + b) / (n + m)) / (n + k / 2) AS p,
                (b + k / 2 * (a + b) / (n + m)) / (m + k / 2) AS q, greatest(k - 1, 1) AS d
            FROM (
                SELECT *, sum(a) OVER w AS n, sum(b) OVER w AS m, count(*) OVER w AS k
                FROM bins WINDOW w AS (PARTITION BY key, feature)))
        SELECT key, feature, n::BIGINT AS n, sum((p - q) * ln(p / q)) AS psi,
            d * pow(1 - 2 / (9 * d) + {_Z_99} * sqrt(2 / (9 * d)), 3) * (1 / n + 1 / m) AS critical_psi,
            CASE WHEN psi <= critical_psi OR psi < 1e-1 THEN 'stable' WHEN psi < 25e-2 THEN 'moderate' ELSE 'major' END
                AS shift
        FROM shares GROUP BY key, feature, n, m, d)"""


def _feature_contributions(source: str) -> str:
    return f"""(
        SELECT key AS row_id, feature,
            sum(CASE WHEN x IS NULL THEN missing_value WHEN x <= cut THEN low_value ELSE high_value END) AS part
        FROM {_unpivot(source, "row_id", FEATURES)} JOIN saved_model USING (feature) GROUP BY ALL)"""


SCORE_STABILITY_SQL = f"""
    SELECT key AS batch_id, n, psi, critical_psi, shift
    FROM {_population_stability(scored(_TRAIN), scored("applications"), "batch_id", ["pd_month"])}"""

FEATURE_DRIFT_SQL = f"""
    SELECT key AS month, feature, n, psi, critical_psi, shift
    FROM {_population_stability(_TRAIN, "applications", "date_trunc('month', received_at)::DATE", FEATURES)}"""

DECLINE_REASONS_SQL = f"""
    WITH usual AS (SELECT feature, avg(part) AS mean_part FROM {_feature_contributions(_TRAIN)} GROUP BY ALL)
    SELECT row_id, pd_month, (row_number() OVER largest_first)::INT AS reason_no, feature,
        part - mean_part AS log_odds_added
    FROM {_feature_contributions("applications")} JOIN usual USING (feature) JOIN {scored("applications")} USING (row_id)
    WHERE pd_month > 725e-4 AND part > mean_part
    WINDOW largest_first AS (PARTITION BY row_id ORDER BY mean_part - part, list_position({list(FEATURES)}, feature))
    QUALIFY reason_no <= 3"""
