"""DuckDB reference SQL for the encoding and scoring queries."""

from loanloom.plans.common_sql import (
    render_for_each,
    finite_or_null,
    with_risk_tier,
    quantile,
    scored,
    sorted_list,
)
from loanloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_FEATURE_COLUMNS = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
_UNPIVOT_TEMPLATE = f"SELECT row_id, split, target, '@' AS source_column, {finite_or_null('@')}::DOUBLE AS x FROM cardholders"

_CATALOG_CTES = f"""
    cells AS MATERIALIZED ({render_for_each(_UNPIVOT_TEMPLATE, _FEATURE_COLUMNS, " UNION ALL ")}),
    inputs AS (
        SELECT source_column || '_' || coalesce(x::INT::VARCHAR, 'nan') AS feature_name, source_column,
            NULL::DOUBLE AS center, NULL::DOUBLE AS scale, count(*) AS n_train, x AS level
        FROM cells WHERE split = 'train' AND source_column IN {CATEGORICAL_FEATURES} GROUP BY source_column, x
        UNION ALL
        SELECT source_column, source_column, {quantile("v", 0.5)},
            IF({quantile("v", 0.75)} = {quantile("v", 0.25)}, 1, {quantile("v", 0.75)} - {quantile("v", 0.25)}),
            coalesce(len(v), 0), NULL
        FROM (
            SELECT source_column, {sorted_list("IF(split = 'train', x, NULL)")} AS v
            FROM unnest({list(NUMERIC_FEATURES)}) c(source_column) LEFT JOIN cells USING (source_column)
            GROUP BY ALL)),
    catalog AS MATERIALIZED (
        SELECT (row_number() OVER w - 1)::INT AS slot, *
        FROM inputs WINDOW w AS (ORDER BY list_position({_FEATURE_COLUMNS}, source_column), level NULLS LAST))"""

FEATURE_CATALOG_SQL = f"WITH {_CATALOG_CTES} SELECT * EXCLUDE (level) FROM catalog"

ONE_HOT_ENCODE_SQL = f"""
    WITH {_CATALOG_CTES},
    codes AS ({render_for_each("SELECT row_id, '@' AS name, @ AS x FROM applications", CATEGORICAL_FEATURES, " UNION ALL ")})
    SELECT row_id, coalesce(string_agg(feature_name, ',' ORDER BY slot), '') AS indicators,
        (9 - count(slot))::INT AS n_unseen
    FROM codes LEFT JOIN catalog ON name = source_column AND x IS NOT DISTINCT FROM level GROUP BY row_id"""

ROBUST_SCALE_SQL = f"""
    WITH {_CATALOG_CTES}
    SELECT row_id, split, {render_for_each("max((x - center) / scale) FILTER (WHERE source_column = '@') AS @", NUMERIC_FEATURES)}
    FROM cells JOIN catalog USING (source_column) WHERE feature_name = source_column GROUP BY row_id, split"""

ASSEMBLE_FEATURES_SQL = f"""
    WITH {_CATALOG_CTES}
    SELECT row_id, split, target,
        list(IF(feature_name = source_column, (x - center) / scale, (x IS NOT DISTINCT FROM level)::DOUBLE)
             ORDER BY slot) AS features
    FROM cells JOIN catalog USING (source_column) GROUP BY row_id, split, target"""

SCORE_COHORT_SQL = f"""
    SELECT row_id, sex, sex_label, education, marriage, age, age_band, limit_bal, pd_month, pd_year, risk_tier,
        limit_suggested, target
    FROM {with_risk_tier(scored("cardholders"))}"""
