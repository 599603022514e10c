"""DuckDB reference SQL for the preparation queries."""

from loanloom.plans.common_sql import (
    render_for_each,
    finite_or_null,
    number,
    quantile,
    sorted_list,
)
from loanloom.schema import (
    BILL_AMOUNTS,
    FEATURES,
    NUMERIC_FEATURES,
    PAY_AMOUNTS,
    PAY_STATUS,
)

_RAW_NAMES = [
    *[name.replace("pay_1", "pay_0") for name in FEATURES],
    "default_payment_next_month",
]

COERCE_RAW_ACCOUNTS_SQL = f"""
    SELECT * EXCLUDE (label), CASE WHEN label IN (0, 1) THEN label::INT END AS target,
        {render_for_each("(@ IS NULL)::INT", FEATURES, " + ")} AS n_missing,
        CASE WHEN target IS NOT NULL THEN 'usable' WHEN label IS NULL AND n_missing = 23 THEN 'empty'
             ELSE 'bad_label' END AS row_status
    FROM (
        SELECT row_id, {render_for_each(f"{number('@')} AS @", FEATURES)}, {number("default_payment_next_month")} AS label
        FROM (SELECT *, pay_0 AS pay_1 FROM raw_accounts))"""

_COLUMN_AUDIT_TEMPLATE = f"""
    SELECT '@' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE blank) AS n_blank,
        count(*) FILTER (WHERE NOT blank AND x IS NULL) AS n_unusable, count(x) AS n_number,
        (n_blank + n_unusable) / nullif(n_rows, 0) AS missing_share, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value
    FROM (SELECT @ IS NULL OR replace(@, ' ', '') = '' AS blank, {number("@")} AS x FROM raw_accounts)"""

MISSINGNESS_AUDIT_SQL = render_for_each(
    _COLUMN_AUDIT_TEMPLATE, _RAW_NAMES, " UNION ALL "
)

_SORTED_FEATURE_TEMPLATE = f"""
    SELECT '@' AS feature, count(x) AS n, count(*) - n AS n_null, {sorted_list("x")} AS v
    FROM (SELECT {finite_or_null("@")} AS x FROM cardholders)"""

FEATURE_QUANTILES_SQL = f"""
    SELECT feature, n, n_null, {quantile("v", 0.001)} AS q_low, {quantile("v", 0.25)} AS q25,
        {quantile("v", 0.5)} AS q50, {quantile("v", 0.75)} AS q75, {quantile("v", 0.999)} AS q_high,
        coalesce(len([x FOR x IN v IF x < q_low]), 0) AS n_below,
        coalesce(len([x FOR x IN v IF x > q_high]), 0) AS n_above
    FROM ({render_for_each(_SORTED_FEATURE_TEMPLATE, FEATURES, " UNION ALL ")})"""

WINSORIZE_ON_TRAIN_SQL = f"""
    WITH accounts AS (SELECT row_id, split, {render_for_each(f"{finite_or_null('@')}::DOUBLE AS @", NUMERIC_FEATURES)} FROM cardholders),
    bounds AS (
        SELECT {render_for_each(f"{quantile('@', 0.001)} AS low_@, {quantile('@', 0.999)} AS high_@", NUMERIC_FEATURES)}
        FROM (SELECT {render_for_each(f"{sorted_list('@')} AS @", NUMERIC_FEATURES)} FROM accounts WHERE split = 'train'))
    SELECT row_id, split,
        {render_for_each("CASE WHEN a.@ < low_@ THEN low_@ WHEN a.@ > high_@ THEN high_@ ELSE a.@ END AS @", NUMERIC_FEATURES)},
        {render_for_each("coalesce(a.@ NOT BETWEEN low_@ AND high_@, false)::INT", NUMERIC_FEATURES, " + ")} AS n_clipped
    FROM accounts a, bounds"""

RATIO_FEATURES_SQL = f"""
    SELECT row_id, bill_amt1 / granted AS utilization, list_max(bills) / granted AS peak_utilization,
        list_sum([payments[m] FOR m IN months]) / list_sum([bills[m + 1] FOR m IN months]) AS repayment_ratio,
        (bill_amt1 - bill_amt6) / granted AS balance_growth,
        len([status FOR status IN [{render_for_each("@", PAY_STATUS)}] IF status > 0])::INT AS months_late
    FROM (
        SELECT *, CASE WHEN limit_bal > 0 THEN limit_bal END AS granted,
            [m FOR m IN range(1, 6) IF payments[m] IS NOT NULL AND bills[m + 1] > 0] AS months
        FROM (
            SELECT *, [{render_for_each("@", BILL_AMOUNTS)}] AS bills, [{render_for_each("@", PAY_AMOUNTS)}] AS payments
            FROM (SELECT row_id, {render_for_each(f"{finite_or_null('@')} AS @", FEATURES)} FROM cardholders)))"""

SPLIT_AUDIT_SQL = """
    SELECT split, target, n, n / sum(n) OVER (PARTITION BY split) AS share,
        sum(n) OVER (PARTITION BY split) / sum(n) OVER () AS split_share
    FROM (SELECT split, target, count(*) AS n FROM cardholders GROUP BY ALL)"""

DEMO_BATCH_SQL = f"""
    SELECT row_id, {render_for_each(f"{finite_or_null('@')} AS @", FEATURES)}
    FROM cardholders WHERE split = 'test' ORDER BY row_id LIMIT 1000"""
