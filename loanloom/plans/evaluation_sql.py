"""DuckDB reference SQL for the evaluation queries."""

from loanloom.plans.common_sql import COHORT_AGE_BAND, SEX_LABEL, quantile, sorted_list

_SCORED = "(SELECT * FROM scored_cohort WHERE isfinite(pd_month))"


def _cumulative_counts(source: str, keys: str) -> str:
    """Build a subquery of class counts per group and distinct score, with cumulative counts at or above that score."""
    return f"""(
        SELECT *, sum(bad) OVER down AS tp, sum(good) OVER down AS fp, sum(bad) OVER whole AS all_bad,
            sum(good) OVER whole AS all_good, lead((bad, good)) OVER down AS next_counts, row_number() OVER down AS step
        FROM (SELECT {keys}, pd_month AS thr, sum(target) AS bad, sum(1 - target) AS good FROM {source} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY thr DESC))"""


def _quality_metrics(source: str, keys: str) -> str:
    """Build a subquery of evaluation metrics per group. AUC uses the rank sum of the positive (defaulted) rows."""
    return f"""(
        SELECT * FROM (
            SELECT {keys}, count(*) AS n, avg(target) AS pos_rate, avg(pd_month) AS mean_pd,
                (sum(target * mid_rank) - sum(target) * (sum(target) + 1) / 2)
                    / nullif(sum(target) * sum(1 - target), 0) AS auc,
                avg(pow(pd_month - target, 2)) AS brier
            FROM (
                SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
                FROM {source} WINDOW up AS (PARTITION BY {keys} ORDER BY pd_month))
            GROUP BY ALL)
        LEFT JOIN (
            SELECT {keys}, sum(tp / (tp + fp) * bad / all_bad) AS average_precision,
                first(thr ORDER BY tp * all_good - fp * all_bad DESC, thr DESC) AS threshold_star
            FROM {_cumulative_counts(source, keys)} WHERE all_bad > 0 AND all_good > 0 GROUP BY ALL) USING ({keys}))"""


_CONFUSION_COUNTS = """
    count(*) FILTER (WHERE target = 0 AND pd_month < thr) AS tn,
    count(*) FILTER (WHERE target = 0 AND pd_month >= thr) AS fp,
    count(*) FILTER (WHERE target = 1 AND pd_month < thr) AS fn,
    count(*) FILTER (WHERE target = 1 AND pd_month >= thr) AS tp"""

EVALUATE_SPLITS_SQL = f"""
    SELECT split, n, pos_rate, auc, average_precision, brier, threshold_star FROM {_quality_metrics(_SCORED, "split")}"""

ROC_CURVE_SQL = f"""
    SELECT split, row_number() OVER (PARTITION BY split ORDER BY thr DESC) AS point_no, thr,
        fp / nullif(all_good, 0) AS fpr, tp / nullif(all_bad, 0) AS tpr
    FROM {_cumulative_counts(_SCORED, "split")} WHERE step = 1 OR (bad, good) IS DISTINCT FROM next_counts
    UNION ALL
    SELECT DISTINCT split, 0, NULL, 0, 0 FROM {_SCORED}"""

PR_CURVE_SQL = f"""
    SELECT split, row_number() OVER (PARTITION BY split ORDER BY thr) AS point_no, thr, tp / (tp + fp) AS precision,
        coalesce(tp / nullif(all_bad, 0), 1) AS recall
    FROM {_cumulative_counts(_SCORED, "split")}
    UNION ALL
    SELECT split, count(DISTINCT pd_month) + 1, NULL, 1, 0 FROM {_SCORED} GROUP BY split"""

CONFUSION_MATRICES_SQL = f"""
    WITH quality AS ({EVALUATE_SPLITS_SQL}),
    rules AS (
        SELECT split, 'half' AS threshold_rule, 5e-1 AS thr FROM quality
        UNION ALL SELECT split, 'star', threshold_star FROM quality WHERE threshold_star IS NOT NULL)
    SELECT split, threshold_rule, thr, {_CONFUSION_COUNTS} FROM {_SCORED} JOIN rules USING (split) GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""
    WITH matrices AS (SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM ({CONFUSION_MATRICES_SQL})),
    classes AS (
        SELECT split, threshold_rule, report_line, coalesce(hits / nullif(predicted, 0), 0) AS precision,
            coalesce(hits / nullif(support, 0), 0) AS recall,
            coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support, accuracy
        FROM (
            SELECT *, '0' AS report_line, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM matrices
            UNION ALL SELECT *, '1', tp, tp + fp, tp + fn FROM matrices))
    SELECT * FROM classes
    UNION ALL
    SELECT split, threshold_rule, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT split, threshold_rule, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
        weighted_avg(f1, support), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY split, threshold_rule, accuracy"""

COHORT_READOUT_SQL = f"""
    WITH star AS (SELECT coalesce(max(threshold_star), 5e-1) AS thr FROM ({EVALUATE_SPLITS_SQL}) WHERE split = 'valid'),
    matrix AS (SELECT {_CONFUSION_COUNTS} FROM {_SCORED}, star)
    SELECT coalesce(n, 0) AS n, pos_rate AS base_prevalence, auc, average_precision, brier, thr AS threshold_star,
        tn, fp, fn, tp, (tn + tp) / q.n AS accuracy
    FROM star, matrix LEFT JOIN {_quality_metrics(f"(SELECT *, 1 AS everyone FROM {_SCORED})", "everyone")} q ON true"""

CALIBRATION_TABLE_SQL = f"""
    WITH cuts AS (
        SELECT split, list({quantile("v", "tenth * 0.1")}) AS cuts
        FROM (SELECT split, {sorted_list("pd_month")} AS v FROM {_SCORED} GROUP BY ALL), range(1, 10) r(tenth)
        GROUP BY split)
    SELECT split, (1 + len([c FOR c IN cuts IF c < pd_month]))::INT AS decile, count(*) AS n, min(pd_month) AS min_pd,
        max(pd_month) AS max_pd, avg(pd_month) AS mean_pd, avg(target) AS bad_rate
    FROM {_SCORED} JOIN cuts USING (split) GROUP BY ALL"""

_SCORED_BY_GROUP = f"""(
    SELECT * FROM (
        SELECT *, 'sex' AS dimension, {SEX_LABEL} AS group_value FROM {_SCORED}
        UNION ALL SELECT *, 'age_band', {COHORT_AGE_BAND} FROM {_SCORED})
    WHERE group_value IS NOT NULL)"""

MODEL_QUALITY_BY_GROUP_SQL = f"""
    SELECT dimension, group_value, n, pos_rate AS bad_rate, mean_pd, auc, brier
    FROM {_quality_metrics(_SCORED_BY_GROUP, "dimension, group_value")}"""
