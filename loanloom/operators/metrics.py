"""Exact binary classification metrics for a score and a 0/1 label, per group.

The metrics derive from one table of cumulative counts in descending score order, so scores are not binned
and groups of any size are distributed across the cluster. Rows without a finite score are excluded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite_or_null_sql
from loanloom.functions.risk import classify
from loanloom.functions.sql import literal, named, named_struct, quoted
from loanloom.operators.cumulative import cumulative_by_score
from loanloom.operators.lookup import attach_thresholds, lookup_join
from loanloom.operators.quantiles import quantile_table
from loanloom.operators.ranges import (
    RANGE_COLUMN,
    compute_range_boundaries,
    with_range_id,
)
from loanloom.operators.ranking import with_global_row_number
from loanloom.session import checkpoint

DEFAULT_THRESHOLD = 0.5
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

# For each negative, count the positives with a higher score plus half of those with the same score.
_AUC_SQL = (
    "try_divide(sum(good * (tp - bad / 2)), double(max(positives)) * max(negatives))"
)
_HAS_BOTH_CLASSES_SQL = "max(positives) > 0 AND max(negatives) > 0"


def threshold_counts(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``bad`` and ``good`` counts for each distinct score ``thr``, and the confusion matrix
    when scores at or above it are predicted positive."""
    cumulative_df = cumulative_by_score(
        _prepare_score_label(df, score_col, label_col, by),
        "score",
        ["bad"],
        by,
        descending=True,
    )
    return cumulative_df.selectExpr(
        "*",
        "value AS thr",
        "n - bad AS good",
        "total_bad AS positives",
        "total_n - total_bad AS negatives",
        "cum_bad AS tp",
        "cum_n - cum_bad AS fp",
        "total_bad - cum_bad AS fn",
        "total_n - total_bad - (cum_n - cum_bad) AS tn",
    )


def roc_auc(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``auc``, the probability that a positive scores above a negative, with ties counted as half."""
    return (
        threshold_counts(df, score_col, label_col, by)
        .groupBy(*by)
        .agg(*named(auc=_AUC_SQL))
    )


def evaluate_scores(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute one row of evaluation metrics per group in a single aggregation.

    Returns ``n``, ``pos_rate``, ``mean_score``, ``auc``, ``average_precision`` (a step sum, not interpolated)
    and ``brier``. ``threshold_star`` is the score that maximizes Youden's index (TPR minus FPR), with ties
    broken by the highest score. ``at_star`` and ``at_threshold`` are structs of ``thr`` and the confusion
    matrix at that threshold. Metrics that require both classes are null if either is absent.
    """
    at_threshold = {
        "thr": literal(float(threshold)),
        "tn": "nvl(sum((1 - flag) * good), 0)",
        "fp": "nvl(sum(flag * good), 0)",
        "fn": "nvl(sum((1 - flag) * bad), 0)",
        "tp": "nvl(sum(flag * bad), 0)",
    }
    # Cross-multiply as decimals so that ties are exact and large counts cannot overflow.
    youden_sql = (
        "cast(tp AS decimal(16)) * negatives - cast(fp AS decimal(16)) * positives"
    )
    agg_exprs = named(
        n="nvl(sum(n), 0)",
        pos_rate="sum(bad) / sum(n)",
        mean_score="sum(thr * n) / sum(n)",
        auc=_AUC_SQL,
        average_precision=f"IF({_HAS_BOTH_CLASSES_SQL}, sum(bad * (tp / cum_n)) / max(positives), NULL)",
        brier="sum(bad * (1 - thr) * (1 - thr) + good * thr * thr) / sum(n)",
        at_star=f"IF({_HAS_BOTH_CLASSES_SQL}, max_by(struct(thr, tn, fp, fn, tp), struct({youden_sql}, thr)), NULL)",
        at_threshold=named_struct(at_threshold),
    )
    flagged_df = threshold_counts(df, score_col, label_col, by).withColumn(
        "flag", classify("thr", threshold)
    )
    metrics_df = flagged_df.groupBy(*by).agg(*agg_exprs)
    return metrics_df.withColumn("threshold_star", F.col("at_star.thr"))


def youden_threshold(
    df: DataFrame, score_col: str = "pd_month", label_col: str = "target"
) -> float:
    """Return the threshold that maximizes Youden's index, or ``DEFAULT_THRESHOLD`` if a class is absent."""
    return youden_point(df, score_col, label_col)[0]


def youden_point(
    df: DataFrame, score_col: str = "pd_month", label_col: str = "target"
) -> tuple[float, float | None]:
    """Return ``youden_threshold`` and its Youden's index. The index is None if a class is absent."""
    (best,) = evaluate_scores(df, score_col, label_col).select("at_star").first()
    if best is None:
        return DEFAULT_THRESHOLD, None
    return best.thr, best.tp / (best.tp + best.fn) - best.fp / (best.fp + best.tn)


def confusion_matrix(
    df: DataFrame,
    threshold: float,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` at a given threshold in one pass, without sorting."""
    predictions_df = _prepare_score_label(df, score_col, label_col, by).withColumn(
        "flag", classify("score", threshold)
    )
    return predictions_df.groupBy(*by).agg(
        *named(
            tn="count_if(bad = 0 AND flag = 0)",
            fp="count_if(bad = 0 AND flag = 1)",
            fn="count_if(bad = 1 AND flag = 0)",
            tp="count_if(bad = 1 AND flag = 1)",
        )
    )


def confusion_by_rule(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the two confusion matrices from ``evaluate_scores`` into rows by ``threshold_rule`` (half, star)."""
    rules_sql = "explode(map('half', at_threshold, 'star', at_star)) AS (threshold_rule, matrix)"
    return (
        metrics_df.selectExpr(*by, rules_sql)
        .filter("matrix IS NOT NULL")
        .select(*by, "threshold_rule", "matrix.*")
    )


def accuracy_sql(prefix: str = "") -> str:
    """Build SQL for the accuracy of a confusion matrix whose cells are named ``prefix + cell``."""
    tn, fp, fn, tp = (prefix + cell for cell in CONFUSION_CELLS)
    return f"try_divide({tn} + {tp}, {tn} + {fp} + {fn} + {tp})"


def classification_report_sql(prefix: str = "") -> dict[str, dict[str, str]]:
    """Build SQL for per-class precision, recall, F1 and support, plus macro and weighted averages."""
    tn, fp, fn, tp = (prefix + cell for cell in CONFUSION_CELLS)

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"nvl(try_divide({numerator}, {denominator}), 0D)"

    def build_class_metrics(
        true_pos: str, false_pos: str, false_neg: str
    ) -> dict[str, str]:
        return {
            "precision": safe_divide(true_pos, f"{true_pos} + {false_pos}"),
            "recall": safe_divide(true_pos, f"{true_pos} + {false_neg}"),
            "f1": safe_divide(
                f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}"
            ),
        }

    neg_metrics = build_class_metrics(tn, fn, fp)
    pos_metrics = build_class_metrics(tp, fp, fn)
    n_neg, n_pos = f"({tn} + {fp})", f"({fn} + {tp})"
    n = f"{n_neg} + {n_pos}"
    return {
        "0": neg_metrics | {"support": n_neg},
        "1": pos_metrics | {"support": n_pos},
        "macro avg": {
            x: f"({neg_metrics[x]} + {pos_metrics[x]}) / 2" for x in neg_metrics
        }
        | {"support": n},
        "weighted avg": {
            x: safe_divide(
                f"{neg_metrics[x]} * {n_neg} + {pos_metrics[x]} * {n_pos}", n
            )
            for x in neg_metrics
        }
        | {"support": n},
    }


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each confusion matrix into four classification report rows. A zero denominator gives 0."""
    row_structs = [
        named_struct({"report_line": literal(line), **sql})
        for line, sql in classification_report_sql().items()
    ]
    return confusion_df.selectExpr(
        *by, f"inline(array({', '.join(row_structs)}))", f"{accuracy_sql()} AS accuracy"
    )


def roc_points(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ROC curve, numbered by descending threshold with the origin as point 0.

    An intermediate point is dropped if the next threshold adds the same positive and negative counts,
    since it is then collinear with its neighbours.
    """
    counts_df = threshold_counts(df, score_col, label_col, by)
    vertices_df = counts_df.filter(
        "cum_n = n OR NOT (n <=> next_n AND bad <=> next_bad)"
    )
    rates_df = vertices_df.selectExpr(
        *by,
        "thr",
        "try_divide(fp, negatives) AS fpr",
        "try_divide(tp, positives) AS tpr",
    )
    point = "struct(point_no, thr, fpr, tpr)"
    origin = "struct(0L AS point_no, double(NULL) AS thr, 0D AS fpr, 0D AS tpr)"
    numbered_df = with_global_row_number(rates_df, [F.desc("thr")], by, "point_no")
    return numbered_df.selectExpr(
        *by, f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))"
    )


def precision_recall_points(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the precision-recall curve, numbered by ascending threshold and ending at precision 1, recall 0."""
    points_df = threshold_counts(df, score_col, label_col, by).selectExpr(
        *by,
        "cum_steps = 1 AS highest",
        "total_steps - cum_steps + 1 AS point_no",
        "thr",
        "tp / cum_n AS precision",
        "nvl(try_divide(tp, positives), 1D) AS recall",
    )
    point = "struct(point_no, thr, precision, recall)"
    end_point = "struct(point_no + 1 AS point_no, double(NULL) AS thr, 1D AS precision, 0D AS recall)"
    return points_df.selectExpr(
        *by, f"inline(IF(highest, array({point}, {end_point}), array({point})))"
    )


def calibration_by_decile(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare predicted and observed default rates per score decile. Tied scores share a decile."""
    outcomes_df = _prepare_score_label(df, score_col, label_col, by)
    quantiles = {f"cut{i}": i / 10 for i in range(1, 10)}
    with_cutoffs_df = attach_thresholds(
        outcomes_df.filter("score IS NOT NULL"),
        quantile_table(outcomes_df, "score", quantiles, by),
        by,
    )
    decile = F.expr(
        "1 + " + " + ".join(f"int({cutoff_col} < score)" for cutoff_col in quantiles)
    ).alias("decile")
    return with_cutoffs_df.groupBy(*by, decile).agg(
        *named(
            n="count(1)",
            min_pd="min(score)",
            max_pd="max(score)",
            mean_pd="avg(score)",
            bad_rate="avg(bad)",
        )
    )


def approximate_auc(
    df: DataFrame,
    score_col: str = "pd_month",
    label_col: str = "target",
    by: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Compute ``n``, ``n_bad`` and ``auc`` to within ``tolerance``, using a histogram instead of a sort.

    The error is bounded by the pairs that share a bin with multiple distinct scores. A group falls back to
    exact AUC if its scores are concentrated in so few bins that the bound exceeds the tolerance.
    """
    outcomes_df = _prepare_score_label(df, score_col, label_col, by)
    # With this many bins, evenly distributed scores give an error bound of about a quarter of the tolerance.
    bin_edges = compute_range_boundaries(outcomes_df, "score", math.ceil(2 / tolerance))
    histogram_df = (
        with_range_id(outcomes_df, "score", bin_edges)
        .groupBy(*by, RANGE_COLUMN)
        .agg(
            *named(bad="sum(bad)", good="sum(1 - bad)", mixed="min(score) < max(score)")
        )
        .filter("mixed IS NOT NULL")
        .withColumn(
            "good_so_far",
            F.sum("good").over(Window.partitionBy(*by).orderBy(RANGE_COLUMN)),
        )
    )
    n_pairs = "double(sum(bad)) * sum(good)"
    agg_exprs = named(
        n="nvl(sum(bad + good), 0)",
        n_bad="nvl(sum(bad), 0)",
        auc=f"try_divide(sum(bad * (good_so_far - good / 2)), {n_pairs})",
        loose=f"nvl(try_divide(sum(IF(mixed, bad / 2 * good, 0)), {n_pairs}) > {literal(tolerance)}, false)",
    )
    estimates_df = checkpoint(histogram_df.groupBy(*by).agg(*agg_exprs))
    fallback_groups_df = estimates_df.filter("loose").select(*by)
    within_tolerance_df = estimates_df.filter("NOT loose").drop("loose")
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    fallback_df = (
        lookup_join(outcomes_df, fallback_groups_df, by, "left_semi", match_nulls=True)
        if by
        else outcomes_df
    )
    exact_counts = threshold_counts(fallback_df, "score", "bad", by).groupBy(*by)
    return within_tolerance_df.unionByName(
        exact_counts.agg(*named(n="sum(n)", n_bad="sum(bad)", auc=_AUC_SQL))
    )


def _prepare_score_label(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *by,
        f"double({finite_or_null_sql(quoted(score_col))}) AS score",
        f"int({quoted(label_col)} <=> 1) AS bad",
    )
