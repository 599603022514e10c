"""Build the nested structures for JSON reports. Operators return flat schemas; all nesting is done here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.demographics import Dimension
from loanloom.functions.sql import literal, named, named_struct
from loanloom.operators.metrics import accuracy_sql, classification_report_sql
from loanloom.operators.portfolio import BASELINE, COMPARISON_METRICS, DELTA, TUNED


def build_model_metrics(evaluation_df: DataFrame) -> DataFrame:
    """Build one document with ``valid`` and ``test`` entries from per-split ``evaluate_scores`` output."""
    entry_fields = {
        "split": "split",
        "n": "n",
        "pos_rate": "pos_rate",
        "AUC": "auc",
        "AP": "average_precision",
        "Brier": "brier",
        "threshold_star": "threshold_star",
        "report_at_0.50": _classification_report_sql("at_threshold"),
        "report_at_star": _classification_report_sql("at_star"),
        "confusion_at_0.50": _confusion_matrix_sql("at_threshold"),
        "confusion_at_star": _confusion_matrix_sql("at_star"),
    }
    entries_df = evaluation_df.selectExpr(
        "split", f"{named_struct(entry_fields)} AS entry"
    )
    return entries_df.agg(
        *named(
            **{
                split: _value_where_sql("entry", "split", split)
                for split in ("valid", "test")
            }
        )
    )


def build_cohort_summary(evaluation_df: DataFrame) -> DataFrame:
    """Build one document from cohort-level ``evaluate_scores`` output, at the threshold passed to that call."""
    return evaluation_df.select(
        *named(
            AUC_month="auc",
            AP_month="average_precision",
            Brier_month="brier",
            threshold_star_month="at_threshold.thr",
            confusion_at_star=_confusion_matrix_sql("at_threshold"),
            report_at_star=_classification_report_sql("at_threshold"),
            base_prevalence="pos_rate",
        )
    )


def fairness_summary(
    overall_df: DataFrame,
    groups_df: DataFrame,
    dimensions: Sequence[Dimension],
    group_cols: Sequence[str],
) -> DataFrame:
    """Build one document per batch with overall metrics and each dimension's table and reference (largest) group."""
    overall_cols_sql = ", ".join(
        name
        for name in overall_df.columns
        if name not in (*group_cols, "n_applications")
    )
    table_cols_sql = ", ".join(
        name
        for name in groups_df.columns
        if name not in (*group_cols, "dimension", "group_no", "reference_group")
    )
    report_exprs = {
        dimension.name: named_struct(
            {
                "reference_group": _value_where_sql(
                    "reference_group", "dimension", dimension.name
                ),
                "table": f"{_collect_groups_sql('line', dimension)}.line",
            }
        )
        for dimension in dimensions
    }
    combined_df = overall_df.selectExpr(
        *group_cols, "n_applications", f"struct({overall_cols_sql}) AS overall"
    ).unionByName(
        groups_df.selectExpr(
            *group_cols,
            "dimension",
            "group_no",
            "reference_group",
            f"struct({table_cols_sql}) AS line",
        ),
        allowMissingColumns=True,
    )
    section_exprs = {
        "n_applications": "max(n_applications)",
        "overall": "first(overall, true)",
    }
    if report_exprs:
        section_exprs["group_reports"] = named_struct(report_exprs)
    return combined_df.groupBy(*group_cols).agg(*named(**section_exprs))


def build_scenario_summaries(
    comparison_df: DataFrame,
    slices_df: DataFrame,
    dimensions: Sequence[Dimension],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add a map of approval rates for each dimension to the output of ``with_scenario_delta``."""
    keys = [*group_cols, "scenario"]
    metric_exprs = {
        name: f"max({name})" for name in comparison_df.columns if name not in keys
    }
    rate_map_exprs = {
        f"approval_rate_by_{dimension.name}": f"map_from_entries({_collect_groups_sql('rate', dimension)}.rate)"
        for dimension in dimensions
    }
    rates_df = slices_df.selectExpr(
        *keys, "dimension", "group_no", "struct(group_value, approval_rate) AS rate"
    )
    return (
        comparison_df.unionByName(rates_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*named(**metric_exprs, **rate_map_exprs))
    )


def scenario_comparison(
    summaries_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build one document per batch with baseline, tuned and delta sections from ``build_scenario_summaries`` output."""
    summary_sql = f"struct({', '.join(name for name in summaries_df.columns if name not in (*group_cols, 'scenario'))})"
    section_exprs = {
        BASELINE: summary_sql,
        TUNED: summary_sql,
        DELTA: f"struct({', '.join(COMPARISON_METRICS)})",
    }
    return summaries_df.groupBy(*group_cols).agg(
        *named(
            **{
                name: _value_where_sql(sql, "scenario", name)
                for name, sql in section_exprs.items()
            }
        )
    )


def _value_where_sql(value_sql: str, column: str, match_value: str) -> str:
    """Return a SQL aggregate for the first non-null ``value_sql`` where ``column`` equals ``match_value``."""
    return f"first(IF({column} = {literal(match_value)}, {value_sql}, NULL), true)"


def _collect_groups_sql(column: str, dimension: Dimension) -> str:
    """Return a SQL aggregate that collects ``column`` for one low-cardinality dimension, sorted by ``group_no``."""
    return f"sort_array(collect_list(IF(dimension = {literal(dimension.name)}, struct(group_no, {column}), NULL)))"


def _confusion_matrix_sql(struct_col: str) -> str:
    return f"IF({struct_col} IS NULL, NULL, array(array({struct_col}.tn, {struct_col}.fp), array({struct_col}.fn, {struct_col}.tp)))"


def _classification_report_sql(struct_col: str) -> str:
    report_fields = {
        label: named_struct(
            {
                "f1-score" if name == "f1" else name: sql
                for name, sql in metric_exprs.items()
            }
        )
        for label, metric_exprs in classification_report_sql(f"{struct_col}.").items()
    }
    return f"IF({struct_col} IS NULL, NULL, {named_struct(report_fields | {'accuracy': accuracy_sql(f'{struct_col}.')})})"
