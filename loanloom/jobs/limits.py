"""Jobs that assign credit limits to recorded decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions.risk import sanitize_pd
from loanloom.jobs import documents
from loanloom.operators.batches import get_batch_keys
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.operators.history import filter_by_scenario
from loanloom.operators.joins import join_on_key, find_join_key
from loanloom.operators.limits import (
    grant_limits,
    recompute_scenario_limits,
    with_annual_pd,
)
from loanloom.operators.portfolio import (
    BASELINE,
    DELTA,
    TUNED,
    funded_share_by_group,
    scenario_summary,
    summarize_bands,
    summarize_portfolio,
    with_scenario_delta,
)
from loanloom.operators.ranking import with_global_row_number
from loanloom.operators.slices import get_available_dimensions
from loanloom.schema import (
    DEFAULT_LIMIT,
    MissingColumnError,
    find_first_column,
    require_columns,
)
from loanloom.session import checkpoint, run_concurrently
from loanloom.sources.readers import scan_typed
from loanloom.sources.writers import write_csv, write_json_report, write_rollup

_MONTHLY_SCORE_COLUMNS = ("pd_month", "score")
_APPLICATION_COLUMNS = ("limit_bal", "sex", "age", *_MONTHLY_SCORE_COLUMNS)


def set_limits(
    spark: SparkSession,
    decisions: str,
    applications: str,
    out_dir: str,
    scenario: str = BASELINE,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Assign a credit limit within the expected-loss budget to every application that was not declined.

    Writes ``decisions_with_limits.csv``, ``portfolio_by_risk_band.csv`` and ``portfolio_summary.json``.
    Inputs with no join key are joined by row position, which requires an application for every decision.
    """
    decisions_df = read_decisions(
        spark, decisions, applications, scenario, require_all=True
    )
    score_col = find_first_column(_MONTHLY_SCORE_COLUMNS, decisions_df.columns)
    if score_col is None:
        raise MissingColumnError(
            f"neither input has a score column; expected one of {_MONTHLY_SCORE_COLUMNS}"
        )
    decisions_df = checkpoint(decisions_df)
    if "pd_1y" in decisions_df.columns:
        annual_pd_df = decisions_df.withColumn(
            "pd_1y", sanitize_pd("pd_1y", missing=None)
        )
    else:
        annual_pd_df = with_annual_pd(decisions_df, score_col)
    limits_df = grant_limits(annual_pd_df, fund_reviews=True, policy=policy)
    run_concurrently(
        spark,
        lambda: write_csv(limits_df, f"{out_dir}/decisions_with_limits.csv"),
        lambda: write_rollup(
            summarize_bands(limits_df),
            f"{out_dir}/portfolio_by_risk_band.csv",
            ["risk_band"],
        ),
        lambda: write_json_report(
            summarize_portfolio(limits_df), f"{out_dir}/portfolio_summary.json"
        ),
    )
    return limits_df


def compare_portfolios(
    spark: SparkSession,
    decisions: str,
    applications: str,
    out_dir: str,
    tuned: str | None = None,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Recompute limits for baseline and tuned decisions and compare the portfolios per batch.

    ``decisions`` is a log with a ``scenario`` column, or the baseline if ``tuned`` is given. Writes
    ``scenario_limits.csv`` and ``scenario_summary.json``, both partitioned by scenario, and
    ``scenario_comparison.json``.
    """
    if tuned is None:
        decisions_df = read_decisions(spark, decisions, applications)
    else:
        baseline_df = read_decisions(
            spark, decisions, applications, BASELINE
        ).withColumn("scenario", F.lit(BASELINE))
        tuned_df = read_decisions(spark, tuned, applications).withColumn(
            "scenario", F.lit(TUNED)
        )
        decisions_df = require_columns(baseline_df, "pd_month").unionByName(
            require_columns(tuned_df, "pd_month"), True
        )
    limits_df = recompute_scenario_limits(
        checkpoint(require_columns(decisions_df, "scenario", "pd_month")), policy
    )
    comparison_df, _ = run_concurrently(
        spark,
        lambda: _write_comparison(limits_df, out_dir),
        lambda: write_csv(limits_df, f"{out_dir}/scenario_limits.csv", ["scenario"]),
    )
    return comparison_df


def read_decisions(
    spark: SparkSession,
    decisions: str,
    applications: str,
    scenario: str | None = None,
    require_all: bool = False,
) -> DataFrame:
    """Read decisions and add any missing limit, score and demographic columns from the applications.

    The inputs are joined on the best available join key, falling back to row position. In a positional join,
    decisions beyond the last application are dropped, or raise ``ValueError`` if ``require_all`` is set.
    ``limit_bal`` is set to its default only if neither input has the column.
    """
    decisions_df = filter_by_scenario(
        require_columns(scan_typed(spark, decisions), "decision"), scenario
    )
    applications_df = scan_typed(spark, applications)
    cols_to_add = [
        name
        for name in _APPLICATION_COLUMNS
        if name in applications_df.columns and name not in decisions_df.columns
    ]
    join_key = find_join_key(decisions_df, applications_df)
    if cols_to_add and join_key:
        decisions_df = join_on_key(
            decisions_df, applications_df.select(join_key, *cols_to_add)
        ).drop("matched")
    elif cols_to_add:
        lines_df = filter_by_scenario(
            scan_typed(spark, decisions, number_as="_line"), scenario
        )
        indexed_decisions_df = with_global_row_number(
            lines_df,
            ["_line"],
            ["scenario"] if "scenario" in lines_df.columns else [],
            "_place",
        )
        indexed_applications_df = scan_typed(
            spark, applications, number_as="_place"
        ).select("_place", *cols_to_add)
        if require_all and (
            n_unmatched := indexed_decisions_df.filter(
                F.col("_place") > indexed_applications_df.count()
            ).count()
        ):
            raise ValueError(
                f"{applications} has no shared key and is too short for {n_unmatched} decision(s)"
            )
        decisions_df = indexed_decisions_df.join(
            indexed_applications_df, "_place"
        ).drop("_line", "_place")
    return fill_missing_columns(decisions_df, DEFAULT_LIMIT)


def _write_comparison(limits_df: DataFrame, out_dir: str) -> DataFrame:
    batch_keys = get_batch_keys(limits_df)
    comparison_df = with_scenario_delta(
        scenario_summary(limits_df, batch_keys), batch_keys
    )
    slices_df = funded_share_by_group(limits_df, batch_keys)
    summaries_df = checkpoint(
        documents.build_scenario_summaries(
            comparison_df, slices_df, get_available_dimensions(limits_df), batch_keys
        )
    )
    write_json_report(
        summaries_df.filter(F.col("scenario") != DELTA),
        f"{out_dir}/scenario_summary.json",
        ["scenario"],
    )
    write_json_report(
        documents.scenario_comparison(summaries_df, batch_keys),
        f"{out_dir}/scenario_comparison.json",
    )
    return summaries_df.select(*comparison_df.columns)
