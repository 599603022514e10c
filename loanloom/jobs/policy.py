"""Jobs that search for a lending policy on a scored cohort and freeze the selected policy."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import (
    FINAL_EL_CAP_PCT,
    REVIEW_UPPER_FACTOR,
    SHORTLIST_EL_CAP_PCT,
    LimitPolicy,
    SweepGrid,
    ThresholdSearch,
)
from loanloom.functions.decisions import (
    APPROVE,
    decide_fixed,
    decision_counts,
    decision_rates,
)
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.sql import create_literal_df
from loanloom.operators.cleaning import (
    find_score_label,
    select_columns,
    select_score_label,
)
from loanloom.operators.frontier import (
    apply_policies,
    choose_policies,
    summarize_final_portfolio,
    pick_frontier_points,
    trace_frontier,
)
from loanloom.operators.metrics import youden_point
from loanloom.operators.splitting import VALID, filter_by_split
from loanloom.operators.sweep import shortlist_policies, sweep_policies
from loanloom.operators.thresholds import decide_by_search, summarize_search
from loanloom.schema import require_columns
from loanloom.session import checkpoint, run_concurrently
from loanloom.sources.policy_pack import write_policy_pack
from loanloom.sources.readers import scan_table, scan_typed
from loanloom.sources.writers import write_csv, write_json_report, write_rollup

SEARCH_DECISIONS_FILE = "threshold_decisions.csv"


def search_threshold(
    spark: SparkSession,
    cohort: str,
    out_dir: str,
    search: ThresholdSearch = ThresholdSearch(),
) -> DataFrame:
    """Select an approval threshold subject to a bad-rate cap and apply it to every account.

    The score and label columns are detected by name; the search is skipped if there is no label. Writes
    ``threshold_decisions.csv`` and ``threshold_summary.json``.
    """
    accounts_df = scan_table(spark, cohort)
    score_col, label_col = find_score_label(accounts_df.columns)
    search_df = decide_by_search(
        select_score_label(accounts_df), "_score", "_label", search
    )
    decision_cols = ["decision", "thr_approve", "score_direction", "cap_met"]
    decisions_df = select_columns(
        search_df,
        [name for name in accounts_df.columns if name not in decision_cols]
        + decision_cols,
    )
    metadata_cols = [
        F.lit(score_col).alias("score_col"),
        F.lit(label_col).cast("string").alias("label_col"),
    ]
    run_concurrently(
        spark,
        lambda: write_csv(decisions_df, f"{out_dir}/{SEARCH_DECISIONS_FILE}"),
        lambda: write_json_report(
            summarize_search(search_df).select(*metadata_cols, "*"),
            f"{out_dir}/threshold_summary.json",
        ),
    )
    return decisions_df


def run_sweep(
    spark: SparkSession,
    cohort: str,
    out_dir: str,
    el_cap_pct: int = SHORTLIST_EL_CAP_PCT,
    grid: SweepGrid = SweepGrid(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Run a grid search over approval targets and bad-rate caps.

    Writes ``policy_sweep.csv``, and ``best_policies.csv`` with the top ten policies under the expected-loss cap.
    """
    sweep_df = checkpoint(sweep_policies(scan_typed(spark, cohort), grid, policy))
    write_rollup(sweep_df, f"{out_dir}/policy_sweep.csv", ["bad_cap_pct", "target_pct"])
    write_rollup(
        shortlist_policies(sweep_df, [el_cap_pct]),
        f"{out_dir}/best_policies.csv",
        ["pick_no"],
    )
    return sweep_df


def run_frontier(
    spark: SparkSession,
    cohort: str,
    out_dir: str,
    el_cap_pct: int = SHORTLIST_EL_CAP_PCT,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute expected loss and bad rate at each approval rate.

    Writes ``policy_frontier.csv`` and ``best_points.csv``. The latter contains the highest approval rate
    under the expected-loss cap, or the five lowest-loss points if none meets the cap.
    """
    frontier_df = checkpoint(
        trace_frontier(scan_typed(spark, cohort, number_as="row_id"), policy=policy)
    )
    write_rollup(frontier_df, f"{out_dir}/policy_frontier.csv", ["approval_pct"])
    write_rollup(
        pick_frontier_points(frontier_df, [el_cap_pct]),
        f"{out_dir}/best_points.csv",
        ["pick_no"],
    )
    return frontier_df


def freeze_policy(
    spark: SparkSession,
    cohort: str,
    out_dir: str,
    el_cap_pct: int = FINAL_EL_CAP_PCT,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Select the policy with the highest approval rate within the expected-loss cap and write its policy pack.

    If no approval rate meets the cap, the pack is still written, with ``cap_met`` set to false.
    """
    accounts_df = scan_typed(spark, cohort)
    decisions_df = apply_policies(
        accounts_df, choose_policies(accounts_df, [el_cap_pct], policy=policy)
    )
    write_policy_pack(
        decisions_df, summarize_final_portfolio(decisions_df, policy), out_dir
    )
    return decisions_df


def decide_at_youden(spark: SparkSession, cohort: str, out_dir: str) -> DataFrame:
    """Assign decisions to all accounts using the threshold that maximizes Youden's J on the validation split.

    Writes ``youden_decisions.csv``, per-split rates to ``youden_splits.csv``, and
    ``youden_thresholds.json``, which the request and streaming jobs accept as their policy file.
    """
    accounts_df = require_columns(
        scan_typed(spark, cohort), "pd_month", "target", "split"
    )
    best_threshold, youden_j = youden_point(filter_by_split(accounts_df, VALID))
    review_upper = REVIEW_UPPER_FACTOR * best_threshold
    # A score equal to the threshold is classified as bad, so the approval cutoff is the next float below it.
    approval_threshold = math.nextafter(best_threshold, -math.inf)
    threshold_fields = {
        "threshold_star": best_threshold,
        "review_upper": review_upper,
        "youden_j": youden_j,
    }

    score = finite_or_null("pd_month")
    decisions_df = accounts_df.withColumn(
        "decision",
        F.when(
            score.isNotNull(), decide_fixed(score, approval_threshold, review_upper)
        ),
    )
    decisions_df = decisions_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in threshold_fields.items()}
    )
    bad_rate = F.avg(F.when(F.col("decision") == APPROVE, F.col("target"))).alias(
        "approved_bad_rate"
    )
    split_metrics_df = decisions_df.groupBy("split").agg(
        F.count("*").alias("n"), *decision_counts(), *decision_rates(), bad_rate
    )
    policy_df = create_literal_df(
        spark, [threshold_fields | {"thr_pd_month": approval_threshold}]
    )
    run_concurrently(
        spark,
        lambda: write_csv(decisions_df, f"{out_dir}/youden_decisions.csv"),
        lambda: write_rollup(
            split_metrics_df, f"{out_dir}/youden_splits.csv", ["split"]
        ),
        lambda: write_json_report(policy_df, f"{out_dir}/youden_thresholds.json"),
    )
    return decisions_df
