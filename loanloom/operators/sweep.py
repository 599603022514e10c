"""Portfolio parameter sweeps over candidate cutoffs and loss assumptions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.config import SHORTLIST_EL_CAP_PCT, LimitPolicy, SweepGrid
from loanloom.functions.limits import el_cap_multiplier, el_capped_limit
from loanloom.functions.sql import literal_array, literal_rows, create_literal_df, named
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.operators.cumulative import cumulative_by_score, totals_at_cutoffs
from loanloom.operators.limits import recommend_limits, with_annual_pd, with_exposure
from loanloom.operators.quantiles import exact_quantiles
from loanloom.schema import DEFAULT_LIMIT, require_columns

_MEASURES = ("target", "funded", "exposure", "loss")


def selection_metrics(n_accounts: int | str) -> list[Column]:
    """Build portfolio metric columns from a selection's ``upto_`` totals. All are 0 for an empty selection."""
    metrics = {
        "n_approved": "upto_n",
        "approval_rate": f"try_divide(upto_n, {n_accounts})",
        "approved_bad_rate": "try_divide(upto_target, upto_n)",
        "avg_limit": "try_divide(upto_exposure, upto_funded)",
        "sum_limit": "upto_exposure",
        "expected_loss_total": "upto_loss",
        "expected_loss_rate": "upto_loss / greatest(1, upto_exposure)",
    }
    return named(**{name: f"nvl({sql}, 0)" for name, sql in metrics.items()})


def cutoff_table(cohort: DataFrame, policy: LimitPolicy = LimitPolicy()) -> DataFrame:
    """Compute cumulative accounts, defaults, annual PD, exposure and expected loss at each distinct score."""
    cumulative_df = cumulative_by_score(
        _prepare_exposures(cohort, policy),
        "pd_month",
        ["target", "pd_1y", "exposure", "loss"],
    )
    return cumulative_df.selectExpr(
        "value AS pd_month",
        "n",
        "target AS n_bad",
        "cum_n",
        "cum_target AS cum_bad",
        "cum_pd_1y",
        "cum_exposure AS cum_limit",
        "cum_loss AS cum_expected_loss",
    )


def portfolio_at_cutoffs(
    cohort: DataFrame,
    cutoff_pcts: Sequence[int] = range(101),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute ``selection_metrics`` for the accounts scoring at or below each ``cutoff_pct``."""
    totals_df = totals_at_cutoffs(
        _prepare_exposures(cohort, policy),
        "pd_month",
        {pct: pct / 100 for pct in cutoff_pcts},
        _MEASURES,
    )
    return totals_df.select(
        F.col("point").alias("cutoff_pct"), *selection_metrics("total_n")
    )


def sweep_policies(
    cohort: DataFrame,
    grid: SweepGrid = SweepGrid(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Run a threshold search per ``bad_cap_pct`` and ``target_pct``, returning one row with its ``final_pct``,
    ``cap_met`` and ``selection_metrics``. An empty selection never meets a cap.

    All searches share one set of quantiles, so a larger grid needs no extra passes over the accounts.
    """
    targets = range(grid.lowest_pct, max(grid.target_pcts) + 1)
    points = {target: grid.share.selected_pct(target) / 100 for target in targets}
    quantiles_df = exact_quantiles(
        _prepare_exposures(cohort, policy), "pd_month", points, _MEASURES
    )
    grid_keys = ["bad_cap_pct", "target_pct"]
    grid_rows = [
        dict(zip(grid_keys, params))
        for params in product(grid.bad_cap_pcts, grid.target_pcts)
    ]
    totals_sql = ", ".join(f"upto_{x}" for x in ("n", *_MEASURES))
    search_results_df = (
        quantiles_df.selectExpr("*", f"inline({literal_rows(grid_rows)})")
        .withColumn("cap_met", F.expr("upto_target / upto_n <= bad_cap_pct / 100"))
        .filter(f"point <= target_pct AND (cap_met OR point = {grid.lowest_pct})")
        .groupBy(*grid_keys)
        .agg(*named(stop=f"max(struct(point, cap_met, {totals_sql}))"))
        .select(*grid_keys, "stop.*")
    )
    outcome_cols = named(
        final_pct=f"nvl(point, {grid.lowest_pct})", cap_met="nvl(cap_met, false)"
    )
    full_grid_df = create_literal_df(cohort.sparkSession, grid_rows).join(
        search_results_df, grid_keys, "left"
    )
    return full_grid_df.select(
        *grid_keys, *outcome_cols, *selection_metrics(cohort.count())
    )


def shortlist_policies(
    sweep_df: DataFrame,
    el_cap_pcts: Sequence[int] = (SHORTLIST_EL_CAP_PCT,),
    top_n: int = 10,
) -> DataFrame:
    """Return the highest-exposure policies within each expected-loss cap, or the lowest loss rates if none qualify."""
    cap_window = Window.partitionBy("el_cap_pct")
    sort_key = F.expr("IF(el_cap_met, -sum_limit, expected_loss_rate)")
    return (
        sweep_df.selectExpr("*", f"explode({literal_array(el_cap_pcts)}) AS el_cap_pct")
        .withColumn("el_cap_met", F.expr("expected_loss_rate <= el_cap_pct / 100"))
        .withColumn("any_met", F.max("el_cap_met").over(cap_window))
        .filter("el_cap_met = any_met")
        .withColumn(
            "pick_no",
            F.row_number().over(
                cap_window.orderBy(sort_key, "sum_limit", "bad_cap_pct", "target_pct")
            ),
        )
        .filter(F.col("pick_no") <= top_n)
        .select(
            "el_cap_pct",
            "pick_no",
            "el_cap_met",
            "bad_cap_pct",
            "target_pct",
            "expected_loss_rate",
            "sum_limit",
        )
    )


def compute_loss_sensitivity(
    funded_df: DataFrame,
    lgd_pcts: Sequence[int] = (70, 85, 100),
    util_pcts: Sequence[int] = (20, 40, 60),
    budget_pcts: Sequence[int] = (2, 3, 5),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute exposure and expected loss of the given accounts for every combination of loss given default,
    utilisation and loss budget. Runs in a single pass and shuffles only the totals."""
    grid_keys = ["lgd_pct", "util_pct", "budget_pct"]
    grid_rows = [
        dict(zip(grid_keys, params))
        for params in product(lgd_pcts, util_pcts, budget_pcts)
    ]
    multiplier = el_cap_multiplier("rate", F.expr("budget_pct / 100"))
    agg_exprs = named(
        n_funded="count(exposure)",
        sum_limit="sum(exposure)",
        expected_loss_total="sum(rate * exposure)",
    )
    totals_df = (
        recommend_limits(with_annual_pd(funded_df), policy)
        .selectExpr("pd_1y", "baseline_limit", f"inline({literal_rows(grid_rows)})")
        .withColumn("rate", F.expr("pd_1y * (lgd_pct * util_pct / 10000)"))
        .withColumn("exposure", el_capped_limit("baseline_limit", multiplier, policy))
        .groupBy(*grid_keys)
        .agg(*agg_exprs)
    )
    full_grid_df = (
        create_literal_df(funded_df.sparkSession, grid_rows)
        .join(totals_df, grid_keys, "left")
        .fillna(0)
    )
    return full_grid_df.selectExpr(
        "*", "expected_loss_total / greatest(1, sum_limit) AS expected_loss_rate"
    )


def _prepare_exposures(cohort: DataFrame, policy: LimitPolicy) -> DataFrame:
    return with_exposure(
        fill_missing_columns(
            require_columns(cohort, "pd_month", "target"), DEFAULT_LIMIT
        ),
        policy,
    )
