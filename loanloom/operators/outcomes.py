"""Compare realised and expected outcomes for approved applications."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.config import HORIZON_MONTHS, LimitPolicy
from loanloom.functions.decisions import APPROVE, decision_rates, is_decision
from loanloom.functions.demographics import BATCH_DIMENSIONS, OVERALL_DIMENSION
from loanloom.functions.limits import expected_loss, loss_rate
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.risk import annualize_pd, sanitize_pd
from loanloom.functions.sql import named
from loanloom.operators.cleaning import coerce_types
from loanloom.operators.history import get_latest_entries
from loanloom.operators.slices import aggregate_by_dimensions
from loanloom.schema import require_columns


def account_outcomes(reports_df: DataFrame) -> DataFrame:
    """Return one row per account with a valid monthly report in its first year.

    Reports are deduplicated to the latest per account and month, which is valid if ``defaulted`` is 0 or 1.
    In the output, ``defaulted`` is 1 even if the account later recovered. ``exit_month`` is the month of first
    default, or else the last reported month, and ``default_balance`` is the balance at first default.
    """
    numeric_cols = ["month", "defaulted", "balance"]
    string_cols = [
        name
        for name, dtype in reports_df.dtypes
        if name in numeric_cols and dtype == "string"
    ]
    typed_df = coerce_types(
        require_columns(reports_df, "report_id", "row_id", *numeric_cols), string_cols
    )
    first_year_df = typed_df.filter(F.col("month").between(1, HORIZON_MONTHS))
    latest_df = first_year_df.groupBy("row_id", "month").agg(
        *named(
            defaulted="max_by(defaulted, report_id)",
            balance="max_by(balance, report_id)",
        )
    )
    default_month = "IF(defaulted = 1, month, NULL)"
    agg_exprs = named(
        defaulted="max(defaulted)",
        exit_month=f"nvl(min({default_month}), max(month))",
        default_balance=f"min_by(balance, {default_month})",
    )
    return latest_df.filter("defaulted IN (0, 1)").groupBy("row_id").agg(*agg_exprs)


def join_decision_outcomes(
    log_df: DataFrame, reports_df: DataFrame, *fields: str
) -> DataFrame:
    """Return the latest decisions with ``fields``, ``approved`` and, for observed approvals, ``account_outcomes``.

    Both sides are reduced to about one row per application before the join, so the join key is not skewed.
    """
    latest_df = get_latest_entries(
        require_columns(log_df, "decision", "pd_month"), "decision", "pd_month", *fields
    )
    outcomes_df = account_outcomes(reports_df).withColumnRenamed("row_id", "account")
    decisions_df = latest_df.withColumn("approved", is_decision("decision", APPROVE))
    return decisions_df.join(
        outcomes_df, F.expr("row_id = account AND approved"), "left"
    ).drop("account")


def booked_performance(
    log_df: DataFrame,
    reports_df: DataFrame,
    by: Sequence[str],
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compare realised and expected defaults and loss per group, for approvals with an observed outcome."""
    is_observed = F.col("defaulted").isNotNull()
    pd_1y = F.when(is_observed, annualize_pd(sanitize_pd("pd_month")))
    limit = F.when(is_observed, _non_negative_amount("limit_granted"))
    totals_df = (
        join_decision_outcomes(log_df, reports_df, *by, "limit_granted")
        .groupBy(*by)
        .agg(
            *named(
                n_approved="count_if(approved)",
                n_observed="count(defaulted)",
                n_defaulted="count_if(defaulted = 1)",
            ),
            F.avg("defaulted").alias("default_rate"),
            F.avg(pd_1y).alias("expected_default_rate"),
            _sum_or_zero(limit).alias("sum_limit"),
            _sum_or_zero(expected_loss(pd_1y, limit, policy)).alias("expected_loss"),
            _sum_or_zero(
                policy.loss_given_default * _non_negative_amount("default_balance")
            ).alias("realised_loss"),
        )
    )
    return totals_df.withColumn(
        "loss_ratio", F.try_divide("realised_loss", "expected_loss")
    )


def booked_fairness(
    log_df: DataFrame,
    reports_df: DataFrame,
    by: Sequence[str] = (),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute decision rates, realised bad rate and expected loss rate overall, by sex and by age band."""
    source_cols = [
        dimension.source
        for dimension in BATCH_DIMENSIONS
        if dimension.source in log_df.columns
    ]
    pd_month = sanitize_pd("pd_month")
    agg_exprs = [
        *decision_rates(),
        *named(n_observed="count(defaulted)", approved_bad_rate="avg(defaulted)"),
        F.avg(
            F.when(F.col("approved"), loss_rate(annualize_pd(pd_month), policy))
        ).alias("expected_loss_rate"),
        F.avg(loss_rate(pd_month, policy)).alias("expected_loss_rate_proxy"),
    ]
    return aggregate_by_dimensions(
        join_decision_outcomes(log_df, reports_df, *by, *source_cols),
        (OVERALL_DIMENSION, *BATCH_DIMENSIONS),
        agg_exprs,
        by,
    )


def vintage_curves(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative default rate by approval month and months on book.

    Accounts whose reports end early are right-censored. ``expected_default_rate`` compounds the monthly
    scores over the same period, so the curve can be used to validate that assumption.
    """
    accounts_df = join_decision_outcomes(
        require_columns(log_df, "decided_at"), reports_df, "decided_at"
    ).filter("defaulted IS NOT NULL")
    months = range(1, HORIZON_MONTHS + 1)
    points = [
        F.struct(
            F.lit(month).alias("month"),
            *named(
                n_accounts="count(1)",
                n_at_risk=f"count_if(exit_month >= {month})",
                n_defaulted=f"count_if(exit_month = {month} AND defaulted = 1)",
            ),
            F.avg(annualize_pd("pd_month", month)).alias("expected_default_rate"),
        )
        for month in months
    ]
    vintages = accounts_df.withColumn("pd_month", sanitize_pd("pd_month")).groupBy(
        F.trunc("decided_at", "month").alias("vintage")
    )
    curves_df = vintages.agg(F.array(*points).alias("points")).select(
        "vintage", F.inline("points")
    )
    cumulative_window = Window.partitionBy("vintage").orderBy("month")
    survival_rate = F.product(1 - F.try_divide("n_defaulted", "n_at_risk")).over(
        cumulative_window
    )
    cum_default_rate = F.when(F.col("n_at_risk") > 0, 1 - survival_rate).alias(
        "cum_default_rate"
    )
    return curves_df.select(
        *curves_df.columns[:-1], cum_default_rate, "expected_default_rate"
    )


def _non_negative_amount(col_name: str) -> Column:
    return F.greatest(finite_or_null(col_name), F.lit(0.0))


def _sum_or_zero(amount: Column) -> Column:
    return F.nvl(F.sum(amount), F.lit(0.0))
