"""Behavioural ratios derived from an account's six months of bills and payments."""

from pyspark.sql import DataFrame

from loanloom.functions.sql import with_sql_columns
from loanloom.operators.cleaning import nullify_non_finite
from loanloom.schema import BILL_AMOUNTS, FEATURES, PAY_AMOUNTS, PAY_STATUS

RATIO_COLUMNS = (
    "utilization",
    "peak_utilization",
    "repayment_ratio",
    "balance_growth",
    "months_late",
)


def with_ratios(accounts_df: DataFrame) -> DataFrame:
    """Add ``RATIO_COLUMNS``. A ratio is null if its inputs are missing or its denominator is not positive.

    - ``utilization`` and ``peak_utilization``: the latest and the largest bill, divided by the limit.
    - ``repayment_ratio``: total payments divided by total bills, pairing each payment with the previous
      month's bill. Only months with a non-null payment and a positive bill are included.
    - ``balance_growth``: the latest bill minus the earliest, divided by the limit.
    - ``months_late``: how many of the six statements were overdue.
    """
    limit_sql = "IF(limit_bal > 0, limit_bal, NULL)"
    months = [
        (f"{payment} IS NOT NULL AND {bill} > 0", payment, bill)
        for payment, bill in zip(PAY_AMOUNTS, BILL_AMOUNTS[1:])
    ]
    payments_sql = " + ".join(
        f"IF({condition}, {payment}, 0)" for condition, payment, _ in months
    )
    bills_sql = " + ".join(
        f"IF({condition}, {bill}, 0)" for condition, _, bill in months
    )
    ratio_exprs = (
        f"{BILL_AMOUNTS[0]} / {limit_sql}",
        f"greatest({', '.join(BILL_AMOUNTS)}) / {limit_sql}",
        f"try_divide({payments_sql}, {bills_sql})",
        f"({BILL_AMOUNTS[0]} - {BILL_AMOUNTS[-1]}) / {limit_sql}",
        " + ".join(f"IF({status} > 0, 1, 0)" for status in PAY_STATUS),
    )
    return with_sql_columns(
        nullify_non_finite(accounts_df, FEATURES), dict(zip(RATIO_COLUMNS, ratio_exprs))
    )
