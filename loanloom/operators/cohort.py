"""Reporting for a scored cohort: annual PD, risk tiers, suggested limits and demographic slices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.demographics import age_band_cohort, label_codes
from loanloom.functions.limits import tier_limit
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.risk import annualize_pd, risk_tier
from loanloom.functions.sql import named

ALL = "all"
COHORT_COLUMNS = (
    "row_id",
    "sex",
    "sex_label",
    "education",
    "marriage",
    "age",
    "age_band",
    "limit_bal",
    "pd_month",
    "pd_year",
    "risk_tier",
    "limit_suggested",
    "target",
)


def grade_cohort(scored_df: DataFrame) -> DataFrame:
    """Add ``pd_year`` (from the unclipped score), ``risk_tier``, ``limit_suggested`` and group labels."""
    labelled_df = scored_df.withColumns(
        {
            "pd_month": finite_or_null("pd_month"),
            "limit_bal": finite_or_null("limit_bal"),
            "sex_label": label_codes("sex"),
            "age_band": age_band_cohort("age"),
        }
    )
    return (
        labelled_df.withColumn("pd_year", annualize_pd("pd_month"))
        .withColumn("risk_tier", risk_tier("pd_year"))
        .withColumn("limit_suggested", tier_limit("limit_bal", "risk_tier"))
    )


def slice_cohort(graded_df: DataFrame) -> DataFrame:
    """Aggregate risk, tier mix, limits and default rate by sex, by age band and by both, in one pass.

    A rolled-up grouping key is set to ``ALL``. Accounts with a null sex or age band are excluded
    only from the slices grouped by that column.
    """
    sex, age = F.col("sex_label"), F.col("age_band")
    aggregates = {
        "n": "count(1)",
        "mean_pd_month": "avg(pd_month)",
        "mean_pd_year": "avg(pd_year)",
        "share_high": "avg(int(risk_tier = 'High'))",
        "share_medium": "avg(int(risk_tier = 'Medium'))",
        "share_low": "avg(int(risk_tier = 'Low'))",
        "avg_limit_bal": "avg(limit_bal)",
        "actual_default_rate": "avg(target)",
    }
    slices_df = graded_df.groupingSets([[sex], [age], [sex, age]], sex, age).agg(
        *named(
            any_sex="grouping(sex_label) = 1",
            any_age="grouping(age_band) = 1",
            **aggregates,
        )
    )
    return slices_df.selectExpr(
        f"IF(any_sex, '{ALL}', sex_label) AS sex_label",
        f"IF(any_age, '{ALL}', age_band) AS age_band",
        *aggregates,
    ).dropna(subset=["sex_label", "age_band"])


def roll_up_tiers(graded_df: DataFrame) -> DataFrame:
    """Summarize each risk tier: account count and share, mean annual PD, and current versus suggested mean limit."""
    return graded_df.groupBy("risk_tier").agg(
        *named(
            n="count(1)",
            share="count(1) / sum(count(1)) OVER ()",
            avg_pd_year="avg(pd_year)",
            current_limit="avg(limit_bal)",
            suggested_limit="avg(limit_suggested)",
            avg_limit_delta="avg(limit_suggested - limit_bal)",
        )
    )
