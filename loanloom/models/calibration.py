"""Probability calibration by logistic regression on the predicted log-odds (Platt scaling)."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, named, to_column
from loanloom.session import checkpoint

MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Calibration:
    """A linear transform of the log-odds. Both parameters are None if there is no unique, finite fit."""

    intercept: float | None
    slope: float | None

    def apply(self, probability: ColumnOrName) -> Column:
        """Return the calibrated probability. Exactly 0 and 1 have no finite log-odds and pass through unchanged."""
        probability = to_column(probability)
        margin = _double_literal(self.intercept) + _double_literal(
            self.slope
        ) * _log_odds(probability)
        return F.when(probability.isin(0.0, 1.0), probability).otherwise(
            1 / (1 + F.exp(-margin))
        )


IDENTITY_CALIBRATION = Calibration(intercept=0.0, slope=1.0)


def fit_calibration(
    df: DataFrame, score_col: str = "pd_month", label_col: str = "target"
) -> Calibration:
    """Fit an unregularized maximum-likelihood calibration on the scores strictly between 0 and 1.

    A unique finite maximum exists only if the score ranges of the two classes overlap.
    """
    train_df = checkpoint(
        _with_log_odds(df, score_col).select(
            "log_odds", F.col(label_col).alias("label")
        )
    )
    bad_sql = "(log_odds) FILTER (WHERE label = 1)"
    good_sql = "(log_odds) FILTER (WHERE label = 0)"
    (has_overlap,) = train_df.selectExpr(
        f"min{bad_sql} < max{good_sql} AND min{good_sql} < max{bad_sql}"
    ).first()
    if not has_overlap:
        return Calibration(None, None)
    # Tied scores are not aggregated into weights: MLlib gives heavily weighted rows extreme initial values,
    # which makes the fit diverge.
    regression = GeneralizedLinearRegression(
        family="binomial", maxIter=MAX_ITERATIONS, tol=1e-8
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(F.array("log_odds")))
    )
    if model.summary.numIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the calibration did not converge in {MAX_ITERATIONS} iterations"
        )
    return Calibration(float(model.intercept), float(model.coefficients[0]))


def evaluate_calibration(
    df: DataFrame,
    calibration: Calibration,
    by: str = "split",
    score_col: str = "pd_month",
    label_col: str = "target",
) -> DataFrame:
    """Return each group's observed bad rate, and its mean probability and Brier score before and after calibration."""
    comparison_df = _with_log_odds(df, score_col).select(
        by,
        F.col(score_col).alias("before"),
        calibration.apply(score_col).alias("after"),
        F.col(label_col).alias("bad"),
    )
    return comparison_df.groupBy(by).agg(
        F.count("*").alias("n"),
        _double_literal(calibration.intercept).alias("intercept"),
        _double_literal(calibration.slope).alias("slope"),
        *named(
            bad_rate="avg(bad)",
            mean_pd_before="avg(before)",
            mean_pd_after="avg(after)",
            brier_before="avg((before - bad) * (before - bad))",
            brier_after="avg((after - bad) * (after - bad))",
        ),
    )


def _with_log_odds(df: DataFrame, score_col: str) -> DataFrame:
    return df.filter((F.col(score_col) > 0) & (F.col(score_col) < 1)).withColumn(
        "log_odds", _log_odds(score_col)
    )


def _log_odds(probability: ColumnOrName) -> Column:
    probability = to_column(probability)
    return F.log(F.try_divide(probability, 1 - probability))


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
