"""Jobs that calibrate a saved model on labelled data and make decisions with the calibrated model."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import FixedThresholds, LimitPolicy
from loanloom.functions.decisions import decide_fixed
from loanloom.functions.sql import literal
from loanloom.models.calibration import IDENTITY_CALIBRATION, fit_calibration
from loanloom.models.scoring import CalibratedModel, load_model
from loanloom.operators.limits import grant_limits, with_annual_pd
from loanloom.operators.splitting import VALID, filter_by_split
from loanloom.session import owns_staging
from loanloom.sources.readers import scan_applications, scan_typed
from loanloom.sources.writers import write_csv, write_parquet
from loanloom.staging import store

CALIBRATED_MODEL_FOLDER = "calibrated_model"


@owns_staging
def calibrate_model(
    spark: SparkSession, dataset: str, model: str, out_dir: str
) -> CalibratedModel:
    """Calibrate a model on the validation split and save it with its calibration as ``calibrated_model``.

    Every job that takes a model accepts that directory. If no calibration can be fitted, the probabilities
    are left unchanged. Any existing calibration of the model is replaced.
    """
    loaded_model = load_model(spark, model)
    base_model = (
        loaded_model.base if isinstance(loaded_model, CalibratedModel) else loaded_model
    )
    calibration = fit_calibration(
        base_model.score(filter_by_split(scan_typed(spark, dataset), VALID))
    )
    calibrated_model = CalibratedModel(
        base_model, IDENTITY_CALIBRATION if calibration.slope is None else calibration
    )
    calibrated_model.save(spark, f"{out_dir}/{CALIBRATED_MODEL_FOLDER}")
    return calibrated_model


@owns_staging
def decide_calibrated(
    spark: SparkSession,
    applications: str,
    model: str,
    out_dir: str,
    thresholds: FixedThresholds = FixedThresholds(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Compute scores, decisions and limits with a calibrated model, including uncalibrated decisions for comparison.

    Fails unless ``model`` contains both a model and its calibration.
    Writes ``calibrated_decisions`` as ``.csv`` and as ``.parquet``.
    """
    calibrated_model = CalibratedModel.load(spark, model)
    calibration = calibrated_model.calibration
    cutoffs = (thresholds.approve, thresholds.review_upper)
    raw_scores_df = store(
        calibrated_model.base.score(scan_applications(spark, applications), "pd_raw"),
        "scored",
    )
    scored_df = raw_scores_df.selectExpr(
        "*",
        f"{literal(calibration.intercept)} AS intercept",
        f"{literal(calibration.slope)} AS slope",
    )
    with_decisions_df = scored_df.withColumn(
        "pd_month", calibration.apply("pd_raw")
    ).withColumns(
        {
            "decision_raw": decide_fixed("pd_raw", *cutoffs),
            "decision": decide_fixed("pd_month", *cutoffs),
        }
    )
    with_limits_df = grant_limits(
        with_annual_pd(with_decisions_df), fund_reviews=False, policy=policy
    )
    decisions_df = write_parquet(
        with_limits_df, f"{out_dir}/calibrated_decisions.parquet"
    )
    write_csv(decisions_df, f"{out_dir}/calibrated_decisions.csv")
    return decisions_df
