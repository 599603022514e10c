"""Jobs that release a model and its thresholds to production and apply the active release."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import BatchRule
from loanloom.models.releases import Release, choose_thresholds
from loanloom.models.scoring import load_model
from loanloom.operators.splitting import VALID, filter_by_split
from loanloom.session import owns_staging
from loanloom.sources.readers import scan_applications, scan_typed
from loanloom.sources.versions import restore_version
from loanloom.sources.writers import write_csv


@owns_staging
def publish_release(
    spark: SparkSession,
    dataset: str,
    model: str,
    out_dir: str,
    approval_rate: float = BatchRule.approval_rate,
) -> Release:
    """Publish a saved model as the next release, with a threshold targeting ``approval_rate`` on the validation split.

    All versions are stored in ``out_dir``. If the job is interrupted, the previous release stays active and the
    job can be rerun without cleanup.
    """
    scorer = load_model(spark, model)
    thresholds = choose_thresholds(
        scorer, filter_by_split(scan_typed(spark, dataset), VALID), approval_rate
    )
    return Release.publish(spark, out_dir, scorer, thresholds)


def roll_back_release(spark: SparkSession, out_dir: str, version: int) -> Release:
    """Reactivate an earlier release version in ``out_dir``. No files are copied or deleted."""
    restore_version(spark, out_dir, version)
    return Release.in_force(spark, out_dir)


def decide_by_release(
    spark: SparkSession, applications: str, releases: str, out_dir: str
) -> DataFrame:
    """Score applications and assign decisions using the active release; fail if there is none.

    Writes ``release_decisions.csv``, which records the release version and thresholds for every decision.
    """
    decisions_df = Release.in_force(spark, releases).decide(
        scan_applications(spark, applications)
    )
    write_csv(decisions_df, f"{out_dir}/release_decisions.csv")
    return decisions_df
