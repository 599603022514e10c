"""Versioned releases of a model and its decision thresholds, which must always be used together."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import REVIEW_UPPER_FACTOR, BatchRule, FixedThresholds
from loanloom.functions.decisions import decide_fixed
from loanloom.models.scoring import DefaultRiskModel, load_model, save_model_to_folder
from loanloom.operators.quantiles import quantile_table
from loanloom.session import checkpoint
from loanloom.sources.files import read_text, write_text
from loanloom.sources.versions import Version, current_version, publishing

RELEASE_FILE = "release.json"


@dataclass(frozen=True)
class Release:
    """A published ``version`` of a model with its thresholds."""

    version: int
    model: DefaultRiskModel
    thresholds: FixedThresholds

    @classmethod
    def in_force(cls, spark: SparkSession, path: str) -> "Release":
        """Load the latest fully published release at ``path``; raise ``FileNotFoundError`` if there is none."""
        version = current_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no release is in force at {path}")
        metadata = json.loads(read_text(spark, f"{version.folder}/{RELEASE_FILE}"))
        model = load_model(spark, f"{version.folder}/{metadata['model']}")
        return cls(
            metadata["version"],
            model,
            FixedThresholds(metadata["thr_approve"], metadata["review_upper"]),
        )

    @classmethod
    def publish(
        cls,
        spark: SparkSession,
        path: str,
        model: DefaultRiskModel,
        thresholds: FixedThresholds,
    ) -> "Release":
        """Publish and activate the next version. Earlier versions are retained so past decisions can be audited."""
        with publishing(spark, path, keep_history=True) as version:
            store_thresholds(
                spark,
                version,
                save_model_to_folder(spark, model, version.folder),
                thresholds,
            )
        return cls(version.number, model, thresholds)

    def decide(self, applications: DataFrame) -> DataFrame:
        """Add the ``pd_month``, ``version``, ``thr_approve``, ``review_upper`` and ``decision`` columns."""
        approve_threshold = self.thresholds.approve
        review_upper = self.thresholds.review_upper
        audit_columns = {
            "version": F.lit(self.version),
            "thr_approve": F.lit(approve_threshold),
            "review_upper": F.lit(review_upper),
        }
        decision = decide_fixed("pd_month", approve_threshold, review_upper)
        return self.model.score(applications).withColumns(
            audit_columns | {"decision": decision}
        )


def choose_thresholds(
    model: DefaultRiskModel,
    accounts_df: DataFrame,
    approval_rate: float = BatchRule.approval_rate,
) -> FixedThresholds:
    """Set the approval threshold to the exact ``approval_rate`` score quantile, or the default if the input is empty."""
    scores_df = checkpoint(model.score(accounts_df).select("pd_month"))
    (quantile,) = quantile_table(
        scores_df, "pd_month", {"approve": approval_rate}
    ).first()
    approve_threshold = FixedThresholds.approve if quantile is None else quantile
    return FixedThresholds(approve_threshold, REVIEW_UPPER_FACTOR * approve_threshold)


def store_thresholds(
    spark: SparkSession, version: Version, model_name: str, thresholds: FixedThresholds
) -> None:
    """Write the thresholds and release metadata for a version whose model is stored under ``model_name``."""
    metadata = {
        "model": model_name,
        "thr_approve": thresholds.approve,
        "review_upper": thresholds.review_upper,
    }
    write_text(
        spark,
        f"{version.folder}/{RELEASE_FILE}",
        json.dumps({"version": version.number, **metadata}),
    )
