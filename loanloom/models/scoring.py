"""The default risk model interface used by jobs, and helpers to save and load any model type."""

import json
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.boosted import BoostedModel
from loanloom.models.calibration import Calibration
from loanloom.models.stumps import StumpModel
from loanloom.sources.files import exists, holds, read_text, write_text
from loanloom.sources.readers import scan_table
from loanloom.sources.versions import in_force, publishing

CALIBRATION_FILE = "calibration.json"


class DefaultRiskModel(Protocol):
    """A fitted model of the probability of default next month."""

    @property
    def input_names(self) -> list[str]:
        """The name of each element of ``inputs``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for ``load_model``, replacing any existing copy."""

    def score(self, df: DataFrame, name: str = "pd_month") -> DataFrame:
        """Add a non-null probability column to a batch or streaming DataFrame containing the features."""

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``inputs``, an array of doubles. This is the first step of ``score``."""

    def score_inputs(self, df: DataFrame, name: str) -> DataFrame:
        """Add the probability computed from ``inputs``. This is the second step of ``score``."""

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        """Score each row with one element of its ``own`` input array at a time replaced by the ``donor`` value.

        The arrays are replaced by ``own_score``, the swapped ``slot`` and its ``new_score``. Each row is also emitted
        once with a null slot as the unswapped baseline. Swaps that cannot change the score are omitted.
        """


@dataclass(frozen=True)
class CalibratedModel:
    """A ``DefaultRiskModel`` that calibrates the probabilities of a base model."""

    base: BoostedModel | StumpModel
    calibration: Calibration

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedModel":
        """Load a model written by ``save``; raise ``FileNotFoundError`` if the calibration or base model is missing."""
        folder = in_force(spark, path)
        metadata_json = read_text(spark, f"{folder}/{CALIBRATION_FILE}")
        if metadata_json is None:
            raise FileNotFoundError(f"no saved calibration at {path}")
        metadata = json.loads(metadata_json)
        return cls(
            load_model(spark, f"{folder}/{metadata['model']}"),
            Calibration(metadata["intercept"], metadata["slope"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish a copy of the base model together with its calibration, so that the two stay in sync."""
        with publishing(spark, path) as version:
            metadata = {
                "model": save_model_to_folder(spark, self.base, version.folder),
                **asdict(self.calibration),
            }
            write_text(
                spark, f"{version.folder}/{CALIBRATION_FILE}", json.dumps(metadata)
            )

    @property
    def input_names(self) -> list[str]:
        return self.base.input_names

    def score(self, df: DataFrame, name: str = "pd_month") -> DataFrame:
        return self.base.score(df, name).withColumn(name, self.calibration.apply(name))

    def encode(self, df: DataFrame) -> DataFrame:
        return self.base.encode(df)

    def score_inputs(self, df: DataFrame, name: str) -> DataFrame:
        return self.base.score_inputs(df, name).withColumn(
            name, self.calibration.apply(name)
        )

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        calibrated_columns = {
            name: self.calibration.apply(name) for name in ("own_score", "new_score")
        }
        return self.base.score_swaps(pairs_df).withColumns(calibrated_columns)


def save_model_to_folder(
    spark: SparkSession, model: DefaultRiskModel, folder: str
) -> str:
    """Save a model inside ``folder`` under a name determined by its type, and return that name."""
    name = {
        StumpModel: "trees.parquet",
        BoostedModel: "pipeline",
        CalibratedModel: "calibrated",
    }[type(model)]
    model.save(spark, f"{folder}/{name}")
    return name


def load_model(spark: SparkSession, path: str) -> DefaultRiskModel:
    """Load a boosted or calibrated model folder, or a stump table; raise ``FileNotFoundError`` if there is none."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    folder = in_force(spark, path)
    if holds(spark, folder, CALIBRATION_FILE):
        return CalibratedModel.load(spark, folder)
    if holds(spark, folder, "metadata"):
        return BoostedModel.load(spark, folder)
    return StumpModel.from_table(scan_table(spark, folder))
