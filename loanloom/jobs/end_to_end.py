"""Resumable end-to-end pipeline from the raw export to a policy pack."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import FINAL_EL_CAP_PCT, Boosting, LimitPolicy
from loanloom.jobs.policy import freeze_policy
from loanloom.jobs.preparation import DATASET_FILE, prepare_accounts
from loanloom.jobs.readout import read_out_cohort
from loanloom.jobs.training import METRICS_FILE, MODEL_FOLDER, train_model
from loanloom.session import owns_staging
from loanloom.sources.files import exists, read_text, write_text
from loanloom.sources.policy_pack import DECISIONS_FILE
from loanloom.sources.readers import fingerprint, scan_typed

PROGRESS_FILE = "progress.txt"

_COHORT_FILE = "scored_cohort.parquet"
_log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    folder: str
    depends_on: tuple
    run: Callable[[], DataFrame]


def raw_to_policy(
    spark: SparkSession,
    export: str,
    out_dir: str,
    el_cap_pct: int = FINAL_EL_CAP_PCT,
    settings: Boosting = Boosting(),
    policy: LimitPolicy = LimitPolicy(),
    diagnostics: bool = True,
) -> DataFrame:
    """Run the cleaning, training, scoring and policy stages, and return the policy pack's decisions.

    Each stage writes to its own directory (``clean``, ``training``, ``readout``, ``policy``) and reads
    the saved upstream output. ``progress.txt`` records completed stages with their input and settings.
    A restart skips up-to-date stages, then reruns the first stale stage and all later ones,
    overwriting their output. If ``diagnostics`` is false, training writes no curves or feature
    importances.
    """
    clean_dir, training_dir, readout_dir, policy_dir = (
        f"{out_dir}/{name}" for name in ("clean", "training", "readout", "policy")
    )
    dataset_path = f"{clean_dir}/{DATASET_FILE}"
    model_path = f"{training_dir}/{MODEL_FOLDER}"
    metrics_path = f"{training_dir}/{METRICS_FILE}"
    cohort_path = f"{readout_dir}/{_COHORT_FILE}"
    export_fingerprint = fingerprint(spark, export)
    stages = [
        _Stage(
            clean_dir,
            (export_fingerprint, settings.seed),
            lambda: prepare_accounts(spark, export, clean_dir, settings.seed),
        ),
        _Stage(
            training_dir,
            (settings, diagnostics),
            lambda: train_model(
                spark, dataset_path, training_dir, settings, diagnostics
            ),
        ),
        _Stage(
            readout_dir,
            (),
            lambda: read_out_cohort(
                spark, dataset_path, model_path, readout_dir, metrics_path, _COHORT_FILE
            ),
        ),
        _Stage(
            policy_dir,
            (el_cap_pct, policy),
            lambda: freeze_policy(spark, cohort_path, policy_dir, el_cap_pct, policy),
        ),
    ]
    _run_pending_stages(spark, stages, f"{out_dir}/{PROGRESS_FILE}")
    return scan_typed(spark, f"{policy_dir}/{DECISIONS_FILE}")


@owns_staging
def _run_pending_stages(
    spark: SparkSession, stages: Sequence[_Stage], progress_file: str
) -> None:
    """Run the first stale stage and all later stages.

    Before a stage runs, it and all later stages are removed from the progress file, so an
    interrupted run never leaves partial output marked as complete.
    """
    saved_progress = read_text(spark, progress_file) or ""
    current_progress = ""
    for stage in stages:
        entry = f"{stage.folder} {stage.depends_on}\n"
        if saved_progress.startswith(current_progress + entry) and exists(
            spark, stage.folder
        ):
            _log.info("%s is up to date", stage.folder)
        else:
            write_text(spark, progress_file, current_progress)
            stage.run()
            saved_progress = current_progress + entry
            write_text(spark, progress_file, saved_progress)
        current_progress += entry
