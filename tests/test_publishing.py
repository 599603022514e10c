"""Test atomic publishing of models, policy packs and releases, and cleanup of job staging files."""

from collections.abc import Callable
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.util import JavaMLWriter
from pyspark.sql import DataFrameWriter

from loanloom import session
from loanloom.config import Boosting, FixedThresholds
from loanloom.jobs.batches import apply_policy
from loanloom.jobs.preparation import prepare_accounts
from loanloom.jobs.releases import decide_by_release, publish_release, roll_back_release
from loanloom.models import releases, scoring
from loanloom.models.boosted import BoostedModel
from loanloom.models.calibration import Calibration
from loanloom.models.releases import Release
from loanloom.models.scoring import CalibratedModel, load_model
from loanloom.models.stumps import Stump, StumpModel
from loanloom.plans.common_sql import scored
from loanloom.session import checkpoint, owns_staging, run_concurrently
from loanloom.sources import versions
from loanloom.sources.policy_pack import (
    read_policy_pack,
    load_request_thresholds,
    write_policy_pack,
)
from loanloom.sources.readers import read_table, scan_table, table_path
from loanloom.staging import store
from tests.support import decide, quantile, read_csv, run_sql

WRITE_METHODS = [
    *[(module, "write_text") for module in (releases, scoring, versions)],
    *[(DataFrameWriter, name) for name in ("csv", "json", "parquet")],
    (JavaMLWriter, "save"),
]


@pytest.fixture
def stopped_at_every_write(monkeypatch) -> Callable[[Callable, Callable], list]:
    """Provide a runner that injects a failure before each write of ``publish`` in turn, until it succeeds.

    The runner returns the result of ``read`` after every attempt, including the successful one.
    """

    def inject_failure(
        write: Callable, write_counter: count, max_writes: int
    ) -> Callable:
        def write_or_fail(*args, **kwargs):
            if next(write_counter) >= max_writes:
                raise InterruptedError
            return write(*args, **kwargs)

        return write_or_fail

    def run(publish: Callable, read: Callable) -> list:
        snapshots = []
        for max_writes in count():
            with monkeypatch.context() as patch:
                write_counter = count()
                for target, name in WRITE_METHODS:
                    patch.setattr(
                        target,
                        name,
                        inject_failure(
                            getattr(target, name), write_counter, max_writes
                        ),
                    )
                try:
                    publish()
                except InterruptedError:
                    snapshots.append(read())
                else:
                    return [*snapshots, read()]

    return run


def make_stump_model(threshold: int) -> StumpModel:
    return StumpModel([Stump("age", float(threshold), -1.0, 1.0, 0.0)])


def test_model_and_calibration_are_saved_atomically(
    spark, stopped_at_every_write, tmp_path
):
    first, old, new = (
        CalibratedModel(make_stump_model(n), Calibration(float(n), 1.0))
        for n in range(3)
    )
    for model in (first, old):
        model.save(spark, str(tmp_path))
    snapshots = stopped_at_every_write(
        lambda: new.save(spark, str(tmp_path)), lambda: load_model(spark, str(tmp_path))
    )
    assert snapshots == [old, old, old, new]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_published",
        "copy-a",
        "copy-b",
    ]


def test_boosted_model_atomically_replaces_unversioned_pipeline(
    spark, small_tables, stopped_at_every_write, tmp_path
):
    accounts_df = read_table(spark, small_tables, "cardholders")
    path = str(tmp_path / "model")
    old, new = (
        BoostedModel.fit(accounts_df, Boosting(max_trees=n, max_depth=1))
        for n in (1, 2)
    )
    old.pipeline.save(path)
    snapshots = stopped_at_every_write(
        lambda: new.save(spark, path), lambda: load_model(spark, path).trees.getNumTrees
    )
    assert snapshots == [1, 1, 2]


def test_policy_pack_is_published_atomically(
    spark, frame, stopped_at_every_write, tmp_path
):
    metric_columns = (
        "approval_rate",
        "pd_threshold_1y",
        "expected_loss_rate",
        "sum_limit",
        "avg_limit",
        "el_cap_pct",
    )

    def publish(value: float) -> None:
        portfolio_df = frame(
            [(*[value] * 6, True)],
            " double, ".join([*metric_columns, "cap_met boolean"]),
        )
        write_policy_pack(
            frame([(value,)], "pd_1y double"), portfolio_df, str(tmp_path)
        )

    def read() -> set[float]:
        thresholds = load_request_thresholds(
            spark, f"{tmp_path}/policy_threshold.json", use_frozen=True
        )
        (annual_pd,) = scan_table(spark, f"{tmp_path}/policy_decisions.csv").first()
        rate = read_policy_pack(spark, str(tmp_path)).first().approval_rate
        return {rate, round(1 - (1 - thresholds.approve) ** 12, 9), float(annual_pd)}

    publish(0.25)
    assert stopped_at_every_write(lambda: publish(0.5), read) == [{0.25}] * 4 + [{0.5}]


def test_release_is_published_atomically(spark, stopped_at_every_write, tmp_path):
    path = str(tmp_path)
    old = Release.publish(spark, path, make_stump_model(1), FixedThresholds(0.1, 0.2))
    new = Release(
        2,
        CalibratedModel(make_stump_model(2), Calibration(0.5, 1.0)),
        FixedThresholds(0.3, 0.4),
    )
    snapshots = stopped_at_every_write(
        lambda: Release.publish(spark, path, new.model, new.thresholds),
        lambda: Release.in_force(spark, path),
    )
    assert snapshots == [old] * 5 + [new]
    assert load_model(spark, f"{path}/version-1/trees.parquet") == old.model


def test_rollback_restores_only_fully_published_releases(spark, tmp_path):
    path = str(tmp_path)
    first, second = (
        Release.publish(
            spark, path, make_stump_model(n), FixedThresholds(n / 10, n / 5)
        )
        for n in (1, 2)
    )
    with pytest.raises(InterruptedError), versions.publishing(
        spark, path, keep_history=True
    ):
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="version 3"):
        roll_back_release(spark, path, 3)
    assert roll_back_release(spark, path, 1) == first
    assert (
        Release.publish(spark, path, make_stump_model(9), FixedThresholds()).version
        == 4
    )
    assert roll_back_release(spark, path, 2) == second


def test_interrupted_first_publish_leaves_no_active_version(spark, tmp_path):
    with pytest.raises(InterruptedError), versions.publishing(spark, str(tmp_path)):
        raise InterruptedError
    for read in (load_model, read_policy_pack, Release.in_force):
        with pytest.raises(FileNotFoundError):
            read(spark, str(tmp_path))


def test_application_decisions_use_active_release(spark, small_tables, tmp_path):
    accounts_path, model_path, applications_path = (
        table_path(small_tables, name)
        for name in ("cardholders", "saved_model", "applications")
    )
    with pytest.raises(FileNotFoundError, match="no release"):
        decide_by_release(
            spark, applications_path, f"{tmp_path}/releases", str(tmp_path)
        )
    for rate in (0.05, 0.3):
        publish_release(spark, accounts_path, model_path, f"{tmp_path}/releases", rate)
        decisions_df = decide_by_release(
            spark, applications_path, f"{tmp_path}/releases", str(tmp_path)
        )
    (scores,) = zip(
        *run_sql(
            f"SELECT pd_month FROM {scored('cardholders')} WHERE split = 'valid'",
            small_tables,
        )[1]
    )
    lines = read_csv(tmp_path / "release_decisions.csv")
    approve_threshold = quantile(scores, 0.3)
    assert len(lines) == decisions_df.count() > 0
    for line in lines:
        assert (line["version"], float(line["thr_approve"])) == (
            "2",
            pytest.approx(approve_threshold),
        )
        assert line["decision"] == decide(
            float(line["pd_month"]), approve_threshold, 1.45 * approve_threshold
        )


@pytest.fixture
def staged_files(spark, monkeypatch, tmp_path) -> Callable[[], set[Path]]:
    """Provide a function that lists this session's checkpoint and staged table files.

    Staged tables are redirected to a temporary directory to isolate them from other processes.
    """
    session.shared_folder(spark)
    staging_dirs = [
        tmp_path / "shared",
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path),
    ]
    monkeypatch.setattr(session, "shared_folder", lambda _: str(staging_dirs[0]))
    return lambda: {
        path
        for directory in staging_dirs
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_jobs_clean_up_staging_files(spark, small_tables, staged_files, tmp_path):
    export_path, model_path, applications_path = (
        table_path(small_tables, name)
        for name in ("raw_accounts", "saved_model", "applications")
    )
    files_before = staged_files()
    results = [
        prepare_accounts(spark, export_path, str(tmp_path)),
        apply_policy(spark, applications_path, model_path, str(tmp_path)),
    ]
    assert staged_files() <= files_before
    assert all(result.collect() for result in results)


def test_failed_job_removes_only_its_own_staging_files(spark, staged_files):
    existing_dfs = [store(spark.range(2), "test"), checkpoint(spark.range(2))]
    files_before = staged_files()

    @owns_staging
    def run_failing_job(spark) -> None:
        run_concurrently(
            spark,
            lambda: checkpoint(existing_dfs[1]),
            lambda: store(existing_dfs[0], "test"),
        )
        assert staged_files() - files_before
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_failing_job(spark)
    assert staged_files() <= files_before and [df.count() for df in existing_dfs] == [
        2,
        2,
    ]
