"""Spark session utilities and the shared staging directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, Concatenate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.sources.files import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen can exceed with two dozen
# features. With this limit Spark falls back to smaller methods, which run 3 to 10 times faster.
SMALL_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The queries share many generated classes, and recompiling one takes longer than running a small stage.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **SMALL_METHODS,
}

# Staging paths created by the current job, or None outside an ``owns_staging`` job.
_staged_paths: ContextVar[list[str] | None] = ContextVar("staged", default=None)

type Job[**P, R] = Callable[Concatenate[SparkSession, P], R]


def build_session(
    app_name: str = "loanloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also runs on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str | int],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the result of ``scan``, with ``settings`` controlling its file splits on every evaluation.

    The files are read through a cloned session, so other scans are unaffected. The result is bound to ``spark``.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    df = scan(cloned_session)
    empty_df = spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    )
    return empty_df.limit(0).union(df)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to every executor.

    Falls back to the SparkContext's checkpoint directory. Only local mode may leave both unset, in which case
    a temporary directory is created and removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="loanloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, name: str) -> str:
    """Return a unique staging path under the shared directory."""
    path = f"{shared_folder(spark)}/loanloom/{name}-{uuid.uuid4().hex}"
    if (staged_paths := _staged_paths.get()) is not None:
        staged_paths.append(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (staged_paths := _staged_paths.get()) is not None:
        staged_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def owns_staging[**P, R](job: Job[P, R]) -> Job[P, R]:
    """Decorate a job to clean up the checkpoints and staging tables it creates, including in nested calls.

    They are deleted when the job returns or fails, so its result must depend only on its inputs and outputs.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        staged_paths: list[str] = []
        token = _staged_paths.set(staged_paths)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _staged_paths.reset(token)
            for path in staged_paths:
                file_system, hadoop_path = resolve(spark, path)
                file_system.delete(hadoop_path, True)

    return wrapper


def with_small_methods[**P, R](job: Job[P, R]) -> Job[P, R]:
    """Apply ``SMALL_METHODS`` for the duration of a job, unless the session already sets its own limit."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        applied_keys = set_defaults(spark, SMALL_METHODS)
        try:
            return job(spark, *args, **kwargs)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    return wrapper


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model parameters. Raise ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return collected


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave executors idle.

    Waits for all steps, then returns their results or raises the error of the first failed step in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
