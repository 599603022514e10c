"""Materialize intermediate results as Parquet in the shared staging directory.

Like a checkpoint, a staged table survives executor loss and truncates the lineage. Unlike a checkpoint,
it is compressed, has size statistics, and supports column pruning in downstream steps.
"""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import new_staging_path
from loanloom.sources.files import resolve


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in a new directory, which is cleaned up only if a job ``owns_staging``, when that job ends."""
    return _materialize(df, new_staging_path(df.sparkSession, name))


class ScratchDir:
    """A temporary directory for the intermediate tables of a ``with`` block, deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_staging_path(spark, name)
        self._serials = count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result must not be read after the block exits."""
        path = f"{self._folder}/{next(self._serials)}"
        staged_df = _materialize(df, path)
        self._paths[staged_df] = path
        return staged_df

    def release(self, staged_df: DataFrame) -> None:
        """Delete a staged table that is no longer needed, so that loops do not accumulate old results."""
        file_system, hadoop_path = resolve(self._spark, self._paths.pop(staged_df))
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = resolve(self._spark, self._folder)
        file_system.delete(hadoop_path, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
