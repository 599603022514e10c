"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.session import build_session
from tests.tables import write_edge_case_tables, write_empty_tables

# Planning and compilation dominate the runtime on small tables, so the JVM is tuned for fast startup and
# expressions are interpreted. The query and plan tests re-enable code generation.
TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.maxPlanStringLength": "0",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}
CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("loanloom tests", TEST_SETTINGS)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[Sequence[Sequence], str], DataFrame]:
    """Return a factory that creates a DataFrame from rows and a DDL schema."""

    def create_df(rows: Sequence[Sequence], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_folder("sf0.01")


@pytest.fixture
def tables(frame, small_tables, tmp_path) -> Callable[..., str]:
    """Return a factory that builds a directory of sample tables, with overrides given as (rows, DDL schema)."""

    def create_data_dir(**overrides: tuple[Sequence[Sequence], str]) -> str:
        for name, (rows, ddl) in overrides.items():
            frame(rows, ddl).write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        for sample_path in Path(small_tables).glob("*.parquet"):
            if sample_path.stem not in overrides:
                (tmp_path / "tables" / sample_path.name).symlink_to(
                    sample_path.resolve()
                )
        return str(tmp_path / "tables")

    return create_data_dir


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_tables, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(small_tables, data_dir)
    return str(data_dir)
