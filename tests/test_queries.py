"""Test that each named query with a reference SQL statement matches that statement's result in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from loanloom.plans import discover_queries
from tests.conftest import CODEGEN_SETTINGS
from tests.support import assert_same_rows, run_sql


def get_queries_with_sql() -> dict:
    return {
        name: (query, sql)
        for name, query in discover_queries().items()
        if (
            sql := getattr(
                importlib.import_module(f"{query.__module__}_sql"),
                f"{name.upper()}_SQL",
                None,
            )
        )
    }


QUERIES = get_queries_with_sql()


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run(session: SparkSession, name: str, folder: str) -> tuple[list[str], list]:
    result_df = QUERIES[name][0](session, folder)
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module")
def results(request, spark, medium_tables, awkward_tables, empty_tables):
    """Yield futures for the selected test cases, run concurrently because each uses only one core.

    The edge-case tables run with automatic broadcast joins and partition coalescing disabled to mimic large tables.
    """
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    setups = {
        "medium_tables": (create_session(spark, CODEGEN_SETTINGS), medium_tables),
        "awkward_tables": (
            create_session(spark, CODEGEN_SETTINGS | large_table_settings),
            awkward_tables,
        ),
        "empty_tables": (create_session(spark, {}), empty_tables),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run, session, case["name"], folder)
        for case in cases
        for session, folder in [setups[case["tables"]]]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "empty_tables"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected_columns, expected_rows = run_sql(
        QUERIES[name][1], request.getfixturevalue(tables)
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert rows or tables == "empty_tables"
    assert_same_rows(rows, expected_rows)
