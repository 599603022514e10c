"""Writers for output tables and reports.

Each output is a directory of part files that is overwritten on every write. If the path is a regular
file or a directory with unrelated content, the write fails and leaves it untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from loanloom.functions.sql import ColumnOrName, create_literal_df, quoted
from loanloom.sources.files import require_replaceable
from loanloom.sources.readers import table_format

# Write standard CSV and preserve field values. By default, Spark trims whitespace and escapes with backslashes.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    _overwrite_writer(rows, path, partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else written_df
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table of any size as CSV files with a header."""
    _overwrite_writer(rows, path, partition_by).options(**CSV_WRITE_OPTIONS).csv(path)


def write_table(rows: DataFrame, path: str) -> None:
    """Write CSV or Parquet, depending on the path's extension."""
    (write_csv if table_format(path) == "csv" else write_parquet)(rows, path)


def write_rollup(
    rollup: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write a report as a single sorted CSV file. Its size must not grow with the input data."""
    write_csv(rollup.repartition(1).sortWithinPartitions(*order_by), path)


def write_json_report(
    documents: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write JSON Lines with one document per row. Missing values are written as explicit nulls."""
    _overwrite_writer(documents, path, partition_by).json(path, ignoreNullFields=False)


def write_splits(accounts: DataFrame, path: str, manifest_path: str) -> DataFrame:
    """Write a dataset partitioned by split, and a manifest of its column names and types.

    Read ``path`` for the full table or ``path/split=train`` for a single split; no row is stored twice.
    """
    written_df = write_parquet(accounts, path, ["split"])
    columns = [
        {"position": i, "column": name, "type": dtype}
        for i, (name, dtype) in enumerate(accounts.dtypes, 1)
    ]
    write_rollup(
        create_literal_df(accounts.sparkSession, columns), manifest_path, ["position"]
    )
    return written_df


def overwrite_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the Parquet partitions present in ``rows``, using dynamic partition overwrite."""
    _overwrite_writer(rows, path, [partition_column]).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def _overwrite_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    require_replaceable(
        rows.sparkSession, path, own_entries=("part-*", "*=*", "_*", ".*")
    )
    return rows.write.mode("overwrite").partitionBy(*partition_by)
