"""Type inference for string columns, based on all their values.

Spark's built-in inference falls back to string if a single value is ``NA``. Here a column is numeric if it contains
numbers, with at least nine for every non-blank, non-numeric value. It is ``bigint`` if all its numbers are integers
small enough for a double to represent exactly, and ``double`` otherwise. Column names and row order have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.numbers import finite_or_null_sql, parse_double_sql
from loanloom.functions.sql import named, quoted, with_sql_columns
from loanloom.functions.text import unquote_sql
from loanloom.operators.line_files import cell_sql, split_data_lines, parse_file_headers
from loanloom.session import checkpoint, collect_bounded

MIN_NUMERIC_TO_INVALID_RATIO = 9
MAX_STORED_COLUMNS = 6_000

_MAX_EXACT_INTEGER = 2**53


def infer_column_types(cells_df: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Compute ``inferred_type``, ``n_number`` and ``n_other`` from the ``cell`` strings, grouped by ``column_keys``.

    ``min_value`` and ``max_value`` are set for numeric columns only. Counts are pre-aggregated before the shuffle.
    """
    parsed_df = cells_df.selectExpr(
        *column_keys,
        "trim(cell) <> '' AS is_filled",
        f"{parse_double_sql('cell')} AS number",
    )
    aggregates = named(
        n_number="count(number)",
        n_other="count_if(is_filled) - count(number)",
        is_whole=f"bool_and(number = rint(number) AND abs(number) < {_MAX_EXACT_INTEGER})",
        low="min(number)",
        high="max(number)",
    )
    stats_df = (
        with_sql_columns(parsed_df, {"number": finite_or_null_sql("number")})
        .groupBy(*column_keys)
        .agg(*aggregates)
    )
    is_numeric = (
        f"n_number > 0 AND n_number >= {MIN_NUMERIC_TO_INVALID_RATIO} * n_other"
    )
    return stats_df.selectExpr(
        *column_keys,
        f"IF({is_numeric}, IF(is_whole, 'bigint', 'double'), 'string') AS inferred_type",
        "n_number",
        "n_other",
        f"IF({is_numeric}, low, NULL) AS min_value",
        f"IF({is_numeric}, high, NULL) AS max_value",
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Infer the types of all string columns in one pass and cast them accordingly.

    In a numeric column, blank and invalid values become null. A code such as ``007`` becomes the number 7.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        return df
    cells_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, string_cols))})) AS (place, cell)"
    )
    inferred_types = collect_bounded(
        infer_column_types(cells_df, ["place"]).select("place", "inferred_type"),
        len(string_cols),
        "columns",
    )
    return with_sql_columns(
        df,
        {
            string_cols[index]: _cast_sql(quoted(string_cols[index]), dtype)
            for index, dtype in inferred_types
        },
    )


def infer_file_types(lines_df: DataFrame) -> DataFrame:
    """Run ``infer_column_types`` on every column of every file in ``lines_df``, using each file's own header.

    Each row has ``file_name``, the file's ``header_line``, a 1-based ``column_no`` and ``header``. ``n_blank`` counts
    missing, empty or space-only cells. Duplicate headers remain separate, and files without a header produce no rows.
    """
    headers_df = checkpoint(parse_file_headers(lines_df).filter("headers IS NOT NULL"))
    data_df = split_data_lines(
        lines_df,
        headers_df.selectExpr("file_name", "header_line", "size(headers) AS width"),
    )
    cells_df = data_df.selectExpr(
        "file_name", "posexplode(slice(cells, 1, width)) AS (place, cell)"
    )
    types_df = infer_column_types(
        with_sql_columns(cells_df, {"cell": unquote_sql("cell")}),
        ["file_name", "place"],
    )
    columns_df = headers_df.selectExpr(
        "file_name", "header_line", "n_lines", "posexplode(headers) AS (place, header)"
    )
    empty_column_defaults = {"inferred_type": "string", "n_number": 0, "n_other": 0}
    return (
        columns_df.join(types_df, ["file_name", "place"], "left")
        .fillna(empty_column_defaults)
        .selectExpr(
            "file_name",
            "header_line",
            "place + 1 AS column_no",
            "header",
            "inferred_type",
            "n_lines - n_number - n_other AS n_blank",
            "n_number",
            "n_other",
            "min_value",
            "max_value",
        )
    )


def cast_file_lines(lines_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Cast the data lines of all files to the types from ``infer_file_types``, as one table and thus in one job.

    Files with the same type at the same position share an output column, named by ``stored_column_name``. A line is
    null in the columns its file does not use, which adds negligible storage in Parquet.
    """
    stored_columns = collect_bounded(
        types_df.select("column_no", "inferred_type").distinct(),
        MAX_STORED_COLUMNS,
        "columns",
    )
    ordered_types_sql = (
        "sort_array(collect_list(struct(column_no, inferred_type))).inferred_type"
    )
    schemas_df = checkpoint(
        types_df.groupBy("file_name", "header_line").agg(
            *named(kinds=ordered_types_sql)
        )
    )
    cast_exprs = [
        f"IF(get(kinds, {column_no - 1}) = '{dtype}', {_cast_sql(cell_sql(column_no), dtype)}, NULL) {stored_column_name(column_no, dtype)}"
        for column_no, dtype in sorted(stored_columns)
    ]
    return split_data_lines(lines_df, schemas_df).selectExpr(
        "file_name", "line_id", *cast_exprs
    )


def stored_column_name(column_no: int, inferred_type: str) -> str:
    """Return the ``cast_file_lines`` output column name for a source column's position and type."""
    return f"column{column_no}_{inferred_type}"


def _cast_sql(value_sql: str, dtype: str) -> str:
    return (
        value_sql
        if dtype == "string"
        else f"{dtype}({finite_or_null_sql(parse_double_sql(value_sql))})"
    )
