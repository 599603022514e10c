"""Helpers for rendering Python values as SQL.

Expressions that repeat for every feature or grid point are built as SQL strings, because a string reaches
the JVM in one Py4J call while the Column API makes several for every expression node.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Scalar = bool | int | float | str | None


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal. Floats must be finite and become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_array(values: Iterable[Scalar]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from field names and SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def literal_rows(rows: Iterable[Mapping[str, Scalar]]) -> str:
    """Build a SQL array with one struct for each row of a parameter grid."""
    structs = (
        named_struct({name: literal(value) for name, value in row.items()})
        for row in rows
    )
    return f"array({', '.join(structs)})"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Scalar]]
) -> DataFrame:
    """Create a DataFrame from the rows of a parameter grid."""
    return spark.sql(f"SELECT inline({literal_rows(rows)})")


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``agg`` or ``select``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    if not expressions:
        return df
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())
