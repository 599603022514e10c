"""Parse CSV files with different layouts from a single DataFrame of lines.

The input has ``file_name``, ``line_id`` and ``line_text``. A file's header is its line with the
lowest id, and its other non-empty lines are data. Headers are resolved to column positions once per
file and joined to the lines, so parsing scales with both file count and file size.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import to_integer_label
from loanloom.functions.sql import literal, literal_array, named
from loanloom.functions.text import (
    get_header_aliases,
    split_csv_line,
    normalize_headers,
    unquote_sql,
)
from loanloom.operators.cleaning import coerce_types
from loanloom.operators.lookup import lookup_join
from loanloom.schema import (
    FEATURE_DEFAULTS,
    FEATURES,
    LABEL_NAMES,
    SCORE_NAME_PATTERN,
    SCORE_NAMES,
)
from loanloom.session import checkpoint


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` id, unquoted ``headers`` (if any) and data line count ``n_lines``."""
    files_df = lines_df.groupBy("file_name").agg(
        *named(
            header_line="min(line_id)",
            header="min_by(line_text, line_id)",
            n_filled="count_if(line_text <> '')",
        )
    )
    return files_df.withColumn("headers", split_csv_line("header")).selectExpr(
        "file_name",
        "header_line",
        f"IF(header <> '', transform(headers, cell -> {unquote_sql('cell')}), NULL) AS headers",
        "n_filled - IF(header <> '', 1, 0) AS n_lines",
    )


def with_column_positions(files_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a column for each of ``names`` with the 1-based position of its last match in ``headers``."""

    def last_position_sql(name: str) -> str:
        from_end = ", ".join(
            f"nullifzero(array_position(backwards, '{alias}'))"
            for alias in get_header_aliases(name)
        )
        return f"int(size(headers) + 1 - coalesce({from_end})) AS {name}"

    normalized_df = files_df.withColumn(
        "backwards", F.reverse(normalize_headers("headers"))
    )
    return normalized_df.selectExpr("*", *map(last_position_sql, names)).drop(
        "backwards"
    )


def split_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Inner join data lines to their file's layout and split each line into ``cells``."""
    joined_df = lookup_join(
        lines_df.filter("line_text <> ''"), layouts_df, ["file_name"], "inner"
    )
    return joined_df.filter("line_id <> header_line").withColumn(
        "cells", split_csv_line("line_text")
    )


def cell_sql(position: str | int) -> str:
    """Build SQL for the unquoted text at a 1-based position in ``cells``, or null if there is no such cell."""
    return unquote_sql(f"get(cells, {position} - 1)")


def parse_application_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, with ``n_defaulted`` counting feature columns missing from its file.

    Those features take their default values. Missing or non-numeric cells become null.
    """
    cells_df = split_data_lines(
        lines_df, _infer_application_layouts(lines_df).drop("headers", "n_lines")
    )
    raw_df = cells_df.selectExpr(
        "line_id",
        "file_name",
        f"nullif({cell_sql('applicant_id')}, '') AS applicant_id",
        *[
            f"IF({name} IS NULL, '{FEATURE_DEFAULTS[name]}', {cell_sql(name)}) AS {name}"
            for name in FEATURES
        ],
        " + ".join(f"int({name} IS NULL)" for name in FEATURES) + " AS n_defaulted",
    )
    return coerce_types(raw_df, FEATURES)


def audit_application_files(lines_df: DataFrame) -> DataFrame:
    """Report the source header and the number of missing or non-numeric cells per file and feature."""
    layouts_df = _infer_application_layouts(lines_df)
    positions_sql = (
        f"posexplode(array({', '.join(FEATURES)})) AS (feature_no, column_no)"
    )
    cells_df = split_data_lines(
        lines_df, layouts_df.drop("headers", "n_lines")
    ).selectExpr("file_name", "cells", positions_sql)
    typed_df = coerce_types(
        cells_df.selectExpr(
            "file_name", "feature_no", f"{cell_sql('column_no')} AS cell"
        ),
        ["cell"],
    )
    valid_counts_df = typed_df.groupBy("file_name", "feature_no").agg(
        *named(n_numbers="count(cell)")
    )
    columns_df = layouts_df.selectExpr("file_name", "headers", "n_lines", positions_sql)
    return columns_df.join(
        valid_counts_df, ["file_name", "feature_no"], "left"
    ).selectExpr(
        "file_name",
        f"{literal_array(FEATURES)}[feature_no] AS feature",
        "column_no",
        "get(headers, column_no - 1) AS source_header",
        "n_lines",
        "IF(column_no IS NULL, NULL, n_lines - nvl(n_numbers, 0)) AS n_unusable",
    )


def infer_score_layouts(lines_df: DataFrame) -> DataFrame:
    """Infer the name and position of each file's score and label columns, or null where absent."""
    pattern_match_sql = f"nullifzero(array_position(transform(headers, h -> lower(h) RLIKE '{SCORE_NAME_PATTERN}'), true))"
    positions_df = parse_file_headers(lines_df).selectExpr(
        "*",
        f"int(coalesce({_first_position_sql(SCORE_NAMES)}, {pattern_match_sql})) AS score_no",
        f"int({_first_position_sql(LABEL_NAMES)}) AS label_no",
    )
    name_exprs = named(
        score_col="get(headers, score_no - 1)", label_col="get(headers, label_no - 1)"
    )
    return checkpoint(positions_df.select("*", *name_exprs).drop("headers"))


def parse_score_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each data line into ``file_name``, ``score`` and ``label`` (null if the file has no label column)."""
    cells_df = split_data_lines(
        lines_df, layouts_df.select("file_name", "header_line", "score_no", "label_no")
    )
    raw_df = cells_df.select(
        "file_name",
        "label_no",
        *named(score=cell_sql("score_no"), label=cell_sql("label_no")),
    )
    label = F.when(F.col("label_no").isNotNull(), to_integer_label("label"))
    return coerce_types(raw_df, ["score", "label"]).select(
        "file_name", "score", label.alias("label")
    )


def profile_score_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's score and label column names and summary statistics, including files with no score."""
    layouts_df = infer_score_layouts(lines_df)
    agg_exprs = named(
        n_scored="count(score)",
        min_score="min(score)",
        max_score="max(score)",
        mean_score="avg(score)",
        bad_rate="avg(label)",
    )
    profiles_df = (
        parse_score_lines(lines_df, layouts_df).groupBy("file_name").agg(*agg_exprs)
    )
    files_df = layouts_df.selectExpr(
        "file_name", "score_col", "label_col", "n_lines AS n_rows"
    )
    return files_df.join(profiles_df, "file_name", "left").fillna(0, "n_scored")


def _infer_application_layouts(lines_df: DataFrame) -> DataFrame:
    return checkpoint(
        with_column_positions(parse_file_headers(lines_df), ("applicant_id", *FEATURES))
    )


def _first_position_sql(names: Sequence[str]) -> str:
    return f"coalesce({', '.join(f'nullifzero(array_position(headers, {literal(name)}))' for name in names)})"
