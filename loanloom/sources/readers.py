"""Readers for CSV and Parquet tables and directories of files."""

import logging
import re
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import quoted, with_sql_columns
from loanloom.operators.cleaning import (
    canonicalize_columns,
    coerce_types,
    fill_missing_columns,
)
from loanloom.operators.column_types import with_inferred_types
from loanloom.operators.lookup import lookup_join
from loanloom.operators.ranking import number_sorted_rows
from loanloom.schema import FEATURES
from loanloom.session import checkpoint
from loanloom.sources.csv_records import (
    NO_HEADER,
    CorruptFileError,
    CsvFiles,
    has_multiline_or_invalid_lines,
    scan_records,
)
from loanloom.sources.files import (
    exists,
    list_input_files,
    is_folder,
    relative_path,
    decode_path_column,
)
from loanloom.sources.parquet_layouts import scan_layouts, union_layouts
from loanloom.sources.versions import in_force

FORMATS = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}

# Standard CSV escapes quotes by doubling them.
CSV_READ_OPTIONS = {"escape": '"'}

# Session-wide setting that declares whether CSV fields contain line breaks, which skips the detection pass.
MULTILINE_SETTING = "spark.loanloom.csv.multiline"

type Conform = Callable[[DataFrame], DataFrame]

# Matches the partition suffix of a table path, such as /split=train.
_PARTITION_SUFFIX_PATTERN = r"(/[^/=]+=[^/]*)+/?$"

_COMPRESSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
CSV_GLOB = f"*.[cC][sS][vV]{{,.{',.'.join(_COMPRESSIONS)}}}"
_CSV_NAME_PATTERN = rf"\.(?i:csv)(\.({'|'.join(_COMPRESSIONS)}))?$"

# Columns with known types, used to cast tables that are read as strings.
_NUMBER_COLUMNS = (
    *FEATURES,
    "pd_month",
    "pd_1y",
    "pd_threshold_1y",
    "limit_granted",
    "limit_final",
    "target",
)
_OTHER_TYPES = {
    **dict.fromkeys(
        ("row_id", "entry_id", "batch_id", "policy_id", "request_id", "report_id"),
        "bigint",
    ),
    **dict.fromkeys(
        ("received_at", "closed_at", "decided_at", "sent_at"), "timestamp_ntz"
    ),
    "target": "int",
}

_log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return scan_table(spark, table_path(data_dir, name))


def file_format(path: str) -> str | None:
    """Return ``csv``, ``parquet`` or None based on the case-insensitive extension. CSV may be compressed."""
    return (
        "csv"
        if re.search(_CSV_NAME_PATTERN, path)
        else FORMATS.get(PurePosixPath(path).suffix.lower())
    )


def table_format(path: str) -> str:
    """Return a table's ``file_format`` given its root or a partition path. Raise ValueError if it is unknown."""
    detected_format = file_format(_table_root(path))
    if detected_format is None:
        raise ValueError(
            f"cannot tell the format of {path}; expected a suffix among {list(FORMATS)}"
        )
    return detected_format


def resolve_input_path(spark: SparkSession, *paths: str) -> str:
    """Return the first existing path, resolved to its current version if versioned. Raise if none exists."""
    for path in paths:
        if exists(spark, resolved_path := in_force(spark, path)):
            return resolved_path
    raise FileNotFoundError(f"no input at {' or '.join(paths)}")


def scan_csv(
    spark: SparkSession,
    path: str,
    number_as: str | None = None,
    multiline: bool | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with the same header.

    If column names are duplicated, the last occurrence keeps the name.
    Large files are split across tasks, even if their fields contain line breaks. ``multiline`` declares whether they
    do; if neither it nor ``MULTILINE_SETTING`` is set, a quick pass detects it. Unless that pass is skipped, an
    unterminated quoted field or invalid UTF-8 raises an error that names the file.
    All fields are read as strings, unless ``infer_types`` infers each column's type by a vote over its values.
    """
    options = CSV_READ_OPTIONS | _partition_options(path)
    lines_df = spark.read.options(**options).text(path)
    partition_columns = lines_df.columns[1:]
    if multiline is None:
        configured = spark.conf.get(MULTILINE_SETTING, None)
        multiline = (
            configured.lower() != "false"
            if configured
            else has_multiline_or_invalid_lines(lines_df)
        )
    if multiline:
        csv_files = scan_records(spark, path, **options).require_whole()
        df = _parse_records(csv_files, path, partition_columns, number_as)
    else:
        header = (
            spark.read.options(**options).csv(path).drop(*partition_columns).first()
        )
        names = _deduplicate_column_names(header, path)
        # If the schema uses the original header names, Spark can validate every file's header against it.
        raw_df = spark.read.options(**options).csv(
            path, _texts(names), header=True, enforceSchema=names != list(header)
        )
        df = _with_row_numbers(raw_df, number_as)
    return with_inferred_types(df) if infer_types else df


def scan_parquet(
    spark: SparkSession,
    path: str,
    number_as: str | None = None,
    conform: Conform | None = None,
) -> DataFrame:
    """Read a Parquet file or directory, merging the schemas of all files.

    Columns missing from a file are null for its rows. ``conform`` is applied to each group of files with the same
    schema before the union, so its renames and defaults are based on each file's own columns.
    """
    options = _partition_options(path)
    if conform is None or not is_folder(spark, path):
        try:
            merged_df = _with_row_numbers(
                spark.read.options(**options).parquet(path, mergeSchema=True), number_as
            )
            return conform(merged_df) if conform else merged_df
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
    files = list_input_files(spark.read.schema("_none int").parquet(path))
    scans, corrupt_files = scan_layouts(spark, files, basePath=_table_root(path))
    if corrupt_files or not scans:
        raise CorruptFileError(
            f"{next(iter(corrupt_files), path)} is not a whole Parquet file that Spark can read"
        )
    positioned_scans = [
        scan.withColumn("_place", _file_block_position()) for scan in scans
    ]
    union_df = union_layouts(
        list(map(conform, positioned_scans)) if conform else positioned_scans
    )
    return _with_row_numbers(union_df, number_as, F.col("_place")).drop("_place")


def scan_table(
    spark: SparkSession,
    *paths: str,
    number_as: str | None = None,
    multiline: bool | None = None,
    conform: Conform | None = None,
) -> DataFrame:
    """Read the first existing path with ``scan_csv`` or ``scan_parquet``, depending on its extension.

    A path such as ``dataset.parquet/split=train`` reads only that partition and includes the partition column.
    If the table has no ``number_as`` column, one is added with row numbers in file order.
    """
    path = resolve_input_path(spark, *paths)
    if table_format(path) == "parquet":
        return scan_parquet(spark, path, number_as, conform)
    df = scan_csv(spark, path, number_as, multiline)
    return conform(df) if conform else df


def scan_typed(
    spark: SparkSession,
    path: str,
    number_as: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read with ``scan_table`` and cast known string columns. With ``infer_types``, infer the remaining types.

    Non-numeric features, scores and amounts become null. An invalid ID or timestamp raises an error.
    """
    typed_df = cast_known_columns(scan_table(spark, path, number_as=number_as))
    return with_inferred_types(typed_df) if infer_types else typed_df


def scan_applications(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read applications for scoring, casting all known columns or just those listed in ``only``.

    Feature columns are matched ignoring case and punctuation. A feature's default is applied only to files that
    are missing its column.
    """

    def conform(df: DataFrame) -> DataFrame:
        return fill_missing_columns(
            cast_known_columns(canonicalize_columns(df, FEATURES), only)
        )

    return scan_table(spark, path, conform=conform)


def cast_known_columns(df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Cast known string columns to their expected types, optionally limited to those listed in ``only``."""
    string_columns = {
        name
        for name, dtype in df.dtypes
        if dtype == "string" and (only is None or name in only)
    }
    coerced_df = coerce_types(
        df, [name for name in _NUMBER_COLUMNS if name in string_columns]
    )
    casts = {
        name: f"cast({name} AS {dtype})"
        for name, dtype in _OTHER_TYPES.items()
        if name in string_columns
    }
    return with_sql_columns(coerced_df, casts)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from a directory's files or a Parquet table with that schema.

    CSV files, compressed or not, are read recursively; ``file_name`` is relative to the directory.
    Other files are skipped with a warning. Large files are split across tasks unless their codec is not splittable.
    A record with line breaks in quoted fields counts as one line, and an unterminated quote raises an error.
    """
    if file_format(path) == "parquet":
        return scan_table(spark, path)
    non_csv_files = _list_files(spark, path).filter(
        ~F.col("path").rlike(_CSV_NAME_PATTERN)
    )
    n_skipped, example_path = non_csv_files.selectExpr("count(1)", "min(path)").first()
    if n_skipped:
        _log.warning(
            "skipping %d file(s) in %s that are not CSV, such as %s",
            n_skipped,
            path,
            example_path,
        )

    options = {"pathGlobFilter": CSV_GLOB, "recursiveFileLookup": True}
    lines_df = spark.read.options(**options).text(path)
    if has_multiline_or_invalid_lines(lines_df):
        file_name = relative_path(spark, path, decode_path_column("origin.file_path"))
        return _records_as_lines(
            scan_records(spark, path, **options).require_whole(), file_name
        )
    tagged_df = lines_df.withColumn(
        "file_name",
        relative_path(spark, path, decode_path_column("_metadata.file_path")),
    )
    return _with_row_numbers(tagged_df, "line_id").selectExpr(
        "line_id", "file_name", "value AS line_text"
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at ``path`` without reading their contents."""
    digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return "{}:{}".format(
        *_list_files(spark, path).selectExpr("count(1)", digest).first()
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(resolve_input_path(spark, path))
    )


def _table_root(path: str) -> str:
    return path if file_format(path) else re.sub(_PARTITION_SUFFIX_PATTERN, "", path)


def _partition_options(path: str) -> dict[str, str]:
    return {} if _table_root(path) == path else {"basePath": _table_root(path)}


def _parse_records(
    csv_files: CsvFiles,
    path: str,
    partition_columns: Sequence[str],
    number_as: str | None,
) -> DataFrame:
    by_header = csv_files.files.groupBy(
        F.transform("headers", lambda header: F.lower(header))
    )
    headers = (
        by_header.agg(F.min(F.struct("origin.file_path", "headers")).alias("first"))
        .select("first.*")
        .take(2)
    )
    if len(headers) > 1:
        raise CorruptFileError(
            f"a header does not conform: {headers[0].file_path} and {headers[1].file_path} differ"
        )
    names = _deduplicate_column_names(headers[0].headers if headers else None, path)
    records = csv_files.records.withColumn(
        "cells", F.from_csv("record", _texts(names), CSV_READ_OPTIONS)
    )
    extra_columns = [f"origin.{quoted(name)}" for name in partition_columns]
    if extra_columns:
        records = lookup_join(
            records, csv_files.files.select("file_id", "origin"), ["file_id"]
        )
    if number_as and number_as not in (*names, *partition_columns):
        extra_columns.append(f"record_no AS {quoted(number_as)}")
    return records.selectExpr("cells.*", *extra_columns)


def _records_as_lines(csv_files: CsvFiles, file_name: Column) -> DataFrame:
    numbered_files = csv_files.files.selectExpr(
        "*", "row_number() OVER (ORDER BY origin.file_path) AS n_headers"
    )
    files = checkpoint(numbered_files.withColumn("file_name", file_name))
    header_expr = """array_join(transform(headers, text -> '"' || replace(text, '"', '""') || '"'), ',')"""
    headers = files.selectExpr(
        "n_before + n_headers AS line_id", "file_name", f"{header_expr} AS line_text"
    )
    records = lookup_join(
        csv_files.records,
        files.select("file_id", "file_name", "n_headers"),
        ["file_id"],
    )
    return headers.union(
        records.selectExpr("record_no + n_headers", "file_name", "record")
    )


def _file_block_position() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_block_start")


def _with_row_numbers(
    df: DataFrame, column_name: str | None, position: Column | None = None
) -> DataFrame:
    if column_name is None or column_name in df.columns:
        return df
    return number_sorted_rows(
        df, _file_block_position() if position is None else position, name=column_name
    )


def _texts(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _deduplicate_column_names(
    header: Sequence[str | None] | None, path: str
) -> list[str]:
    if header is None:
        raise CorruptFileError(f"{path} is broken: {NO_HEADER}")
    names = [
        (name or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") for name in header
    ]
    last_pos = {name.lower(): pos for pos, name in enumerate(names, 1) if name}
    return [
        name if last_pos.get(name.lower()) == pos else f"{name}_column{pos}"
        for pos, name in enumerate(names, 1)
    ]
