"""Load a directory of application files from multiple senders into one typed DataFrame.

Each file is validated independently by extension and content. A file that cannot be read in full is rejected with a
reason and contributes no rows, so a corrupt delivery neither blocks the other files nor adds partial data.
"""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite_or_null_sql, parse_double_sql
from loanloom.functions.sql import literal, quoted
from loanloom.functions.text import split_csv_line
from loanloom.operators.cleaning import canonicalize_columns
from loanloom.operators.line_files import cell_sql, with_column_positions
from loanloom.operators.lookup import lookup_join
from loanloom.schema import FEATURE_DEFAULTS, FEATURE_TYPES, FEATURES
from loanloom.sources.csv_records import NO_HEADER, CorruptFileError, scan_records
from loanloom.sources.files import (
    decode_path,
    list_input_files,
    is_folder,
    relative_path,
    decode_path_column,
)
from loanloom.sources.parquet_layouts import scan_layouts
from loanloom.sources.probing import READ_ERRORS, extract_failed_files, find_unreadable
from loanloom.sources.readers import CSV_GLOB, file_format, resolve_input_path

COLUMN_TYPES = {
    "row_id": "bigint",
    "batch_id": "bigint",
    "applicant_id": "string",
    "received_at": "timestamp_ntz",
    **FEATURE_TYPES,
    "notes": "string",
}

UNKNOWN_FORMAT = "its suffix is neither that of CSV nor that of Parquet"
DAMAGED_PARQUET = "it is not a whole Parquet file with columns that Spark can read"
NO_FEATURES = "it has none of the feature columns"
UNREADABLE = "it cannot be read to its end"


class Deliveries(NamedTuple):
    """The ``applications`` from valid files, and the ``file_name`` and ``reason`` of each ``rejected`` file."""

    applications: DataFrame
    rejected: DataFrame


def run_with_deliveries[T](
    spark: SparkSession, path: str, action: Callable[[Deliveries], T]
) -> T:
    """Run ``action`` on the result of ``scan_deliveries``. If a file read fails, retry without the unreadable files.

    Truncated compressed files and corrupt Parquet pages are only detected when the data is read.
    """
    try:
        return action(scan_deliveries(spark, path))
    except READ_ERRORS as error:
        if not extract_failed_files(error):
            raise
    return action(
        scan_deliveries(
            spark, path, find_unreadable(spark, _list_delivered_files(spark, path))
        )
    )


def scan_deliveries(
    spark: SparkSession, path: str, unreadable: Collection[str] = ()
) -> Deliveries:
    """Read all files under ``path`` recursively. Raise ``CorruptFileError`` if ``path`` is a single rejected file.

    Each application has ``file_name`` and the columns in ``COLUMN_TYPES``, matched to headers ignoring case and
    punctuation. Features missing from a file's schema get their defaults and are counted in ``n_defaulted``. Values
    that are empty, non-finite or invalid for the column type become null and are never defaulted. Unrecognized
    columns are preserved as a JSON object in ``other_cells``.
    """
    files_by_format = {"csv": [], "parquet": [], None: []}
    for file in _list_delivered_files(spark, path):
        if file not in unreadable:
            files_by_format[file_format(file)].append(file)
    parquet_dfs, reasons = _scan_parquet_applications(spark, files_by_format["parquet"])
    reasons |= dict.fromkeys(files_by_format[None], UNKNOWN_FORMAT) | dict.fromkeys(
        unreadable, UNREADABLE
    )
    csv_df, csv_rejected_df = _scan_csv_applications(
        spark, path, files_by_format["csv"], unreadable
    )

    file_name = relative_path(spark, path, F.col("path")).alias("file_name")
    rejected_df = (
        _build_rejected_df(spark, reasons)
        .union(csv_rejected_df)
        .select(file_name, "reason")
    )
    if not is_folder(spark, path) and (rejection := rejected_df.first()):
        raise CorruptFileError(f"{path} is broken: {rejection.reason}")
    return Deliveries(
        reduce(DataFrame.union, parquet_dfs, csv_df)
        .select(file_name, "*")
        .drop("path"),
        rejected_df,
    )


def _list_delivered_files(spark: SparkSession, path: str) -> list[str]:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return list_input_files(reader.load(resolve_input_path(spark, path)))


def _scan_parquet_applications(
    spark: SparkSession, files: list[str]
) -> tuple[list[DataFrame], dict[str, str]]:
    scans, corrupt_files = scan_layouts(spark, files)
    dfs = []
    reasons = dict.fromkeys(corrupt_files, DAMAGED_PARQUET)
    for scan in scans:
        canonical_df = canonicalize_columns(
            scan.withColumn("_path", decode_path_column("_metadata.file_path")),
            list(COLUMN_TYPES),
        )
        dtypes = dict(canonical_df.drop("_path").dtypes)
        n_defaulted = len(set(FEATURES) - set(dtypes))
        if n_defaulted == len(FEATURES):
            reasons |= dict.fromkeys(list_input_files(scan), NO_FEATURES)
            continue
        cast_exprs = [
            (
                _cast_column_sql(name, dtypes[name])
                if name in dtypes
                else _default_value_sql(name)
            )
            for name in COLUMN_TYPES
        ]
        extra_entries_sql = ", ".join(
            f"{literal(name)}, string({quoted(name)})"
            for name in dtypes
            if name not in COLUMN_TYPES
        )
        other_cells_sql = (
            f"to_json(map({extra_entries_sql}))" if extra_entries_sql else "NULL"
        )
        dfs.append(
            canonical_df.selectExpr(
                "_path", *cast_exprs, str(n_defaulted), other_cells_sql
            )
        )
    return dfs, reasons


def _scan_csv_applications(
    spark: SparkSession, path: str, listed: list[str], unreadable: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Resolve column positions once per CSV file and join them to the records, so each file can have its own schema."""
    is_readable = (
        ~decode_path_column("_metadata.file_path").isin(*unreadable)
        if unreadable
        else None
    )
    files_df, records_df = scan_records(
        spark, path, is_readable, pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
    )
    is_last_occurrence_sql = "array_position(reverse(headers), headers[place - 1]) = size(headers) + 1 - place"
    unmatched_positions_sql = (
        f"array_except(sequence(1, size(headers)), array({', '.join(COLUMN_TYPES)}))"
    )
    layouts_df = with_column_positions(
        files_df.withColumn("path", decode_path_column("origin.file_path")),
        COLUMN_TYPES,
    ).selectExpr(
        "file_id",
        "path",
        *COLUMN_TYPES,
        " + ".join(f"int({name} IS NULL)" for name in FEATURES) + " AS n_defaulted",
        f"nvl(fault, IF(n_defaulted = {len(FEATURES)}, {literal(NO_FEATURES)}, NULL)) AS reason",
        f"filter({unmatched_positions_sql}, place -> {is_last_occurrence_sql}) AS rest",
        "transform(rest, place -> headers[place - 1]) AS other_headers",
    )
    valid_layouts_df = layouts_df.filter("reason IS NULL").drop("reason")
    parsed_df = lookup_join(
        records_df, valid_layouts_df, ["file_id"], "inner"
    ).withColumn("cells", split_csv_line("record"))
    extra_map_sql = f"map_from_arrays(other_headers, transform(rest, place -> nullif({cell_sql('place')}, '')))"
    strings_df = parsed_df.selectExpr(
        "path",
        *[
            f"IF({name} IS NULL, string({_default_value_sql(name)}), {cell_sql(name)}) AS {name}"
            for name in COLUMN_TYPES
        ],
        "n_defaulted",
        f"IF(size(rest) > 0, to_json({extra_map_sql}), NULL) AS other_cells",
    )
    cast_exprs = [
        f"{_cast_column_sql(name, 'string')} AS {name}" for name in COLUMN_TYPES
    ]
    # Spark's readers skip zero-byte files, so they appear only in the file listing.
    empty_files_df = _build_rejected_df(spark, dict.fromkeys(listed, NO_HEADER)).join(
        layouts_df.select("path"), "path", "left_anti"
    )
    rejected_df = layouts_df.select("path", "reason").dropna().union(empty_files_df)
    return (
        strings_df.selectExpr("path", *cast_exprs, "n_defaulted", "other_cells"),
        rejected_df,
    )


def _default_value_sql(name: str) -> str:
    return f"cast({literal(FEATURE_DEFAULTS.get(name))} AS {COLUMN_TYPES[name]})"


def _cast_column_sql(name: str, kind: str) -> str:
    """Build SQL to cast column ``name`` from type ``kind`` to its target type, via string if the types differ."""
    target_type = COLUMN_TYPES[name]
    string_sql = f"string({name})"
    if target_type == "string":
        return f"nullif({string_sql}, '')"
    if target_type == "double":
        return finite_or_null_sql(
            name if kind == target_type else parse_double_sql(string_sql)
        )
    if target_type == kind:
        return name
    if target_type == "timestamp_ntz":
        return f"try_cast({string_sql} AS {target_type})"
    # Cast integer strings directly, since long IDs would lose precision as doubles.
    via_double_sql = f"IF({parse_double_sql(string_sql)} % 1 = 0, try_cast(double({string_sql}) AS {target_type}), NULL)"
    return f"IF({string_sql} RLIKE '^-?[0-9]+$', try_cast({string_sql} AS {target_type}), {via_double_sql})"


def _build_rejected_df(spark: SparkSession, reasons: Mapping[str, str]) -> DataFrame:
    columns = {
        "path": pa.array(list(reasons), pa.string()),
        "reason": pa.array(list(reasons.values()), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))
