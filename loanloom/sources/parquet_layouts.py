"""Read Parquet files with heterogeneous schemas, using each file's own schema.

By default, Spark infers a directory's schema from one file, which drops columns found only in other files and makes
a missing column indistinguishable from an all-null one. This module groups files by their footer schema instead.
Each group is one regular scan, so a million files with five schemas produce five scans.

For large inputs, footers are read on the executors with Arrow. Files that Arrow cannot open (corrupt, or in storage
that only Spark can access) fall back to Spark's Hadoop file system. Only that fallback can mark a footer as corrupt.
"""

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from loanloom.functions.sql import quoted, with_sql_columns
from loanloom.sources.files import glob_literal
from loanloom.workers import configure_worker_pythonpath

FOOTER_THREADS = 32
# A Spark job is only worth launching if there are enough files to fill two tasks.
FOOTERS_PER_TASK = 256
# Maximum scans per query plan. Files with more distinct schemas than this are unlikely to be one table.
MAX_LAYOUTS = 500

# Parquet library error messages for truncated or non-Parquet files. Other errors may be transient.
_DAMAGE_SIGNS = ("is not a Parquet file", "corrupted file", "can not read class")
# Spark error conditions for unsupported types (such as nanosecond timestamps) and duplicate column names.
_REFUSALS = ("PARQUET_TYPE", "COLUMN_ALREADY_EXISTS")

_URI = re.compile(r"([^:]*):(?://([^/]*))?(.*)", re.DOTALL)


class Layouts(NamedTuple):
    """One scan per distinct schema, and the files with a corrupt footer or a schema that Spark does not support."""

    scans: list[DataFrame]
    damaged: list[str]


def scan_layouts(spark: SparkSession, files: Sequence[str], **options: str) -> Layouts:
    """Group the files by schema and build one scan per group. Only the footers are read, in parallel."""
    schemas = (
        _compute_schema_digests(spark, files)
        if len(files) >= 2 * FOOTERS_PER_TASK
        else {}
    )
    schemas |= _schemas_by_threads(
        spark, [file for file in files if file not in schemas]
    )
    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[schemas[file]].append(file)
    invalid_files = files_by_schema.pop(None, [])
    if len(files_by_schema) > MAX_LAYOUTS:
        raise ValueError(
            f"the Parquet files have more than {MAX_LAYOUTS} different schemas"
        )
    scans = []
    for group in files_by_schema.values():
        try:
            scans.append(
                spark.read.options(**options).parquet(*map(glob_literal, group))
            )
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith(_REFUSALS):
                raise
            invalid_files += group
    return Layouts(scans, invalid_files)


def union_layouts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by name, keeping all columns. Mixed numeric types are widened; other type conflicts are cast to string."""
    types_by_column = defaultdict(dict)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name.lower()][field.dataType.simpleString()] = isinstance(
            field.dataType, NumericType
        )
    conflicting_columns = {
        name
        for name, is_numeric in types_by_column.items()
        if len(is_numeric) > 1 and not all(is_numeric.values())
    }
    aligned_dfs = [
        with_sql_columns(
            df,
            {
                name: f"string({quoted(name)})"
                for name in df.columns
                if name.lower() in conflicting_columns
            },
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def _compute_schema_digests(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str]:
    """Compute a schema digest on the executors for each file that Arrow can open."""

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            for batch in batches:
                digests = pool.map(_schema_digest, batch["file"].to_pylist())
                yield batch.append_column("digest", pa.array(digests, pa.string()))

    configure_worker_pythonpath(spark)
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        math.ceil(len(files) / FOOTERS_PER_TASK)
    )
    return dict(
        zip(
            *files_df.mapInArrow(add_digests, "file string, digest string")
            .dropna()
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def _schema_digest(file: str) -> str | None:
    scheme, host, path = _URI.fullmatch(file).groups("")
    if not (resolved := _get_arrow_filesystem(scheme, host)):
        return None
    file_system, root = resolved
    try:
        schema = pq.read_metadata(
            root.rstrip("/") + path, filesystem=file_system
        ).schema
        # Skip the first line, which is only the Python object's repr.
        return hashlib.sha256(str(schema).partition("\n")[2].encode()).hexdigest()
    except (OSError, ValueError, pa.ArrowException):
        return None


@cache
def _get_arrow_filesystem(scheme: str, host: str) -> tuple[FileSystem, str] | None:
    try:
        return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    except (OSError, pa.ArrowException):
        return None


def _schemas_by_threads(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str | None]:
    """Read each file's schema string using driver threads. Files with a corrupt footer map to None."""
    jvm_parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_footer = jvm_parquet.hadoop.ParquetFileReader.readFooter
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    skip_row_groups = (
        jvm_parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_schema(file: str) -> str | None:
        try:
            return (
                read_footer(hadoop_conf, path_class(file), skip_row_groups)
                .getFileMetaData()
                .getSchema()
                .toString()
            )
        except Py4JJavaError as error:
            if any(message in str(error.java_exception) for message in _DAMAGE_SIGNS):
                return None
            raise

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return dict(zip(files, pool.map(read_schema, files)))
