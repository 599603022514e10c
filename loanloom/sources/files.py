"""Utilities for paths and small control files, using the same Hadoop file systems as Spark's readers."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TEXT_BYTES = 1 << 20

# Spark formats URIs that have no host with either one slash or three.
_NO_HOST = "^([^:]*:)///"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of an existing ``path`` from the root, or that of its parent directory if it is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).depth() - (not is_folder(spark, path))


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    resolved = (resolve(spark, path), resolve(spark, directory))
    path_uri, directory_uri = (
        f"{file_system.makeQualified(hadoop_path).toString()}/"
        for file_system, hadoop_path in resolved
    )
    return path_uri.startswith(directory_uri)


def holds(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether ``path`` is a directory containing ``name``. Some file systems reject lookups under a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path) and file_system.exists(
        hadoop_path.suffix(f"/{name}")
    )


def contains_only(spark: SparkSession, path: str, allowed_globs: Sequence[str]) -> bool:
    """Return whether ``path`` is missing or is a directory whose entries all match ``allowed_globs``."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    _, pattern = resolve(spark, f"{glob_literal(path)}/{{{','.join(allowed_globs)}}}")
    return len(file_system.listStatus(hadoop_path)) <= len(
        file_system.globStatus(pattern) or ()
    )


def require_replaceable(
    spark: SparkSession, path: str, own_entries: Sequence[str]
) -> None:
    """Raise unless ``path`` is missing or contains only previous output matching the ``own_entries`` globs."""
    if not contains_only(spark, path, own_entries):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and will not be replaced"
        )


def glob_literal(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, decoded paths of a DataFrame's input files."""
    return sorted(map(decode_path, df.inputFiles()))


def decode_path(uri: str) -> str:
    """Decode a file URI reported by Spark into a path."""
    return unquote(re.sub(_NO_HOST, r"\1/", uri))


def decode_path_column(uri: str) -> Column:
    """Decode a URI column like ``decode_path``. Plus signs are preserved because they are literal in a URI."""
    return F.url_decode(
        F.replace(F.regexp_replace(uri, _NO_HOST, "$1/"), F.lit("+"), F.lit("%2B"))
    )


def relative_path(spark: SparkSession, base_path: str, path: Column) -> Column:
    """Return ``path`` relative to ``base_path``, or just the file name if ``base_path`` is the file itself."""
    return F.regexp_replace(
        path, rf"^[^:]*:(//[^/]*)?(/[^/]+){{{folder_depth(spark, base_path)}}}/", ""
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or the part files in a Spark output directory. Return None if ``path`` is missing."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    statuses = list(file_system.listStatus(hadoop_path))
    if file_system.getFileStatus(hadoop_path).isDirectory():
        statuses = [
            status
            for status in statuses
            if status.getPath().getName().startswith("part-")
        ]
    if sum(status.getLen() for status in statuses) > MAX_TEXT_BYTES:
        raise ValueError(f"{path} is too large for a control file")
    content = b""
    for status in statuses:
        stream = file_system.open(status.getPath())
        try:
            content += stream.readAllBytes()
        finally:
            stream.close()
    return content.decode("utf-8", errors="replace")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
