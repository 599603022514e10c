"""Atomic publishing of multiple files, so that a crash at any point leaves the old or the new version intact.

    model/
      copy-a/  copy-b/                 the data files of a version
      _published/1.copy-a  2.copy-b    one empty commit marker per version; the highest number is current

A version is written to an inactive directory, and its commit marker is written last. Creating an empty file is atomic
on every file system, including object stores, so no renames or locks are needed. A directory left behind by a failed
write is overwritten by the next attempt. Concurrent readers are supported, but only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from loanloom.sources.files import (
    exists,
    glob_literal,
    holds,
    contains_only,
    resolve,
    write_text,
)

MARKERS = "_published"
OWN_ENTRIES = (MARKERS, "copy-?", "version-*")


class Version(NamedTuple):
    """A version number, starting at 1, and the directory that contains its files."""

    number: int
    folder: str


def current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at ``path``, or None if there is none."""
    file_system, pattern = resolve(spark, f"{glob_literal(path)}/{MARKERS}/[0-9]*.*")
    markers = [
        status.getPath().getName().split(".", 1)
        for status in file_system.globStatus(pattern) or ()
    ]
    return max(
        (
            Version(int(number), f"{path.rstrip('/')}/{dir_name}")
            for number, dir_name in markers
        ),
        default=None,
    )


@contextmanager
def publishing(
    spark: SparkSession, path: str, keep_history: bool = False
) -> Iterator[Version]:
    """Yield the next version to write, and commit it if the block exits without an error.

    Writes alternate between two directories, so readers of the current version are unaffected and storage is bounded.
    With ``keep_history``, each version gets its own directory.
    """
    number, current_dir = current_version(spark, path) or (0, "")
    dir_name = (
        f"version-{number + 1}"
        if keep_history
        else "copy-b" if current_dir.endswith("/copy-a") else "copy-a"
    )
    file_system, markers_dir = resolve(spark, f"{path}/{MARKERS}")
    file_system.mkdirs(markers_dir)
    yield Version(number + 1, f"{path.rstrip('/')}/{dir_name}")
    write_text(spark, f"{path}/{MARKERS}/{number + 1}.{dir_name}", "")


def restore_version(spark: SparkSession, path: str, number: int) -> None:
    """Roll back to a version committed with ``keep_history`` by writing a new marker that points to it."""
    if not exists(spark, f"{path}/{MARKERS}/{number}.version-{number}"):
        raise FileNotFoundError(f"no version {number} has been published at {path}")
    write_text(
        spark,
        f"{path}/{MARKERS}/{current_version(spark, path).number + 1}.version-{number}",
        "",
    )


def in_force(spark: SparkSession, path: str) -> str:
    """Resolve a versioned directory, or an entry in one, to its current version. Return other paths unchanged.

    Until the first commit, the directory's existing contents remain current. Raise FileNotFoundError if it had none.
    """
    if holds(spark, path, MARKERS):
        version = current_version(spark, path)
        if version is None and contains_only(spark, path, OWN_ENTRIES):
            raise FileNotFoundError(f"no whole version has been published at {path}")
        return version.folder if version else path
    parent, _, name = path.rstrip("/").rpartition("/")
    version = (
        current_version(spark, parent) if parent and not parent.endswith("/") else None
    )
    return (
        f"{version.folder}/{name}"
        if version and exists(spark, f"{version.folder}/{name}")
        else path
    )
