"""Detect files that fail partway through a read, such as truncated gzip files or Parquet files with corrupt pages.

A failed Spark job reports one such file and discards the work done on all the others. Files are therefore probed in
small, concurrent groups, so that a failure only requires rereading the affected group.
"""

import re
from collections.abc import Sequence
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from loanloom.session import run_concurrently
from loanloom.sources.files import decode_path, glob_literal
from loanloom.sources.parquet_layouts import scan_layouts
from loanloom.sources.readers import file_format

FILES_PER_GROUP = 256
GROUPS_AT_ONCE = 16
# If failed files exceed this count and make up most of a group, a storage problem is more likely than corruption.
PLAUSIBLE_FAILURES = 10

READ_ERRORS = (Py4JJavaError, PySparkException)
_FAILED_FILE = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\.\s"
)


def extract_failed_files(error: Exception) -> set[str]:
    """Extract the file paths reported in a job's ``FAILED_READ_FILE`` error."""
    return set(map(decode_path, _FAILED_FILE.findall(str(error))))


def find_unreadable(spark: SparkSession, files: Sequence[str]) -> set[str]:
    """Return the CSV and Parquet ``files`` that Spark tasks consistently fail to read in full."""
    groups = list(batched(files, FILES_PER_GROUP))

    def probe_groups(offset: int) -> set[str]:
        return {
            file
            for group in groups[offset::GROUPS_AT_ONCE]
            for file in _find_unreadable_in_group(spark, set(group))
        }

    probes = [
        lambda offset=offset: probe_groups(offset) for offset in range(GROUPS_AT_ONCE)
    ]
    return set().union(*run_concurrently(spark, *probes))


def _find_unreadable_in_group(spark: SparkSession, group: set[str]) -> set[str]:
    remaining_files = set(group)
    while True:
        try:
            _force_full_read(spark, sorted(remaining_files))
            return group - remaining_files
        except READ_ERRORS as error:
            failed_files = extract_failed_files(error) & remaining_files
            remaining_files -= failed_files
            if not failed_files or len(group - remaining_files) > max(
                PLAUSIBLE_FAILURES, len(remaining_files)
            ):
                raise


def _force_full_read(spark: SparkSession, files: Sequence[str]) -> None:
    scans = scan_layouts(
        spark, [file for file in files if file_format(file) == "parquet"]
    ).scans
    if csv_paths := [
        glob_literal(file) for file in files if file_format(file) == "csv"
    ]:
        scans.append(spark.read.text(csv_paths, lineSep="\n"))
    for scan in scans:
        scan.write.format("noop").mode("append").save()
