"""Merge-on-read upserts for plain Parquet, with a cost proportional to the changes rather than the table size.

Each upsert appends a new segment, and reads merge the segments. The newest segments are periodically
compacted into one, so a row is rewritten only when the data compacted with it has doubled in size.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources.files import exists, read_text, write_text
from loanloom.sources.writers import write_parquet

# Compacting fewer segments than this does not justify the overhead of a Spark job.
MIN_COMPACTION_SEGMENTS = 4

# Data subdirectory for tables that have no manifest.
_UNLISTED_ROWS = "rows"


class _Segment(NamedTuple):
    name: str
    n_rows: int


class _Manifest(NamedTuple):
    version: int
    segments: list[_Segment]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table stored in ``folder``, with one row per key.

    ``combine`` reduces rows to one per key, with the columns in ``schema``. Its result must not
    depend on duplicates or row order, which makes merges idempotent.

    A merge is committed when its manifest is written. Commits alternate between two manifest files, and a
    segment directory is reused only if neither references it. An interrupted merge therefore leaves the
    table unchanged, and an active reader is not affected by the next merge.
    """

    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been merged yet."""
        segments = self._manifests(spark)[-1].segments
        if not segments:
            return spark.createDataFrame([], self.schema)
        stored_df = self._scan(spark, segments)
        return stored_df if len(segments) == 1 else self._combined(stored_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, using ``combine`` to resolve rows with the same key."""
        spark = changes_df.sparkSession
        manifests = self._manifests(spark)
        version, segments = manifests[-1]
        names_in_use = {
            segment.name for manifest in manifests for segment in manifest.segments
        }
        new_segment = self._write_segment(changes_df, names_in_use)
        if not new_segment.n_rows:
            return
        segments = [*segments, new_segment]
        for start in range(len(segments) - MIN_COMPACTION_SEGMENTS + 1):
            if segments[start].n_rows <= sum(
                segment.n_rows for segment in segments[start + 1 :]
            ):
                segments[start:] = [
                    self._write_segment(
                        self._scan(spark, segments[start:]),
                        {*names_in_use, new_segment.name},
                    )
                ]
                break
        write_text(
            spark,
            self._manifest_file(version + 1),
            json.dumps({"version": version + 1, "segments": segments}),
        )

    def _manifests(self, spark: SparkSession) -> list[_Manifest]:
        """Load the manifests, oldest first, skipping any that are partially written."""
        manifests = []
        for slot in range(2):
            try:
                payload = json.loads(read_text(spark, self._manifest_file(slot)) or "")
            except json.JSONDecodeError:
                continue
            manifests.append(
                _Manifest(
                    payload["version"],
                    [_Segment(*segment) for segment in payload["segments"]],
                )
            )
        if not manifests and exists(spark, f"{self.folder}/{_UNLISTED_ROWS}"):
            n_rows = self._scan(spark, [_Segment(_UNLISTED_ROWS, 0)]).count()
            return [_Manifest(0, [_Segment(_UNLISTED_ROWS, n_rows)])]
        return sorted(manifests) or [_Manifest(0, [])]

    def _write_segment(self, df: DataFrame, names_in_use: Collection[str]) -> _Segment:
        name = next(
            name
            for index in count()
            if (name := f"segment-{index}") not in names_in_use
        )
        return _Segment(
            name, write_parquet(self._combined(df), f"{self.folder}/{name}").count()
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).to(StructType.fromDDL(self.schema))

    def _scan(self, spark: SparkSession, segments: Sequence[_Segment]) -> DataFrame:
        paths = [f"{self.folder}/{segment.name}" for segment in segments]
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _manifest_file(self, version: int) -> str:
        return f"{self.folder}/manifest-{version % 2}.json"
