"""Shared streaming utilities: file source, triggers and deduplication."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.session import set_defaults
from loanloom.sources.files import exists, glob_literal, is_folder
from loanloom.sources.readers import resolve_input_path

# Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``file_format`` is parquet, orc or json (one row per line).
    Without a trigger ``interval`` such as "1 minute", the query processes the available files and stops.
    ``retry_horizon``, such as "30 days", expires each deduplication key that long after it arrives, which
    bounds the state size; without it, keys are retained indefinitely. Late rows are processed in either case.
    """

    file_format: str = "parquet"
    interval: str | None = None
    max_files_per_batch: int | None = None
    retry_horizon: str | None = None


def read_file_stream(
    spark: SparkSession, path: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Stream a single file, or the existing and new files in a directory, with an explicit schema."""
    if not is_folder(spark, resolve_input_path(spark, path)):
        # The file source only accepts a directory or a glob, so express the single file as a glob.
        parent, separator, file_name = glob_literal(path).rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.format(options.file_format).schema(schema)
    if options.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_batch)
    return reader.load(path)


def deduplicate_stream(
    events: DataFrame, keys: Sequence[str], options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream, keeping the first event for each key.

    Streaming deduplication shuffles all duplicates of a key to one task. Each Arrow batch is therefore
    deduplicated locally before the shuffle, similar to a map-side partial aggregation.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    prededuped_df = events.mapInArrow(deduplicate_batches, events.schema.toNullable())
    if options.retry_horizon is None:
        return prededuped_df.dropDuplicates(key_columns)
    # Watermark on processing time; an event-time watermark would also drop late events that are not duplicates.
    watermarked_df = prededuped_df.withColumn(
        "_seen", F.current_timestamp()
    ).withWatermark("_seen", options.retry_horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(key_columns).drop("_seen")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start the query that writes to ``output_path``, storing its checkpoint next to the table.

    ``STATE_SETTINGS`` apply only to this query and do not override values already set on the session.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    defaulted_keys = set_defaults(spark, STATE_SETTINGS)
    try:
        return (
            writer.option("checkpointLocation", f"{output_path}.checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in defaulted_keys:
            spark.conf.unset(key)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if no batch has been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else spark.createDataFrame([], schema)
    )
