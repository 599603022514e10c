"""Read CSV files with multiline quoted fields in parallel, one task per file block.

A task that starts mid-file cannot tell whether it starts inside a quoted field. The first pass therefore tracks the
quote state of each block for both initial states, and a prefix scan over the block summaries resolves the actual one:

    block   lines                     ends inside if it starts outside, inside   starts
    0       id,note / 1,"call         yes, no                                    outside
    1       back on / Monday          no, yes                                    inside
    2       or later" / 2,"paid"      no, no                                     inside

The prefix scan also numbers the records and detects corrupt files. The second pass assembles lines into records
within each block. The few records that span blocks are rebuilt from the boundary fragments saved by the first pass,
and no other record data is shuffled.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.functions.sql import literal, quoted
from loanloom.functions.text import split_csv_line, unquote_sql
from loanloom.session import checkpoint, scan_with_settings
from loanloom.sources.csv_lines import OPENS_QUOTE, LineBatch, QuoteTracker
from loanloom.workers import share, configure_worker_pythonpath

UNCLOSED_QUOTE = "it ends inside a quoted cell"
MISPLACED_QUOTE = "a quote is out of place in a record of several lines, so a closing quote is probably missing"
NO_HEADER = "it has no header"
NOT_UTF8 = "it is not UTF-8 text"

# Each block's initial state (about 30 bytes) is sent to the tasks. At 128 MB per block, this limit covers over 500 TB.
MAX_BLOCKS = 1 << 22

# Use possessive quantifiers: Java's regex engine recurses on each backtrackable repetition, and none is needed here.
_OPENS = f"""contains(value, '"') AND value RLIKE r'{OPENS_QUOTE.replace("*", "*+")}'"""
_FOREIGN = "NOT is_valid_utf8(value) OR contains(value, chr(0) || ',' || chr(0))"

_OUTCOME = """header binary, is_foreign boolean, lead binary,
    ends_inside array<boolean>, misquoted array<boolean>, n_records array<long>, tails array<binary>"""
_PIECE = "file_id long, start long, record_no long, is_whole boolean, piece binary"
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"


class CorruptFileError(ValueError):
    """Raised when a file cannot be read without dropping rows or producing spurious ones."""


class CsvFiles(NamedTuple):
    """CSV scan result: ``files`` has one row per non-empty file, and ``records`` covers the files with no ``fault``.

    Each file row has ``file_id``, ``origin`` (``file_path`` and any partition columns), ``headers`` and ``n_before``,
    the record count of the preceding files. Each record row has ``file_id``, the ``record`` text and ``record_no``,
    a 1-based index across all files in path order. Headers and empty lines are not counted as records.
    """

    files: DataFrame
    records: DataFrame

    def require_whole(self) -> "CsvFiles":
        """Raise ``CorruptFileError`` for the first corrupt file, if any; otherwise return ``self``."""
        for path, reason in (
            self.files.select("origin.file_path", "fault")
            .dropna()
            .orderBy("file_path")
            .take(1)
        ):
            raise CorruptFileError(f"{path} is broken: {reason}")
        return self


def has_multiline_or_invalid_lines(text_df: DataFrame) -> bool:
    """Return whether any line ends inside a quoted field or is not UTF-8. If not, each line is a complete record."""
    return not text_df.where(f"({_OPENS}) OR {_FOREIGN}").isEmpty()


def scan_records(
    spark: SparkSession, path: str, only: Column | None = None, **options: str | bool
) -> CsvFiles:
    """Scan CSV files with the given text reader ``options``. ``only`` is an optional filter on file metadata."""
    configure_worker_pythonpath(spark)
    lines_df = _scan_blocks(spark, path, F.lit(True) if only is None else only, options)
    summaries_df = checkpoint(_summarize_blocks(lines_df))
    blocks_df = checkpoint(_resolve_block_states(summaries_df))
    headers_df = blocks_df.where("start = 0").withColumn(
        "cells", split_csv_line(F.expr(_text_sql("header")))
    )
    headers_sql = f"transform(cells, cell -> {unquote_sql('cell')}) AS headers"
    files_df = headers_df.selectExpr(
        "file_id", "origin", headers_sql, "n_before", "fault"
    )
    return CsvFiles(files_df, _assemble_records(lines_df, summaries_df, blocks_df))


def _scan_blocks(
    spark: SparkSession, path: str, only: Column, options: dict
) -> DataFrame:
    """Read each ``line`` as bytes, along with its file and block metadata.

    Spark derives the block size from the number of cores available at scan time. That number is pinned here so that
    every pass sees the same blocks even if executors are added or removed.
    """

    def read_lines(session: SparkSession) -> DataFrame:
        text_df = session.read.options(**options).text(path, lineSep="\n").where(only)
        return text_df.selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS block_id",
            "_metadata.file_block_start AS start",
            f"struct({', '.join(['_metadata.file_path', *map(quoted, text_df.columns[1:])])}) AS origin",
            "binary(value) AS line",
        )

    min_partitions = (
        spark.conf.get(_SPLIT_SETTING, None) or spark.sparkContext.defaultParallelism
    )
    return scan_with_settings(spark, {_SPLIT_SETTING: min_partitions}, read_lines)


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one summary row per block. Arrays are indexed by initial state: 0 outside a quoted field, 1 inside."""

    def track_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, line_batches in _group_by_block(batches):
            outside, inside, has_bad_encoding = (
                QuoteTracker(False, None if keys["start"][0].as_py() else b""),
                QuoteTracker(True),
                False,
            )
            for batch in line_batches:
                has_bad_encoding = has_bad_encoding or batch.is_foreign()
                outside.advance(batch)
                inside.advance(batch)
            header = outside.header if outside.n_records > outside.inside else None
            results = zip(
                *[
                    (tracker.inside, tracker.misquoted, tracker.n_records, tracker.tail)
                    for tracker in (outside, inside)
                ]
            )
            yield pa.record_batch(
                [
                    *keys.columns,
                    [header],
                    [has_bad_encoding],
                    [inside.lead],
                    *zip(results),
                ],
                schema=arrow_schema,
            )

    schema = StructType(
        [*lines_df.drop("line").schema, *StructType.fromDDL(_OUTCOME)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return lines_df.withColumn(
        "origin", F.expr("IF(start = 0, origin, NULL)")
    ).mapInArrow(track_quotes, schema)


def _resolve_block_states(summaries_df: DataFrame) -> DataFrame:
    """Run a prefix scan over the summaries to resolve each block's start and end quote state and its file's fault."""
    running_window = "OVER (PARTITION BY file_id ORDER BY start)"
    file_window = "OVER (PARTITION BY file_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    state_reset_sql = (
        "IF(ends_inside[0] = ends_inside[1], int(ends_inside[0]) - flips, NULL)"
    )
    fault_sql = f"""CASE
        WHEN bool_or(is_foreign) {file_window} THEN {literal(NOT_UTF8)}
        WHEN bool_or(misquoted[int(starts_open)]) {file_window} THEN {literal(MISPLACED_QUOTE)}
        WHEN last(ends_open) {file_window} THEN {literal(UNCLOSED_QUOTE)}
        WHEN first(header IS NULL) {file_window} THEN {literal(NO_HEADER)} END"""
    missing_fragment_exprs = (
        "lead IS NULL AS lead_lost",
        "transform(tails, tail -> tail IS NULL) AS tail_lost",
    )
    oversized_fragment_sql = "fault IS NULL AND (starts_open AND lead_lost OR ends_open AND tail_lost[int(starts_open)])"
    return (
        summaries_df.selectExpr("* EXCEPT (lead, tails)", *missing_fragment_exprs)
        .selectExpr(
            "*",
            f"count_if(ends_inside[0] AND NOT ends_inside[1]) {running_window} AS flips",
        )
        .selectExpr(
            "*",
            f"(nvl(last({state_reset_sql}, true) {running_window}, 0) + flips) % 2 = 1 AS ends_open",
        )
        .selectExpr(
            "*",
            f"lag(ends_open, 1, false) {running_window} AS starts_open",
            f"first(origin.file_path) {running_window} AS path",
        )
        .selectExpr("*", f"{fault_sql} AS fault")
        .selectExpr(
            "*",
            "IF(fault IS NULL, n_records[int(starts_open)] - int(start = 0), 0) AS n",
        )
        .selectExpr(
            "*",
            "sum(n) OVER (ORDER BY path, start) - n AS n_before",
            f"{oversized_fragment_sql} AS has_long_edge",
        )
        .drop(
            "ends_inside",
            "misquoted",
            "n_records",
            "lead_lost",
            "tail_lost",
            "flips",
            "path",
        )
    )


def _assemble_records(
    lines_df: DataFrame, summaries_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    columns = (
        "block_id",
        "fault IS NULL AS is_sound",
        "has_long_edge",
        "starts_open",
        "ends_open",
        "n_before",
        "n",
    )
    block_states = (
        blocks_df.selectExpr(*columns)
        .limit(MAX_BLOCKS + 1)
        .toArrow()
        .sort_by("block_id")
        .combine_chunks()
    )
    if len(block_states) > MAX_BLOCKS:
        raise ValueError(
            f"more than {MAX_BLOCKS:,} blocks of CSV; read fewer files at once"
        )
    shared_states = share(
        lines_df.sparkSession, block_states.drop_columns("has_long_edge")
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, line_batches in _group_by_block(batches):
            block_id = keys["block_id"][0].as_py()
            matches = shared_states.value.slice(
                np.searchsorted(shared_states.value["block_id"].to_numpy(), block_id), 1
            ).to_pylist()
            if not matches or matches[0].pop("block_id") != block_id:
                raise RuntimeError(
                    "the CSV files have changed since they were examined"
                )
            if matches[0].pop("is_sound"):
                yield from _pieces(keys, line_batches, **matches[0])

    raw_df = lines_df.drop("origin")
    records_df = (
        raw_df.mapInArrow(assemble_partition, _PIECE)
        .where("is_whole")
        .select("file_id", "record_no", "piece")
    )
    if pc.any(pc.and_(block_states["is_sound"], block_states["starts_open"])).as_py():
        fragments_df = _select_boundary_fragments(summaries_df, blocks_df)
        if pc.any(block_states["has_long_edge"]).as_py():
            rescan_df = raw_df.join(
                F.broadcast(blocks_df.where("has_long_edge").select("block_id")),
                "block_id",
                "left_semi",
            )
            fragments_df = fragments_df.union(
                rescan_df.mapInArrow(assemble_partition, _PIECE)
                .where("NOT is_whole")
                .drop("is_whole")
            )
        concat_expr = F.expr(
            "aggregate(sort_array(collect_list(struct(start, piece))).piece, X'', (a, b) -> a || b)"
        )
        records_df = records_df.union(
            checkpoint(fragments_df.groupBy("file_id", "record_no").agg(concat_expr))
        )
    return records_df.selectExpr(
        "file_id", "record_no", f"{_text_sql('piece')} AS record"
    )


def _select_boundary_fragments(
    summaries_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Select the first-pass fragments of records that span blocks, using each block's resolved initial state."""
    resolved_df = blocks_df.where("fault IS NULL AND NOT has_long_edge")
    lead_sql = "IF(starts_open, lead, NULL)"
    tail_sql = "IF(ends_open, tails[int(starts_open)], NULL)"
    return (
        resolved_df.join(summaries_df.select("block_id", "lead", "tails"), "block_id")
        .selectExpr(
            "file_id",
            "start",
            f"stack(2, n_before, {lead_sql}, n_before + n, {tail_sql}) AS (record_no, piece)",
        )
        .where("piece IS NOT NULL")
    )


def _pieces(
    keys: pa.RecordBatch,
    line_batches: Iterator[LineBatch],
    starts_open: bool,
    ends_open: bool,
    n_before: int,
    n: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the records of one block. The first and last may be fragments of records that span blocks."""
    partial_record_nos = [n_before] * starts_open + [n_before + n] * ends_open
    has_header = keys["start"][0].as_py() == 0
    last_record_no = n_before
    for batch in _split_at_record_boundaries(line_batches, starts_open):
        line_record_nos = last_record_no + np.cumsum(
            batch["begins"].to_numpy(zero_copy_only=False)
        )
        offsets = np.flatnonzero(np.diff(line_record_nos, prepend=-1))
        last_record_no = line_record_nos[-1]
        lines_by_record = pa.ListArray.from_arrays(
            np.append(offsets, len(batch)), batch["line"]
        )
        record_no = line_record_nos[offsets] - has_header
        columns = {
            "file_id": pa.repeat(keys["file_id"][0], len(offsets)),
            "start": pa.repeat(keys["start"][0], len(offsets)),
            "record_no": record_no,
            "is_whole": ~np.isin(record_no, partial_record_nos),
            "piece": pc.binary_join(
                lines_by_record, pa.scalar(b"", batch["line"].type)
            ),
        }
        yield pa.record_batch(columns).slice(
            int(has_header and record_no[0] == n_before)
        )


def _split_at_record_boundaries(
    line_batches: Iterator[LineBatch], inside: bool
) -> Iterator[pa.RecordBatch]:
    """Rebatch a block's lines on record boundaries, flagged by ``begins``, dropping empty lines between records."""
    buffered = []
    for batch in line_batches:
        states = batch.quote_states(inside)
        in_record = states[:-1] | ~batch.is_empty
        inside = states[-1]
        flagged = pa.record_batch({"line": batch.texts, "begins": ~states[:-1]}).filter(
            in_record
        )
        record_starts = np.flatnonzero(~states[:-1][in_record])
        if len(record_starts):
            yield from filter(
                len, [pa.concat_batches([*buffered, flagged[: record_starts[-1]]])]
            )
            buffered = []
            flagged = flagged[record_starts[-1] :]
        buffered.append(flagged)
    yield from filter(len, [pa.concat_batches(buffered)])


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[LineBatch]]]:
    """Group a partition by block, yielding one row of key columns and an iterator of line batches for each."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_ids = batch["block_id"].to_numpy()
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1),
                    len(block_ids),
                ]
            ):
                yield batch[start:end]

    for _, block_batches in groupby(
        split_by_block(), lambda batch: batch["block_id"][0].as_py()
    ):
        first_batch = next(block_batches)
        yield first_batch.drop_columns("line").take([0]), (
            LineBatch(batch["line"]) for batch in chain([first_batch], block_batches)
        )


def _text_sql(column: str) -> str:
    return rf"trim(TRAILING '\r\n' FROM string({column}))"
