"""Tests comparing multiline CSV parsing with Python's csv module. All files are synthetic; some are malformed."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.jobs.batches import apply_policy
from loanloom.jobs.preparation import ingest_files, prepare_accounts
from loanloom.sources import csv_records
from loanloom.sources.csv_lines import MAX_EDGE_BYTES, LineBatch, QuoteTracker
from loanloom.sources.csv_records import CorruptFileError
from loanloom.sources.readers import scan_csv, scan_table, table_path
from loanloom.sources.writers import write_csv

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "#",
    "é確",
    "word",
    '",',
    ',"',
    '"\n"',
]


@pytest.fixture
def small_blocks(setting) -> None:
    setting("spark.sql.files.maxPartitionBytes", "1500")
    setting("spark.sql.files.openCostInBytes", "10")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


def to_csv_bytes(rows: list[list[str]], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def make_random_rows(seed: int, n_rows: int) -> list[list[str]]:
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(n_rows)
    ]


def test_preserves_records_and_order_across_block_and_batch_boundaries(
    spark, small_blocks, setting, tmp_path
):
    input_dir = tmp_path / "table.csv"
    header = ["a", "two\nlines", "c.d"]
    input_dir.mkdir()
    rows_by_file = [make_random_rows(seed, 200) for seed in range(4)]
    rows_by_file[0][100][1] = "a note over several blocks\n" * 200
    (input_dir / "0.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes([header, *rows_by_file[0]])
    )
    (input_dir / "1.csv").write_bytes(
        to_csv_bytes([[], header, [], *rows_by_file[1], []], "\r\n")
    )
    (input_dir / "2.csv").write_bytes(
        to_csv_bytes([header, *rows_by_file[2]], "\r")[:-1]
    )
    (input_dir / "3.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([header, *rows_by_file[3]]))
    )
    (input_dir / "4.csv").write_bytes(to_csv_bytes([header]))

    df = scan_csv(spark, str(input_dir), number_as="row_id")
    # Simulate the change in block size caused by executor loss.
    setting("spark.sql.files.maxPartitionBytes", "4000")
    actual = sorted(
        df.select("*", F.spark_partition_id()).collect(), key=lambda row: row.row_id
    )
    assert df.columns == [*header, "row_id"] and df.sparkSession is spark
    expected = [
        (*[field or None for field in row], n)
        for n, row in enumerate(sum(rows_by_file, []), 1)
    ]
    assert [row[:4] for row in actual] == expected
    assert len({row[4] for row in actual[:200]}) > 3


def test_reads_records_in_single_scan_without_shuffle(
    spark, small_blocks, setting, capsys, tmp_path
):
    setting("spark.sql.maxPlanStringLength", "1000000")
    (tmp_path / "notes.csv").write_bytes(
        to_csv_bytes([["note"], *[["a\nb\nc\nd\ne"]] * 1_000])
    )
    scan_csv(spark, str(tmp_path / "notes.csv"), number_as="row_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_records_spanning_blocks_need_no_extra_scan(
    spark, small_blocks, monkeypatch, tmp_path
):
    lines_read = spark.sparkContext.accumulator(0)
    original_scan = csv_records._scan_blocks

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    def scan_and_count(*args):
        lines_df = original_scan(*args)
        return lines_df.mapInArrow(count_lines, lines_df.schema)

    monkeypatch.setattr(csv_records, "_scan_blocks", scan_and_count)
    (tmp_path / "notes.csv").write_bytes(
        to_csv_bytes([["note"], *[["a\nb\nc\nd\nef"]] * 400])
    )
    assert (
        scan_csv(spark, str(tmp_path / "notes.csv")).collect()
        == [("a\nb\nc\nd\nef",)] * 400
    )
    assert lines_read.value == 2 * (1 + 5 * 400)


def test_preserves_records_longer_than_max_edge_bytes(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", str(2 * MAX_EDGE_BYTES))
    line = 'a "long" note, ' * 60 + "\n"
    lengths = [3 * MAX_EDGE_BYTES, *[5_000] * 300, 7 * MAX_EDGE_BYTES, 5_000]
    rows = [
        (str(n), f"{line * (length // len(line))}{n}")
        for n, length in enumerate(lengths)
    ]
    (tmp_path / "notes.csv").write_bytes(to_csv_bytes([["id", "note"], *rows]))
    actual = scan_csv(spark, str(tmp_path / "notes.csv"), number_as="row_id").collect()
    assert [row[:2] for row in sorted(actual, key=lambda row: row.row_id)] == rows


@settings(deadline=None)
@given(st.integers(0, 10_000), st.sampled_from(["\n", "\r\n", "\r"]), st.integers(1, 9))
def test_quote_tracker_is_independent_of_batch_size(seed, line_terminator, batch_size):
    rows = make_random_rows(seed, 12)
    lines = pa.array(to_csv_bytes(rows, line_terminator).split(b"\n"))
    tracker = QuoteTracker(inside=False, header=b"")
    for offset in range(0, len(lines), batch_size):
        tracker.advance(LineBatch(lines.slice(offset, batch_size)))
    assert (tracker.n_records, tracker.inside, tracker.misquoted, tracker.lead) == (
        len(rows),
        False,
        False,
        b"",
    )
    assert [
        next(csv.reader([record.decode()])) for record in (tracker.header, tracker.tail)
    ] == [rows[0], rows[-1]]


@pytest.mark.parametrize("later_note", ["", '"paid"', '"two\nlines"', '",odd"'])
def test_unclosed_quote_raises_error_with_file_name(
    spark, small_blocks, tmp_path, later_note
):
    input_dir = tmp_path / "table.csv"
    input_dir.mkdir()
    notes = {10: '"call back', 700: later_note}
    (input_dir / "sound.csv").write_text("id,note\n1,\n")
    (input_dir / "torn.csv").write_text(
        "id,note\n" + "".join(f"{n},{notes.get(n, '')}\n" for n in range(900))
    )
    with pytest.raises(CorruptFileError, match="torn.csv.*quote"):
        scan_table(spark, str(input_dir))


def test_jobs_write_no_output_for_corrupt_file(spark, small_tables, tmp_path):
    (tmp_path / "torn.csv").write_text('age,target,notes\n30,1,"open\n40,0,\n')
    path = str(tmp_path / "torn.csv")
    output_dir = tmp_path / "out"
    for job, extra_args in {
        apply_policy: [table_path(small_tables, "saved_model")],
        prepare_accounts: [],
    }.items():
        with pytest.raises(CorruptFileError, match="torn.csv"):
            job(spark, path, *extra_args, str(output_dir))
    assert not output_dir.exists()


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, note):
    (tmp_path / "table.csv").write_text(f'id,note\n1,5" disk\n2,{note}\n3,\n')
    actual = scan_table(spark, str(tmp_path / "table.csv")).collect()
    assert actual == [("1", '5" disk'), ("2", note.strip('"')), ("3", None)]


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_partitioned_output_round_trips_in_full_and_by_partition(
    spark, frame, tmp_path, note
):
    rows = [(note, "train"), ("x", "valid")]
    path = str(tmp_path / "table.csv")
    write_csv(frame(rows, "note string, split string"), path, ["split"])
    assert sorted(scan_table(spark, path).select("note", "split").collect()) == rows
    assert scan_table(spark, f"{path}/split=train").collect() == rows[:1]


def test_ingests_multiline_records_from_files_with_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('notes,AGE\n"first\n99,second",31\n,32\n')
    (tmp_path / "in" / "b.csv").write_text("age\n33\n")
    df = ingest_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).select(
        "line_id", "file_name", "age"
    )
    assert sorted(df.collect()) == [
        (2, "a.csv", 31),
        (3, "a.csv", 32),
        (5, "b.csv", 33),
    ]
