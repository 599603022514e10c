"""Tests for loading directories with mixed schemas and file formats. All files are synthetic; some are corrupt."""

import gzip
import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.jobs.batches import apply_policy
from loanloom.jobs.preparation import load_deliveries, prepare_accounts
from loanloom.sources import csv_records, deliveries, parquet_layouts, probing
from loanloom.sources.csv_records import CorruptFileError
from loanloom.sources.readers import scan_table, table_path
from tests.support import read_csv


def write(path: Path, **columns: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_merges_schemas_across_files_in_directory(spark, tmp_path):
    input_dir = tmp_path / "table.parquet"
    write(input_dir / "a.parquet", id=[1])
    write(input_dir / "b.parquet", id=[2], age=[30], code=[7])
    assert sorted(scan_table(spark, str(input_dir)).collect()) == [
        (1, None, None),
        (2, 30, 7),
    ]
    write(input_dir / "c [1], 5%.parquet", ID=[3], age=[40.5], code=["x"])
    actual_df = scan_table(spark, str(input_dir), number_as="row_id").select(
        "row_id", "id", "age", "code"
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, None, None),
        (2, 2, 30.0, "7"),
        (3, 3, 40.5, "x"),
    ]


def test_reads_footers_in_tasks_and_falls_back_to_threads_on_failure(
    spark, monkeypatch, tmp_path
):
    layouts = [{"age": [30]}, {"age": [30.5]}, {"Age": [31], "code": ["x"]}]
    for n in range(12):
        write(tmp_path / f"{n} [a+b], 5%.parquet", **layouts[n % 3])
    (tmp_path / "false.parquet").write_text("age\n20\n")
    files = sorted(f"file:{path}" for path in tmp_path.iterdir())
    fallback_files = []
    original_read_schemas = parquet_layouts._schemas_by_threads

    def read_schemas_spy(session, remaining_files):
        fallback_files.extend(remaining_files)
        return original_read_schemas(session, remaining_files)

    monkeypatch.setattr(parquet_layouts, "_schemas_by_threads", read_schemas_spy)
    monkeypatch.setattr(parquet_layouts, "FOOTERS_PER_TASK", 5)
    scans, corrupt_files = parquet_layouts.scan_layouts(spark, files)
    assert sorted(scan.collect() for scan in scans) == [
        [(30,)] * 4,
        [(30.5,)] * 4,
        [(31, "x")] * 4,
    ]
    assert fallback_files == corrupt_files == files[-1:]


def test_schema_digest_is_none_for_filesystem_unsupported_by_arrow(tmp_path):
    write(tmp_path / "a.parquet", age=[30])
    assert parquet_layouts._schema_digest(f"file:{tmp_path}/a.parquet")
    assert parquet_layouts._schema_digest(f"unknown://host{tmp_path}/a.parquet") is None


def test_applies_defaults_only_to_files_missing_the_column(
    spark, small_tables, tmp_path
):
    input_dir = tmp_path / "new.parquet"
    write(input_dir / "batch_id=1" / "a.parquet", row_id=[1], age=[20])
    write(
        input_dir / "batch_id=1" / "b.parquet",
        row_id=[2, 3],
        age=[None, 50],
        pay_1=[2, None],
    )
    write(input_dir / "batch_id=2" / "c.parquet", row_id=[4], PAY_0=["-1"])
    job_args = (
        str(input_dir),
        table_path(small_tables, "saved_model"),
        str(tmp_path / "out"),
    )
    decisions_df = apply_policy(spark, *job_args).select(
        "row_id", "batch_id", "age", "pay_1"
    )
    assert sorted(decisions_df.collect()) == [
        (1, 1, 20, 0),
        (2, 1, None, 2),
        (3, 1, 50, None),
        (4, 2, 35, -1),
    ]
    (input_dir / "batch_id=2" / "cut.parquet").write_bytes(
        (input_dir / "batch_id=2" / "c.parquet").read_bytes()[:-9]
    )
    with pytest.raises(CorruptFileError, match="cut.parquet"):
        apply_policy(spark, *job_args)


def test_prepares_mixed_schema_export_and_reads_split_by_partition_path(
    spark, tmp_path
):
    write(
        tmp_path / "export.parquet" / "a.parquet",
        PAY_0=[2] * 10,
        default_payment_next_month=[1] * 10,
    )
    write(tmp_path / "export.parquet" / "b.parquet", pay_1=[-1.0] * 10, target=[0] * 10)
    prepare_accounts(spark, str(tmp_path / "export.parquet"), str(tmp_path))
    train_df = scan_table(spark, f"{tmp_path}/dataset.parquet/split=train")
    assert (
        sorted(train_df.select("pay_1", "target", "split").collect())
        == [(-1, 0, "train")] * 6 + [(2, 1, "train")] * 6
    )
    assert all("split=train" in file for file in train_df.inputFiles())


def test_loads_or_rejects_each_file_independently(spark, tmp_path):
    input_dir = tmp_path / "in take"
    output_dir = tmp_path / "out"
    long_id = 2**53 + 1
    received_at = datetime(2025, 1, 2, 12)
    write(
        input_dir / "bank" / "a+b.PQ",
        row_id=[1, 2],
        Age=[30.0, None],
        limit_bal=[math.inf, 5.0],
        branch=["x", None],
    )
    write(input_dir / "other.parquet", weather=["fair"])
    write(
        input_dir / "nanos.parquet",
        age=[1],
        received_at=pa.array([1], pa.timestamp("ns")),
    )
    files = {
        "notes.CSV": f'Row ID,PAY_0,notes,zip,zip,received_at\r\n{long_id},2.0,"a,""b""\r\n c",1,007,{received_at}\r\n4,NA,""',
        "open.csv": 'row_id,age,notes\n5,20,\n6,21,"open\n7,22,\n',
        "torn.csv": 'row_id,age,notes\n8,21,"open\n9,22,"next"\n',
        "bare.csv": "age\n",
        "empty.csv": "",
        "blank.csv": "\n\n",
        "other.csv": "weather\nfair\n",
        "false.parquet": "row_id,age\n10,20\n",
        "book.xlsx": "?",
    }
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())

    rows = sorted(
        load_deliveries(spark, str(input_dir), str(output_dir)).collect(),
        key=lambda row: row.row_id,
    )
    assert [
        (r.row_id, r.file_name, r.age, r.pay_1, r.limit_bal, r.notes, r.n_defaulted)
        for r in rows
    ] == [
        (1, "bank/a+b.PQ", 30, 0, None, None, 21),
        (2, "bank/a+b.PQ", None, 0, 5, None, 21),
        (4, "notes.CSV", 35, None, 50_000, None, 22),
        (long_id, "notes.CSV", 35, 2, 50_000, 'a,"b"\r\n c', 22),
    ]
    assert [json.loads(row.other_cells) for row in rows[::3]] == [
        {"branch": "x"},
        {"zip": "007"},
    ]
    assert [row.received_at for row in rows[2:]] == [None, received_at]
    assert {
        record["file_name"]: record["reason"]
        for record in read_csv(output_dir / "rejected_files.csv")
    } == {
        "open.csv": csv_records.UNCLOSED_QUOTE,
        "torn.csv": csv_records.MISPLACED_QUOTE,
        **dict.fromkeys(["empty.csv", "blank.csv"], csv_records.NO_HEADER),
        **dict.fromkeys(["other.csv", "other.parquet"], deliveries.NO_FEATURES),
        **dict.fromkeys(["false.parquet", "nanos.parquet"], deliveries.DAMAGED_PARQUET),
        "book.xlsx": deliveries.UNKNOWN_FORMAT,
    }

    assert (
        load_deliveries(
            spark, str(input_dir / "bank" / "a+b.PQ"), str(output_dir)
        ).count()
        == 2
    )
    assert read_csv(output_dir / "rejected_files.csv") == []
    with pytest.raises(CorruptFileError, match="open.csv.*quoted cell"):
        load_deliveries(spark, str(input_dir / "open.csv"), str(output_dir))


def test_rejects_files_that_fail_mid_read_or_are_not_utf8(spark, tmp_path):
    input_dir = tmp_path / "in"
    text = "age,notes\n" + "".join(f"{n},geprüft\n" for n in range(5_000))
    write(input_dir / "sound.parquet", age=[30])
    write(input_dir / "bad page.parquet", age=[31])
    valid_bytes = (input_dir / "bad page.parquet").read_bytes()
    (input_dir / "bad page.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 30 + valid_bytes[34:]
    )
    (input_dir / "cut.csv.gz").write_bytes(gzip.compress(text.encode())[:-2_000])
    for encoding in ("latin-1", "utf-16-le"):
        (input_dir / f"{encoding}.csv").write_bytes(text.encode(encoding))

    assert load_deliveries(spark, str(input_dir), str(tmp_path / "out")).select(
        "age"
    ).collect() == [(30,)]
    assert {
        record["file_name"]: record["reason"]
        for record in read_csv(tmp_path / "out" / "rejected_files.csv")
    } == {
        **dict.fromkeys(["bad page.parquet", "cut.csv.gz"], deliveries.UNREADABLE),
        **dict.fromkeys(["latin-1.csv", "utf-16-le.csv"], csv_records.NOT_UTF8),
    }
    with pytest.raises(CorruptFileError, match="latin-1.csv.*UTF-8"):
        scan_table(spark, str(input_dir / "latin-1.csv"))
    with pytest.raises(ValueError, match="own output"):
        load_deliveries(spark, str(input_dir), str(input_dir / "out"))


def write_gzipped(directory: Path, n_sound: int, n_cut: int) -> None:
    valid_bytes = gzip.compress(b"age\n30\n")
    for n in range(n_sound + n_cut):
        (directory / f"{n}.csv.gz").write_bytes(
            valid_bytes if n < n_sound else valid_bytes[:-12]
        )


def test_load_retries_once_regardless_of_unreadable_file_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(probing, "FILES_PER_GROUP", 4)
    monkeypatch.setattr(probing, "GROUPS_AT_ONCE", 3)
    write_gzipped(tmp_path, n_sound=3, n_cut=12)
    attempts = []
    original_scan = deliveries.scan_deliveries

    def scan_spy(*args):
        attempts.append(args)
        return original_scan(*args)

    monkeypatch.setattr(deliveries, "scan_deliveries", scan_spy)
    loaded, rejected = deliveries.run_with_deliveries(
        spark, str(tmp_path), lambda dfs: [df.collect() for df in dfs]
    )
    assert sorted((row.file_name, row.age) for row in loaded) == [
        (f"{n}.csv.gz", 30) for n in range(3)
    ]
    assert (
        dict(rejected) == {f"{n}.csv.gz": deliveries.UNREADABLE for n in range(3, 15)}
        and len(attempts) == 2
    )


def test_widespread_read_failures_raise_instead_of_rejecting_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(probing, "PLAUSIBLE_FAILURES", 2)
    write_gzipped(tmp_path, n_sound=1, n_cut=3)
    with pytest.raises(probing.READ_ERRORS, match="FAILED_READ_FILE"):
        probing.find_unreadable(spark, [f"file:{path}" for path in tmp_path.iterdir()])
