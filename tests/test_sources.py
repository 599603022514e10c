"""Test readers, writers, the shared staging directory and KeyedTable."""

import gzip
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom import session
from loanloom.jobs.preparation import ingest_files
from loanloom.sources import keyed_table
from loanloom.sources.files import exists, read_text, write_text
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.readers import fingerprint, scan_lines, scan_table, scan_typed
from loanloom.sources.writers import write_json_report, write_table
from loanloom.staging import ScratchDir, store
from tests.support import read_csv, read_json


@pytest.mark.parametrize(
    "name", ["table.csv", "table.CSV", "table.parquet", "table.Pq"]
)
def test_table_write_read_round_trip(spark, frame, tmp_path, name):
    notes = ['a, "b"\r\nc\\', "  padded ", "確認済み " * 2_000, None]
    rows = [
        (n, 0.1 + n / 3, datetime(2025, 1, 2, 3, 4, 5, 678901), "007", note)
        for n, note in enumerate(notes)
    ]
    schema = "row_id bigint, pd_month double, received_at timestamp_ntz, `branch.code` string, notes string"
    write_table(frame(rows, schema), str(tmp_path / name))
    assert sorted(map(tuple, scan_typed(spark, str(tmp_path / name)).collect())) == rows


def test_writers_produce_standard_csv_and_json(frame, tmp_path):
    df = frame([('say "hi",\nbye', None)], "note string, mean double")
    write_table(df, str(tmp_path / "table.csv"))
    write_json_report(df, str(tmp_path / "report.json"))
    assert read_csv(tmp_path / "table.csv") == [{"note": 'say "hi",\nbye', "mean": ""}]
    assert read_json(tmp_path / "report.json") == [
        {"note": 'say "hi",\nbye', "mean": None}
    ]


def test_write_table_only_overwrites_previous_output(frame, tmp_path):
    df = frame([(1,)], "x int")
    output_dir = tmp_path / "odd [name], {1}"
    for _ in range(2):
        write_table(df, str(output_dir / "own.csv"))
    (output_dir / "own.csv" / "notes.txt").write_text("keep")
    (output_dir / "plain.csv").write_text("keep")
    for name in ("own.csv", "plain.csv"):
        with pytest.raises(FileExistsError):
            write_table(df, str(output_dir / name))
    assert (
        (output_dir / "own.csv" / "notes.txt").read_text()
        == (output_dir / "plain.csv").read_text()
        == "keep"
    )


def test_scan_table_reads_first_existing_path_and_infers_format_from_suffix(
    spark, tmp_path
):
    (tmp_path / "second.csv").write_text("AGE,,age\n1,2,3\n")
    (tmp_path / "book.xlsx").write_text("")
    assert (
        scan_table(spark, str(tmp_path / "first.parquet"), str(tmp_path / "second.csv"))
        .first()
        .age
        == "3"
    )
    with pytest.raises(FileNotFoundError):
        scan_table(spark, str(tmp_path / "first.parquet"))
    with pytest.raises(ValueError, match="suffix"):
        scan_table(spark, str(tmp_path / "book.xlsx"))


def test_scan_table_rejects_mismatched_csv_headers(spark, tmp_path):
    table_dir = tmp_path / "table.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("age,sex\n30,1\n")
    (table_dir / "b.csv").write_text("sex,age\n1,30\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_table(spark, str(table_dir)).collect()


def test_scan_lines_preserves_order_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.files.openCostInBytes", "10")
    files = {
        "big file+1.csv": [f"line {n}" for n in range(2_000)],
        "a.CSV": ["x", "", "y"],
        "b.csv": ["z"],
    }
    for name, lines in {**files, "ignored.txt": ["no"]}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    actual = {}
    for _, name, line in sorted(scan_lines(spark, str(tmp_path)).collect()):
        actual.setdefault(name, []).append(line)
    assert actual == files


def test_reads_compressed_and_nested_files_and_logs_unsupported_files(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "in take"
    (input_dir / "sub dir").mkdir(parents=True)
    (input_dir / "a.csv").write_text("one\n")
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(b"two\n"))
    (input_dir / "sub dir" / "a.csv").write_text("three\n")
    (input_dir / "book.xlsx").write_text("four\n")
    actual = (
        scan_lines(spark, str(input_dir)).select("file_name", "line_text").collect()
    )
    assert sorted(actual) == [
        ("a.csv", "one"),
        ("b.csv.gz", "two"),
        ("sub dir/a.csv", "three"),
    ]
    assert "1 file(s)" in caplog.text and "book.xlsx" in caplog.text
    assert scan_lines(spark, str(input_dir / "a.csv")).collect() == [
        (1, "a.csv", "one")
    ]
    assert scan_table(spark, str(input_dir / "b.csv.gz")).columns == ["two"]


@pytest.mark.parametrize("note", ['a, "b"', "two\nlines"])
def test_large_csv_is_partitioned_with_row_ids_in_file_order(
    spark, setting, tmp_path, note
):
    setting("spark.sql.files.maxPartitionBytes", "5000")
    quoted_note = '"' + note.replace('"', '""') + '"'
    (tmp_path / "export.csv").write_text(
        "id,note\n" + "".join(f"{n},{quoted_note}\n" for n in range(1, 2_001))
    )
    df = scan_table(spark, str(tmp_path / "export.csv"), number_as="row_id")
    actual = df.select("row_id", "id", "note", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == [
        (n, str(n), note) for n in range(1, 2_001)
    ]
    assert len({row[3] for row in actual}) > 3


def test_scan_table_does_not_modify_session_config(spark, small_tables):
    isolated_spark = spark.newSession()
    isolated_spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = isolated_spark.conf.getAll
    scan_table(isolated_spark, f"{small_tables}/batches.parquet")
    assert isolated_spark.conf.getAll == original_conf


def test_ingest_parses_each_file_with_its_own_header(spark, tmp_path):
    # Synthetic application files with deliberately corrupted values.
    input_dir = tmp_path / "intake"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'Applicant-ID,"Limit, Bal",PAY_0,pay_1\r\n" x,1 ","9",2,3\r\n,NA\r\n',
        "utf-8-sig",
    )
    (input_dir / "b.csv").write_text("AGE, age \n\n20,21,surplus\n")
    df = ingest_files(spark, str(input_dir), str(tmp_path / "out")).orderBy("line_id")
    assert df.select(
        "applicant_id", "limit_bal", "pay_1", "age", "n_defaulted"
    ).collect() == [
        (" x,1 ", 9, 2, 35, 21),
        (None, None, None, 35, 21),
        (None, 50_000, 0, 21, 22),
    ]


def test_control_file_round_trips_and_overwrite_changes_fingerprint(spark, tmp_path):
    path = str(tmp_path / "state.txt")
    assert read_text(spark, path) is None
    write_text(spark, path, "fertig – 1")
    before = fingerprint(spark, str(tmp_path))
    assert (read_text(spark, path), fingerprint(spark, str(tmp_path))) == (
        "fertig – 1",
        before,
    )
    write_text(spark, path, "")
    assert (read_text(spark, path), fingerprint(spark, str(tmp_path)) != before) == (
        "",
        True,
    )


def test_cluster_requires_configured_shared_directory():
    def make_cluster_session(shared_dir: str | None) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={session.CHECKPOINT_SETTING: shared_dir}
        )

    assert session.new_staging_path(
        make_cluster_session("hdfs://shared/"), "job"
    ).startswith("hdfs://shared/loanloom/job-")
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(make_cluster_session(None))


def test_defaults_do_not_override_session_config(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    assert (
        session.set_defaults(
            isolated_spark, {"spark.sql.codegen.hugeMethodLimit": "8000"}
        )
        == []
    )
    assert isolated_spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.fixture
def table(tmp_path) -> KeyedTable:
    def get_latest_versions(df):
        return df.groupBy("id").agg(F.max("version").alias("version"))

    return KeyedTable(str(tmp_path), "id bigint, version int", get_latest_versions)


def count_rows_written(action, output_dir) -> int:
    existing_files = set(output_dir.rglob("part-*"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(output_dir.rglob("part-*")) - existing_files
    )


def test_merge_writes_only_changed_rows(spark, table, tmp_path):
    assert table.read(spark).collect() == []
    table.merge(spark.range(100_000).selectExpr("id", "1 AS version"))
    assert (
        count_rows_written(
            lambda: table.merge(spark.range(100).selectExpr("id", "2 AS version")),
            tmp_path,
        )
        == 100
    )
    table.merge(spark.range(0).selectExpr("id", "9 AS version"))
    versions_df = (
        table.read(spark)
        .groupBy("version")
        .agg(F.count_distinct("id"), F.count("*"), F.min("id"))
    )
    assert sorted(versions_df.collect()) == [(1, 99_900, 99_900, 100), (2, 100, 100, 0)]


def test_small_merges_are_compacted_without_rewriting_large_segment(
    spark, table, tmp_path
):
    table.merge(spark.range(1_000).selectExpr("id", "0 AS version"))
    for version in range(1, 13):
        updates_df = spark.range(version, version + 5).selectExpr(
            "id", f"{version} AS version"
        )
        assert count_rows_written(lambda: table.merge(updates_df), tmp_path) < 30
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) <= 5
    assert sorted(table.read(spark).collect()) == [
        (n, min(n, 12) if n < 17 else 0) for n in range(1_000)
    ]


def test_interrupted_merge_does_not_lose_data(spark, table, monkeypatch):
    table.merge(spark.range(40).selectExpr("id", "1 AS version"))
    updates_df = spark.range(30, 50).selectExpr("id", "2 AS version")

    def fail_after_partial_write(spark, path, text):
        write_text(spark, path, text[:20])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "write_text", fail_after_partial_write)
        table.merge(updates_df)
    assert sorted(table.read(spark).collect()) == [(n, 1) for n in range(40)]
    table.merge(updates_df)
    assert sorted(table.read(spark).collect()) == [
        (n, 1 if n < 30 else 2) for n in range(50)
    ]


def test_merge_preserves_all_rows_with_arbitrary_bucket_count(spark, table, tmp_path):
    bucketed_df = spark.range(40).selectExpr("id", "1 AS version", "id % 7 AS bucket")
    bucketed_df.write.partitionBy("bucket").parquet(str(tmp_path / "rows"))
    table.merge(spark.range(5).selectExpr("id", "2 AS version"))
    assert sorted(table.read(spark).collect()) == [
        (n, 2 if n < 5 else 1) for n in range(40)
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchDir(spark, "test") as scratch:
        scratch_df = scratch.store(spark.range(3))
        scratch_files = scratch_df.inputFiles()
        stored_df = store(scratch_df, "test")
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    assert sorted(stored_df.collect()) == [(0,), (1,), (2,)]
