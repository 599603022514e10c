"""Tests for column type inference, using synthetic files with deliberately corrupted values."""

import pytest

from loanloom.jobs.preparation import read_typed_file, type_files
from loanloom.operators.column_types import with_inferred_types
from loanloom.sources.readers import scan_csv, scan_typed
from tests.support import read_csv


def test_infers_numeric_type_when_nine_in_ten_values_parse(frame):
    columns = {
        "whole": ([" 2.0", "5e+04", *["1"] * 7, "NA", "  "], "bigint"),
        "outvoted": ([*["1"] * 8, "NA", "", None], "string"),
        "fraction": ([*["1"] * 10, "0.5"], "double"),
        "huge": ([*["1"] * 10, str(2**53)], "double"),
        "endless": ([*["1"] * 9, "inf", "1e999"], "string"),
        "blank": ([""] * 11, "string"),
    }
    raw_df = frame(
        list(zip(*[values for values, _ in columns.values()])),
        " string, ".join(columns) + " string",
    )
    typed_df = with_inferred_types(raw_df)
    assert dict(typed_df.dtypes) == {
        name: dtype for name, (_, dtype) in columns.items()
    }
    assert [row.whole for row in typed_df.collect()] == [
        2,
        50_000,
        *[1] * 7,
        None,
        None,
    ]


def test_infers_types_of_unknown_columns_only_when_enabled(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("age,net.income,town\n" + "30,1.5,Ulm\n" * 9 + 'NA,"12,500",7\n')
    assert [
        dtype for _, dtype in scan_csv(spark, str(path), infer_types=True).dtypes
    ] == ["bigint", "double", "string"]
    assert scan_typed(spark, str(path), infer_types=True).collect()[-2:] == [
        (30.0, 1.5, "Ulm"),
        (None, None, "7"),
    ]
    assert scan_typed(spark, str(path)).first() == (30.0, "1.5", "Ulm")


def test_each_file_round_trips_with_its_inferred_schema(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("x,x,note\n" + '1,0.5,"a, b"\n' * 9 + "NA\n")
    (input_dir / "b.csv").write_text("name,x\nAda,2.0,surplus\n")
    for _ in range(2):
        type_files(spark, str(input_dir), str(output_dir))
    first_df, second_df = (
        read_typed_file(spark, str(output_dir), name) for name in ("a.csv", "b.csv")
    )
    assert first_df.dtypes[1:] == [("x", "bigint"), ("x", "double"), ("note", "string")]
    assert [row[1:] for row in sorted(first_df.collect())] == [(1, 0.5, "a, b")] * 9 + [
        (None, None, None)
    ]
    assert second_df.dtypes[1:] == [
        ("name", "string"),
        ("x", "bigint"),
    ] and second_df.first()[1:] == ("Ada", 2)
    manifest = [
        (record["header"], record["inferred_type"])
        for record in read_csv(output_dir / "column_types.csv")
    ]
    assert manifest == first_df.dtypes[1:] + second_df.dtypes[1:]
    with pytest.raises(FileNotFoundError, match="c.csv"):
        read_typed_file(spark, str(output_dir), "c.csv")
