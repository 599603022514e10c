"""Test account cleaning and stratified splitting."""

import csv
import math
from collections import Counter

import numpy as np
import pytest

from loanloom.jobs.preparation import prepare_accounts
from loanloom.operators import cleaning
from loanloom.operators.splitting import stratified_split
from loanloom.plans import preparation
from loanloom.plans.preparation_sql import COERCE_RAW_ACCOUNTS_SQL
from loanloom.schema import FEATURES, MissingColumnError
from tests.support import assert_same_rows, quantile, read_csv, run_sql


def expected_split_sizes(size: int) -> Counter:
    holdout_size = round(0.4 * size)
    return +Counter(
        train=size - holdout_size,
        test=math.ceil(holdout_size / 2),
        valid=holdout_size // 2,
    )


def assert_stratified(assignments: list[tuple[int, str]]) -> None:
    for label, size in Counter(label for label, _ in assignments).items():
        assert Counter(
            split for row_label, split in assignments if row_label == label
        ) == expected_split_sizes(size)


def test_canonicalize_columns_normalizes_header_variants(frame):
    raw_df = frame(
        [range(6)],
        "`Limit.Bal` int, PAY_0 int, pay_1 int, age int, ` AGE ` int, note int",
    )
    renamed_df = cleaning.canonicalize_columns(raw_df)
    assert renamed_df.columns == [
        "limit_bal",
        "pay_1",
        "pay_1_unused",
        "age_unused",
        "age",
        "note",
    ]


def test_fill_missing_columns_adds_defaults_and_preserves_nulls(frame):
    row = cleaning.fill_missing_columns(
        frame([(None, "kept")], "age int, note string")
    ).first()
    assert (row.age, row.note, row.limit_bal, row.sex, row.pay_3) == (
        None,
        "kept",
        50_000,
        2,
        0,
    )


@pytest.mark.parametrize(
    "columns, expected",
    [
        (["p_bad", "score", "label", "y"], ("score", "y")),
        (["ref", "last_update", "Prob Bad", "TARGET"], ("last_update", None)),
    ],
)
def test_detects_score_and_label_columns_by_name(columns, expected):
    assert cleaning.find_score_label(columns) == expected


def test_split_sizes_are_exact_including_single_row_class(spark):
    split_df = stratified_split(
        spark.range(196).selectExpr("id AS row_id", "int(sqrt(id)) AS target")
    )
    assert_stratified(split_df.select("target", "split").collect())


def test_split_is_deterministic_and_independent_of_row_order(spark):
    accounts_df = spark.range(30_000).selectExpr(
        "id AS row_id", "int(id < 6636) AS target"
    )
    baseline_rows = stratified_split(accounts_df).collect()
    assert Counter(
        (row.target, row.split) for row in baseline_rows if row.split != "train"
    ) == {
        (0, "valid"): 4_673,
        (0, "test"): 4_673,
        (1, "valid"): 1_327,
        (1, "test"): 1_327,
    }
    assert sorted(stratified_split(accounts_df.repartition(5)).collect()) == sorted(
        baseline_rows
    )
    assert sorted(stratified_split(accounts_df, seed=1).collect()) != sorted(
        baseline_rows
    )
    in_train = np.array([row.split == "train" for row in sorted(baseline_rows)])
    assert abs(np.corrcoef(in_train, np.arange(30_000))[0, 1]) < 0.03
    assert abs(np.corrcoef(in_train[1:], in_train[:-1])[0, 1]) < 0.03


def test_stratified_split_query_covers_every_cardholder(spark, awkward_tables):
    rows = preparation.stratified_split(spark, awkward_tables).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        run_sql("SELECT row_id, target FROM cardholders", awkward_tables)[1],
    )
    assert_stratified([row[1:] for row in rows])


def test_prepare_dataset_keeps_usable_rows_and_clips_outliers(spark, awkward_tables):
    usable_rows = [
        row
        for row in run_sql(COERCE_RAW_ACCOUNTS_SQL, awkward_tables)[1]
        if row[-1] == "usable"
    ]
    columns = list(zip(*usable_rows))[: len(FEATURES) + 2]
    for index in range(1, len(FEATURES) + 1):
        if values := [x for x in columns[index] if x is not None]:
            low, high = quantile(values, 0.001), quantile(values, 0.999)
            columns[index] = [
                None if x is None else min(max(x, low), high) for x in columns[index]
            ]
    rows = preparation.prepare_dataset(spark, awkward_tables).collect()
    assert_same_rows([row[:-1] for row in rows], zip(*columns))
    assert_stratified([row[-2:] for row in rows])


def test_prepare_accounts_processes_csv_and_overwrites_output_on_rerun(spark, tmp_path):
    export_path = tmp_path / "export.CSV"
    out_dir = tmp_path / "out"

    def write_export(n_accounts: int) -> None:
        # Synthetic accounts, with deliberately corrupted values in the last rows.
        lines = [["ID", "LIMIT_BAL", "Pay 0", "default.payment.next.month"]]
        lines += [[n, 1_000 * n, " -1", n % 2] for n in range(1, n_accounts + 1)]
        lines += [
            [91, "12,500", "inf", "1.0"],
            [92, "", "NA", ""],
            [93, "7", "0", "yes"],
            [94, "", "", "2"],
        ]
        with export_path.open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows(lines)

    write_export(30)
    prepare_accounts(spark, str(export_path), str(out_dir))
    write_export(19)
    rows = sorted(prepare_accounts(spark, str(export_path), str(out_dir)).collect())
    assert [row.row_id for row in rows] == list(range(1, 21))
    assert (rows[4].limit_bal, rows[4].pay_1, rows[4].age) == (5_000, -1, None)
    assert (rows[-1].limit_bal, rows[-1].pay_1, rows[-1].target) == (None, None, 1)
    assert (
        spark.read.parquet(str(out_dir / "dataset.parquet" / "split=train")).count()
        == 12
    )
    quarantined_df = spark.read.parquet(str(out_dir / "quarantine.parquet")).select(
        "ID", "target"
    )
    assert sorted(quarantined_df.collect()) == [("93", "yes"), ("94", "2")]
    assert [line["column"] for line in read_csv(out_dir / "schema.csv")] == [
        "row_id",
        *FEATURES,
        "target",
        "split",
    ]
    assert sum(int(line["n"]) for line in read_csv(out_dir / "split_audit.csv")) == 20


def test_prepare_accounts_requires_input_file_and_label_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        prepare_accounts(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))
    (tmp_path / "unlabelled.csv").write_text("row_id,age\n1,30\n")
    with pytest.raises(MissingColumnError, match="target"):
        prepare_accounts(spark, str(tmp_path / "unlabelled.csv"), str(tmp_path / "out"))
