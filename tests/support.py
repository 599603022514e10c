"""Shared test helpers."""

import csv
import json
import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from pathlib import Path

import duckdb


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def read_csv(path: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files under ``path`` with the standard library CSV reader."""
    rows = []
    for part in sorted(path.rglob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json(path: Path) -> list[dict]:
    """Read the records of all JSON Lines part files under ``path``. An unquoted NaN raises ``ValueError``."""
    lines = [
        line
        for part in sorted(path.rglob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]
    return [parse_strict_json(line) for line in lines]


def parse_strict_json(text: str):
    """Parse JSON, rejecting the non-standard NaN and Infinity literals that ``json.loads`` accepts."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def quantile(values: Iterable[float], p: float) -> float:
    """Return the linearly interpolated quantile, computing its position with exact fractions."""
    sorted_values = sorted(values)
    position = (len(sorted_values) - 1) * Fraction(str(p))
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + float(position % 1) * (high - low)


def decide(score: float, approve_threshold: float, review_upper: float) -> str:
    """Classify a score as Approve, Review or Decline using two inclusive upper thresholds."""
    return (
        "Approve"
        if score <= approve_threshold
        else "Review" if score <= review_upper else "Decline"
    )


def pairwise_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute AUC by comparing the scores of every positive-negative pair, counting ties as half."""
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def _sort_key(row: tuple) -> tuple:
    exact_fields = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_fields, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
