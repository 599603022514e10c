"""Synthetic test data: edge-case variants of the sample tables and individual applicant records."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb

from loanloom.schema import FEATURE_DEFAULTS, FEATURE_TYPES

# Skew the tables so that one key, score or file covers a third of the rows. Some also get all-null groups.
_EDGE_CASE_SQL = {
    "raw_accounts": "SELECT * REPLACE (NULL::VARCHAR AS pay_amt6, IF(third, ' 7', bill_amt1) AS bill_amt1) FROM t",
    "cardholders": """
        SELECT * REPLACE (
            IF(split = 'train', NULL, pay_amt5) AS pay_amt5, 5e2 AS pay_amt4, IF(third, -0e0, bill_amt2) AS bill_amt2,
            IF(split = 'train', coalesce(sex, 1), NULL) AS sex)
        FROM t""",
    "scored_cohort": """
        SELECT * REPLACE (
            IF(third, 3e-2, 1 - pd_month) AS pd_month, IF(split = 'test', 0, target) AS target,
            IF(third, NULL, -risk_score) AS risk_score, IF(sex = 1 AND third, 'inf'::DOUBLE, limit_bal) AS limit_bal)
        FROM t""",
    "applications": """
        SELECT * REPLACE (
            CASE WHEN third THEN 7001 WHEN batch_id = 7010 THEN 1 ELSE batch_id END AS batch_id,
            IF(batch_id = 7020, TIMESTAMP '2026-01-01', received_at) AS received_at)
        FROM t""",
    "decision_log": """
        SELECT * REPLACE (IF(batch_id = 7002, 'nan'::DOUBLE, pd_month) AS pd_month) FROM t WHERE NOT third
        UNION ALL
        SELECT one.* FROM (SELECT * FROM t WHERE third AND scenario = 'baseline' ORDER BY 1 LIMIT 1) one, range(400)""",
    "scoring_requests": """
        SELECT * FROM t UNION ALL SELECT one.* FROM (SELECT * FROM t ORDER BY 1 LIMIT 1) one, range(40)""",
    "score_lines": """
        SELECT * REPLACE (IF(third AND line_id > 20, min(file_name) OVER (), file_name) AS file_name) FROM t
        UNION ALL VALUES (-1, 'only_header.csv', 'pd,y', false), (-2, 'no_header.csv', NULL, false)""",
    "application_lines": """
        SELECT * FROM t
        UNION ALL VALUES (-1, 'only_header.csv', 'AGE', false), (-3, 'no_header.csv', NULL, false),
            (-2, 'no_header.csv', '1,2', false)""",
    "application_outcomes": """
        SELECT * REPLACE (IF(third, min(row_id) OVER (), row_id) AS row_id, IF(month = 3, 1, defaulted) AS defaulted)
        FROM t WHERE month <> 12""",
    "batches": "SELECT * REPLACE (IF(third, 999, policy_id) AS policy_id) FROM t",
    "policy_files": "SELECT * FROM t",
    "saved_model": "SELECT * FROM t WHERE feature <> 'age'",
}
TABLE_NAMES = tuple(_EDGE_CASE_SQL)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write the edge-case variant of every table, with data skew and missing values."""
    _transform_tables(source_dir, target_dir, _EDGE_CASE_SQL)


def write_empty_tables(source_dir: str, target_dir: Path) -> None:
    """Write an empty copy of every table except the saved model, which is copied in full."""
    _transform_tables(
        source_dir,
        target_dir,
        dict.fromkeys(TABLE_NAMES, "SELECT * FROM t LIMIT 0")
        | {"saved_model": "FROM t"},
    )


def make_applicant(**overrides) -> dict:
    """Build a request record from valid defaults and the given field overrides."""
    return FEATURE_DEFAULTS | overrides


def make_accounts(row_overrides: Sequence[dict]) -> tuple[list[tuple], str]:
    """Return rows and schema for a cardholders or applications table, with one default account per set of overrides."""
    types = {
        "row_id": "bigint",
        "split": "string",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
    }
    types |= FEATURE_TYPES
    defaults = make_applicant(
        split="train", batch_id=1, received_at=datetime(2025, 1, 9)
    )
    rows = [
        tuple((defaults | {"row_id": n} | overrides)[name] for name in types)
        for n, overrides in enumerate(row_overrides)
    ]
    return rows, ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def payload(*records) -> str:
    """Build the JSON body of a scoring request."""
    return json.dumps({"applicants": list(records)})


def _transform_tables(
    source_dir: str, target_dir: Path, statements: dict[str, str]
) -> None:
    with duckdb.connect() as connection:
        for name, statement in statements.items():
            source_sql = f"SELECT *, hash(#1) % 3 = 0 AS third FROM '{source_dir}/{name}.parquet'"
            transform_sql = (
                f"WITH t AS ({source_sql}) SELECT * EXCLUDE (third) FROM ({statement})"
            )
            connection.execute(
                f"COPY ({transform_sql}) TO '{target_dir}/{name}.parquet'"
            )
