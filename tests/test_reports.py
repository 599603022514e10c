"""Test audits and reports on small synthetic tables against hand-calculated expected values."""

import math
from datetime import date, datetime

import pytest

from loanloom.jobs.reports import report_booked_fairness
from loanloom.plans import discover_queries
from loanloom.schema import FEATURES, MissingColumnError
from tests.support import assert_same_rows, read_csv, read_json
from tests.tables import make_accounts

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
DECISION_LOG_SCHEMA = (
    "entry_id bigint, row_id bigint, batch_id bigint, scenario string, decided_at timestamp_ntz, sex int, "
    "pd_month double, decision string, limit_granted double"
)
REPORTS_SCHEMA = (
    "report_id bigint, row_id bigint, month int, defaulted int, balance double"
)
EARLY = datetime(2025, 1, 5)
LATE = datetime(2025, 1, 20)


@pytest.fixture
def query(spark, tables):
    return lambda name, **input_tables: discover_queries()[name](
        spark, tables(**input_tables)
    )


@pytest.fixture
def booked() -> dict:
    """Return the decision log and outcome reports for four accounts.

    Account 1 defaults in month 2 and recovers, account 2 has its default reversed by a correction,
    account 3 has no report within the first 12 months, and account 4's latest decision is a decline.
    """
    log = [
        (1, 1, 7, "baseline", EARLY, 1, 1.5, "APPROVE", 1000.0),
        (2, 2, 7, "baseline", EARLY, 2, math.nan, "Approve", -5.0),
        (3, 3, 7, "baseline", EARLY, 2, 1.0, "Approve", 9000.0),
        (5, 4, 7, "baseline", EARLY, None, 0.0, "Approve", 1.0),
        (4, 4, 7, "baseline", LATE, None, 0.0, "Decline", 0.0),
    ]
    reports = [
        (1, 1, 2, 1, 200.0),
        (2, 1, 3, 1, 900.0),
        (3, 1, 4, 0, 0.0),
        (4, 2, 3, 1, 50.0),
        (5, 2, 3, 0, 50.0),
    ]
    reports += [
        (6, 2, 5, 1, 1.0),
        (7, 2, 5, None, 1.0),
        (8, 3, 13, 1, 1.0),
        (9, 4, 1, 1, 1.0),
    ]
    return {
        "decision_log": (log * 2, DECISION_LOG_SCHEMA),
        "application_outcomes": (reports * 2, REPORTS_SCHEMA),
    }


def test_booked_outcomes(query, booked):
    expected = (7, "baseline", 3, 2, 1, 0.5, 0.5, 1000.0, 340.0, 170.0, 0.5)
    assert_same_rows(query("booked_outcomes", **booked).collect(), [expected])


def test_vintage_curves_censor_accounts_after_last_report(query, booked):
    at_risk = [2, 2, 1] + [0] * 9
    defaulted = [0, 1] + [0] * 10
    rates = [0.0, 0.5, 0.5] + [None] * 9
    expected = [
        (date(2025, 1, 1), n, 2, *row, 0.5)
        for n, row in enumerate(zip(at_risk, defaulted, rates), 1)
    ]
    assert_same_rows(query("vintage_default_curves", **booked).collect(), expected)


def test_booked_fairness_report_writes_summary_and_group_files(
    spark, tables, booked, tmp_path
):
    tables_dir = tables(**booked)
    log_path, reports_path = (f"{tables_dir}/{name}.parquet" for name in booked)
    report_booked_fairness(spark, log_path, reports_path, str(tmp_path))
    (summary,) = read_json(tmp_path / "booked_fairness_summary.json")
    assert [
        summary["overall"][name] for name in ("approval_rate", "approved_bad_rate")
    ] == [0.75, 0.5]
    assert list(summary["group_reports"]) == ["sex"]
    groups = read_csv(tmp_path / "booked_fairness_groups.csv" / "dimension=sex")
    rates = [(line["approved_bad_rate"], line["expected_loss_rate"]) for line in groups]
    assert rates == [("1.0", "0.34"), ("0.0", "0.17")]
    with pytest.raises(MissingColumnError, match="decision"):
        report_booked_fairness(spark, reports_path, reports_path, str(tmp_path))


def test_decision_migration(query):
    log = [
        (1, 1, 7, "baseline", LATE, 1, 0.2, "approve", 0.0),
        (2, 1, 7, "baseline", EARLY, 1, 0.9, "Decline", 0.0),
        (3, 1, 7, "tuned", EARLY, 1, 0.9, "Review ", 0.0),
        (4, 2, 7, "baseline", EARLY, 1, math.inf, "Approve", 0.0),
        (5, 2, 7, "tuned", EARLY, 1, 0.1, None, 0.0),
        (6, 3, 7, "tuned", EARLY, 1, 0.1, "Approve", 0.0),
        (7, 3, 7, "tuned", EARLY, 1, 0.1, "Decline", 0.0),
    ]
    transitions = query(
        "decision_migration", decision_log=(log * 2, DECISION_LOG_SCHEMA)
    ).collect()
    assert_same_rows(
        transitions,
        [("Approve", "Other", 2, 2 / 3, 0.2), ("Absent", "Decline", 1, 1 / 3, None)],
    )


def test_ratio_features(query):
    bills = {
        "bill_amt1": 250,
        "bill_amt2": 400,
        "bill_amt3": 100,
        "bill_amt4": 900,
        "bill_amt6": -50,
    }
    payments = {"pay_amt1": 100, "pay_amt2": 100, "pay_amt3": math.nan, "pay_amt5": 70}
    rows = [
        {"limit_bal": 1000, "pay_1": 2, "pay_4": 1, "pay_5": None} | bills | payments,
        {"limit_bal": 0},
    ]
    ratios = query("ratio_features", cardholders=make_accounts(rows)).collect()
    assert_same_rows(
        ratios, [(0, 0.25, 0.9, 0.4, 0.3, 2), (1, None, None, None, None, 0)]
    )


def test_tied_scores_share_a_calibration_decile(query):
    # With eleven scores, the nine decile boundaries are the second through tenth scores.
    scores = [("valid", 0.1, int(n < 2)) for n in range(8)] + [
        ("valid", 0.3, 1),
        ("valid", 0.3, 0),
        ("valid", 1.5, 1),
    ]
    table = (
        scores + [("valid", math.nan, 1)],
        "split string, pd_month double, target int",
    )
    expected = [
        (1, 8, 0.1, 0.1, 0.1, 0.25),
        (8, 2, 0.3, 0.3, 0.3, 0.5),
        (10, 1, 1.5, 1.5, 1.5, 1.0),
    ]
    assert_same_rows(
        query("calibration_table", scored_cohort=table).drop("split").collect(),
        expected,
    )


def test_loss_assumption_grid(query):
    rows = [
        (0.0, 1e6),
        (1 - 0.8 ** (1 / 12), 1e5),
        (0.06, 1e5),
        (None, 1e5),
        (0.01, None),
    ]
    grid = query(
        "loss_assumption_grid",
        scored_cohort=(rows, "pd_month double, limit_bal double"),
    ).collect()
    cells = {row[:3]: row[3:] for row in grid}
    # The first account hits the credit limit cap. The second has an annual PD of 20% and starts from half its limit.
    assert len(cells) == 27
    assert cells[100, 20, 5] == pytest.approx((2, 250_000, 2_000, 0.008))
    assert cells[100, 20, 2] == pytest.approx((2, 225_000, 1_000, 1 / 225))


def test_missingness_audit(query):
    names = [
        "id",
        *[name.replace("pay_1", "pay_0") for name in FEATURES],
        "default_payment_next_month",
    ]
    age_values = [None, "", "  ", "NA", "inf", "12,500", " 35", "5e+01"]
    rows = [
        (n, *[value if name == "age" else "" for name in names])
        for n, value in enumerate(age_values)
    ]
    audit_df = query(
        "missingness_audit",
        raw_accounts=(rows, "row_id bigint, " + " string, ".join(names) + " string"),
    )
    actual = {row[0]: row[1:] for row in audit_df.collect()}
    assert sorted(actual) == sorted(names[1:])
    assert actual["age"] == (8, 3, 3, 2, 0.75, 35, 50, 42.5) and actual["pay_0"] == (
        8,
        8,
        0,
        0,
        1,
        None,
        None,
        None,
    )


def test_file_column_audit(query):
    lines = ['AGE,pay_1," A-g-e ",PAY_0', "1,1,x,2", "", "1,1,30", None]
    rows = [(n, "a.csv", line) for n, line in enumerate(lines)] + [(9, "b.csv", "sex")]
    actual = {
        row[:2]: row[2:]
        for row in query(
            "file_column_audit", application_lines=(rows, LINES_SCHEMA)
        ).collect()
    }
    assert len(actual) == 46 and actual["a.csv", "sex"] == (None, None, 2, None)
    assert {key: row for key, row in actual.items() if row[0]} == {
        ("a.csv", "age"): (3, " A-g-e ", 2, 1),
        ("a.csv", "pay_1"): (4, "PAY_0", 2, 1),
        ("b.csv", "sex"): (1, "sex", 0, 0),
    }


def test_detect_score_columns(query):
    files = {
        "a": ["proba,bad,pd,y", "9,0,0.2,1.9", "9,0,NA,x", "9,0,0.6,1"],
        "b": ["id,last_update", "1,7"],
        "c": ["id"],
    }
    lines = [
        (n, *line)
        for n, line in enumerate(
            (name, text) for name, texts in files.items() for text in texts
        )
    ]
    expected = [
        ("a", "pd", "y", 3, 2, 0.2, 0.6, 0.4, 2 / 3),
        ("b", "last_update", None, 1, 1, 7.0, 7.0, 7.0, None),
        ("c", None, None, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        query("detect_score_columns", score_lines=(lines, LINES_SCHEMA)).collect(),
        expected,
    )


def test_ranked_group_counts(query):
    applicants = [
        {"sex": sex, "age": age}
        for sex, age in [(10, 25), (2, 24), (1, 34), (1, 200), (None, None)]
    ]
    ranked_rows = (
        query("ranked_group_counts", applications=make_accounts(applicants))
        .drop("batch_id")
        .collect()
    )
    by_age = [("age_band", "[18, 25)", 1, 1), ("age_band", "[25, 35)", 2, 2)]
    assert_same_rows(
        ranked_rows,
        [("sex", "2", 1, 1), ("sex", "10", 1, 2), ("sex", "1", 2, 3), *by_age],
    )


def test_one_hot_encode(query):
    cardholders = make_accounts(
        [{"pay_1": -2}, {"sex": None}, {"split": "valid", "marriage": 9}]
    )
    applications = make_accounts(
        [{"pay_1": -2, "pay_2": None, "sex": None, "marriage": 9}]
    )
    encoded_df = query(
        "one_hot_encode", cardholders=cardholders, applications=applications
    )
    assert encoded_df.collect() == [
        (0, "pay_1_-2,pay_3_0,pay_4_0,pay_5_0,pay_6_0,sex_nan,education_2", 2)
    ]
