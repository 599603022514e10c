"""Edge-case tests for column expressions. Values, CSV lines and JSON are synthetic; many are deliberately malformed."""

import math

import pytest
from pyspark.sql import functions as F

from loanloom.config import LimitPolicy
from loanloom.functions import decisions, demographics, limits, numbers, risk, text
from loanloom.functions.sql import literal, quoted
from loanloom.operators.cleaning import coerce_types
from loanloom.operators.limits import recommend_limits


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression over column ``x`` and collects the results."""
    return lambda expr, dtype, values: [
        row[0]
        for row in frame([(value,) for value in values], f"x {dtype}")
        .select(expr)
        .collect()
    ]


def test_coerce_types_parses_only_plain_finite_numbers(frame):
    valid_inputs = {
        " 35": 35,
        "+1": 1,
        "2.0 ": 2,
        "5e+04": 5e4,
        ".5": 0.5,
        "5.": 5,
        "-1E-2": -0.01,
    }
    invalid_inputs = [
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "12,500",
        "1d",
        "0x10",
        "1e999",
        "1\n",
        "\t1",
        "١",
        ".",
        "1 2",
        None,
    ]
    parsed_df = coerce_types(
        frame([(value,) for value in [*valid_inputs, *invalid_inputs]], "x string"),
        ["x"],
    )
    assert [row.x for row in parsed_df.collect()] == [
        *valid_inputs.values(),
        *[None] * len(invalid_inputs),
    ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = ["it's \\ a 'test'", 0.1 + 0.2, -1e-320, 2**62, True, None]
    row = (
        spark.range(1)
        .selectExpr(
            *[f"{literal(x)} AS {quoted(f'a.`{n}')}" for n, x in enumerate(values)]
        )
        .first()
    )
    assert list(row) == values
    assert row.__fields__[0] == "a.`0"


def test_clip_preserves_null(evaluate):
    assert evaluate(numbers.clip("x", 0.0, 1.0), "double", [-1.0, 0.5, 2.0, None]) == [
        0,
        0.5,
        1,
        None,
    ]


def test_labels_are_truncated_toward_zero(evaluate):
    assert evaluate(
        numbers.to_integer_label("x"), "double", [1.9, -1.9, 0.5, 1e300, None]
    ) == [1, -1, 0, 1e300, 0]


def test_sanitize_pd_replaces_missing_probabilities_with_fill_value(evaluate):
    values = [-0.1, 0.3, 1.3, None, math.nan, math.inf]
    assert evaluate(risk.sanitize_pd("x"), "double", values) == [0, 0.3, 1, 0, 0, 0]
    assert evaluate(risk.sanitize_pd("x", missing=1.0), "double", values) == [
        0,
        0.3,
        1,
        1,
        1,
        1,
    ]


def test_monthly_and_annual_pd_conversions_are_inverses(evaluate):
    assert evaluate(
        risk.monthly_pd(risk.annualize_pd("x")), "double", [0.0, 0.04, 1.0]
    ) == pytest.approx([0, 0.04, 1])
    assert evaluate(risk.monthly_pd("x"), "double", [0.42752, 1.5]) == [
        pytest.approx(0.04542, abs=1e-5),
        None,
    ]


def test_tier_and_prediction_lower_bounds_are_inclusive(evaluate):
    assert evaluate(risk.risk_tier("x"), "double", [0.049, 0.05, 0.2, None]) == [
        "Low",
        "Medium",
        "High",
        "Low",
    ]
    assert evaluate(risk.classify("x", 0.5), "double", [0.49, 0.5, None]) == [
        0,
        1,
        None,
    ]


def test_cohort_and_batch_age_bands_differ_at_boundaries(evaluate):
    ages = [-1, 0, 17, 25, 65, 200, None]
    cohort_bands = [None, "<=25", "<=25", "<=25", "56-65", "65+", None]
    assert evaluate(demographics.age_band_cohort("x"), "int", ages) == cohort_bands
    assert evaluate(demographics.age_band_batch("x"), "int", ages) == [
        *[None] * 3,
        "[25, 35)",
        "[65, 200)",
        None,
        None,
    ]


def test_unknown_codes_fall_back_to_numeric_labels(evaluate):
    assert evaluate(demographics.label_codes("x"), "double", [1.0, 2.0, 3.0, None]) == [
        "Male",
        "Female",
        "3",
        None,
    ]


def test_recommended_limits(frame):
    cases = [
        (0.0, 100_000.0, "A (<=2%)", 120_000),
        (0.02, 500_000.0, "A (<=2%)", 200_000),
        (0.05, 100_000.0, "B (2–5%)", 100_000),
        (0.10, 100_000.0, "C (5–10%)", 70_588.24),
        (0.50, 100_000.0, "D (>10%)", 8_823.53),
        (1.0, 10_000.0, "D (>10%)", 1_000),
        (None, 100_000.0, None, 70_000),
        (0.5, math.inf, "D (>10%)", None),
    ]
    rows = recommend_limits(
        frame([case[:2] for case in cases], "pd_1y double, limit_bal double")
    ).collect()
    assert [row.risk_band for row in rows] == [case[2] for case in cases]
    assert [row.limit_rec for row in rows] == pytest.approx(
        [case[3] for case in cases], abs=0.01
    )
    assert rows[0].el_cap_multiplier is None


def test_recommended_limits_use_custom_policy(frame):
    policy = LimitPolicy(
        loss_given_default=1.0, utilization=0.5, el_budget=0.05, floor=0.0
    )
    row = recommend_limits(
        frame([(0.5, 1_000.0)], "pd_1y double, limit_bal double"), policy
    ).first()
    assert row.limit_rec == pytest.approx(100)


def test_fund_unless_declined_and_fund_approved_only(evaluate):
    recorded_decisions = ["Approve", "REVIEW", "decline", "Decline ", None]
    assert evaluate(
        limits.fund_unless_declined("x", F.lit(5.0)), "string", recorded_decisions
    ) == [5, 5, 0, 5, 5]
    assert evaluate(
        limits.fund_approved_only("x", F.lit(5.0)), "string", recorded_decisions
    ) == [5, 0, 0, 0, 0]


def test_tier_and_two_step_limits(evaluate):
    assert evaluate(
        limits.tier_limit("x", F.lit("High")), "double", [5e3, 5e4, None]
    ) == [10_000, 30_000, None]
    assert evaluate(
        limits.two_step_limit(F.lit(10.0), "x", 0.4), "double", [0.2, 0.4, 0.41]
    ) == [12, 8, 0]


@pytest.mark.parametrize(
    "approve, edge, riskier, expected",
    [
        (2, 3, True, ["Approve", "Approve", "Review", "Decline", None]),
        (3, 2, True, ["Approve", "Approve", "Approve", "Decline", None]),
        (3, 2, False, ["Decline", "Decline", "Review", "Approve", None]),
    ],
)
def test_scores_equal_to_cutoff_fall_in_lower_band(
    evaluate, approve, edge, riskier, expected
):
    decision = decisions.decide_with_review(
        "x", F.lit(approve), F.lit(edge), F.lit(riskier)
    )
    assert evaluate(decision, "int", [1, 2, 3, 4, None]) == expected


def test_splits_csv_lines_into_fields(frame):
    long_field = 'say "x", ' * 20_000
    expected_by_line = {
        "a,b": ["a", "b"],
        ",a,": ["", "a", ""],
        ',"a,b","say ""hi""",""': ["", "a,b", 'say "hi"', ""],
        '5" disk,b': ['5" disk', "b"],
        '"' + long_field.replace('"', '""') + '",end': [long_field, "end"],
    }
    fields_df = frame([(line,) for line in expected_by_line], "x string").select(
        text.split_csv_line("x").alias("cells")
    )
    unquoted_df = fields_df.selectExpr(
        f"transform(cells, cell -> {text.unquote_sql('cell')})"
    )
    assert [row[0] for row in unquoted_df.collect()] == list(expected_by_line.values())


def test_parses_only_single_strict_json_object(evaluate):
    valid_inputs = {' {"a": 1} ': 1, '{"a": 1, "a": 2}': 2, '{"A": 1}': None}
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"b": NaN}',
    ]
    invalid_inputs += ['[{"a": 1}]', '"text"', "null", "", None]
    parsed = evaluate(
        text.parse_json_object("x", "a int"), "string", [*valid_inputs, *invalid_inputs]
    )
    assert [row.a for row in parsed[: len(valid_inputs)]] == list(valid_inputs.values())
    assert parsed[len(valid_inputs) :] == [None] * len(invalid_inputs)
