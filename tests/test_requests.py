"""Test request validation against a Python reference validator, using synthetic valid and corrupted payloads."""

import json
import math
import random
import re

from loanloom.jobs.requests import answer_requests, check_requests
from loanloom.operators.requests import (
    select_rejections,
    explode_records,
    validate_applicants,
)
from loanloom.plans import batches, requests
from loanloom.schema import FEATURES, INTEGER_FEATURES
from tests.support import assert_same_rows, parse_strict_json
from tests.tables import make_applicant, payload

SCHEMA = "request_id bigint, payload string"
VALID_PAYLOAD = json.dumps(make_applicant())
EDGE_CASE_VALUES = [
    35.0,
    "35",
    " 3e1 ",
    35.5,
    2**31 - 1,
    2**31,
    -(2**31),
    1e308,
    "1e999",
    "NaN",
    "Infinity",
    "",
    "1,0",
    "1d",
]
EDGE_CASE_VALUES += [True, None, [1], {"a": 1}, "Ř-1 ", 'say "{x}"\\']
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    f"[{VALID_PAYLOAD}]",
    f'{{"Applicants": [{VALID_PAYLOAD}]}}',
    f'{{"applicants": {VALID_PAYLOAD}}}',
    f'{{"applicants": [{VALID_PAYLOAD}]}} trailing',
    f'{{"applicants": [{VALID_PAYLOAD}]',
    f'{{"applicants": [{VALID_PAYLOAD},]}}',
    f'{{"applicants": [{VALID_PAYLOAD}], "x": NaN}}',
    f'{{"applicants": 5, "applicants": [{VALID_PAYLOAD}]}}',
    f'{{"applicants": [{VALID_PAYLOAD}], "applicants": 5}}',
    f'{{"applicants": [{VALID_PAYLOAD}], "applicants": null}}',
    f'{{"applicants": [{{"age": "x", {VALID_PAYLOAD[1:]}]}}',
    f'{{"applicants": [{VALID_PAYLOAD[:-1]}, "age": null}}]}}',
    f'{{"applicants": [{VALID_PAYLOAD[:-1]}, "limit_bal": 1e999}}]}}',
    f'{{"\\u0061pplicants": [{VALID_PAYLOAD}], "error": "x", "closed": false}}',
    json.dumps({"applicants": f"[{VALID_PAYLOAD}]"}),
    json.dumps({"applicants": ""}),
    json.dumps(
        {"extra": {"applicants": 1}, "applicants": [make_applicant(note=[{}])]},
        indent=2,
        sort_keys=True,
    ),
    payload(make_applicant()) + '],"x":[1',
    payload(make_applicant()) + '],"closed":true} junk',
    payload(make_applicant()) + ',{"_mark":""}]} junk',
    '{}],"body":[{},' + payload(make_applicant()),
    "{}," + payload(make_applicant()),
    f'{{"applicants": [{VALID_PAYLOAD}], "_mark": [1]}}',
    f'{{"applicants": [{VALID_PAYLOAD[:-1]}, "applicant_id": {{"a": 1, "a": 2}}}}]}}',
    f'{{"applicants": [{{"applicant_id": {{"a": 1, "a": 2}}, "applicant_id": "_x", {VALID_PAYLOAD[1:]}]}}',
    payload(),
    payload(VALID_PAYLOAD),
    payload(
        make_applicant(), None, 5, "", [make_applicant()], {}, make_applicant(age=0.5)
    ),
    payload(*[make_applicant(age=age) for age in range(2_000)]),
]


def parse_number(value, require_integer: bool) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if require_integer:
        return int(value) if value == int(value) and -(2**31) <= value < 2**31 else None
    return float(value)


def validate_payload(body: str | None) -> tuple[tuple, list[tuple]]:
    """Return the expected verdict columns for a payload, and its typed records if it is valid."""
    try:
        request = parse_strict_json(body)
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return ("malformed", 0, 0, None), []
    if not isinstance(request.get("applicants"), list) or not request["applicants"]:
        return ("no_applicants", 0, 0, None), []
    records, errors = [], []
    for position, element in enumerate(request["applicants"], 1):
        record = element if isinstance(element, dict) else {}
        values = {
            name: parse_number(record.get(name), name in INTEGER_FEATURES)
            for name in FEATURES
        }
        invalid_fields = {name for name, value in values.items() if value is None}
        if not isinstance(record.get("applicant_id"), str | None):
            invalid_fields.add("applicant_id")
        errors += [invalid_fields] if invalid_fields else []
        records.append((position, record.get("applicant_id"), *values.values()))
    if errors:
        return (
            "bad_record",
            len(records),
            len(errors),
            ",".join(sorted(set().union(*errors))),
        ), []
    return ("valid", len(records), 0, None), records


def test_verdicts_and_records_match_reference_validator(frame):
    bodies = EDGE_CASE_PAYLOADS + [
        payload(make_applicant(), make_applicant(**{field: value}))
        for field in ("age", "bill_amt1", "applicant_id")
        for value in EDGE_CASE_VALUES
    ]
    rng = random.Random(3)
    valid_body = payload(make_applicant(applicant_id="a"), make_applicant(age="41"))
    for _ in range(400):
        offset = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:offset]
            + rng.choice('"]}[{, 0.')
            + valid_body[offset + rng.randint(0, 2) :]
        )
    validated_df = validate_applicants(frame(list(enumerate(bodies)), SCHEMA))
    verdicts = validated_df.select(
        "request_id", "payload", "verdict", "n_records", "n_bad_records", "bad_fields"
    ).collect()
    assert_same_rows(
        verdicts,
        [(n, body, *validate_payload(body)[0]) for n, body in enumerate(bodies)],
    )
    expected_records = [
        (n, *record)
        for n, body in enumerate(bodies)
        for record in validate_payload(body)[1]
    ]
    assert_same_rows(
        explode_records(validated_df, ["request_id"]).collect(), expected_records
    )


def test_queries_reject_json_injection(spark, tables):
    valid = payload(make_applicant())
    bodies = [
        valid,
        valid + '],"x":[1',
        valid + '],"closed":true} junk',
        valid[:-3] + ', "applicant_id": {"a":1,"a":2}}]}',
    ]
    data_dir = tables(scoring_requests=(list(enumerate(bodies)), SCHEMA))
    verdicts = (
        requests.validate_requests(spark, data_dir).orderBy("request_id").collect()
    )
    assert [row.verdict for row in verdicts] == [
        "valid",
        "malformed",
        "malformed",
        "bad_record",
    ]
    assert requests.score_requests(spark, data_dir).select("request_id").collect() == [
        (0,)
    ]


def test_policy_files_are_parsed_as_strict_json(spark, tables):
    expected = {
        '{"threshold":0.9}],"x":[1': ("malformed", None),
        '{"threshold":0.2,"review_upper":{"a":1,"a":2}}': ("read", 0.2),
        '{"threshold":"0.9","_threshold":0.8,"thr_approve":1e999}': ("read", None),
        '{"threshold":[],"threshold":3e-1}': ("read", 0.3),
    }
    policy_rows = [(n, text, None) for n, text in enumerate(expected)]
    data_dir = tables(
        policy_files=(
            policy_rows,
            "policy_id bigint, threshold_json string, portfolio_json string",
        ),
        batches=(
            [(n, n) for n in range(len(policy_rows))],
            "batch_id bigint, policy_id bigint",
        ),
    )
    resolved_df = batches.resolve_batch_policies(spark, data_dir).orderBy("batch_id")
    assert resolved_df.select("threshold_file", "thr_batch").collect() == list(
        expected.values()
    )


def test_rejected_requests_are_quarantined_unchanged(spark, frame, tmp_path):
    malformed = ' {"applicants": [\n'
    frame(
        [(1, malformed), (1, malformed), (2, payload(make_applicant()))], SCHEMA
    ).write.parquet(str(tmp_path / "in.parquet"))
    verdicts_df = check_requests(spark, str(tmp_path / "in.parquet"), str(tmp_path))
    assert sorted(row[:3] for row in verdicts_df.collect()) == [
        (1, 2, "malformed"),
        (2, 1, "valid"),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine.parquet")).select(
        "payload"
    ).collect() == [(malformed,)]


def test_responses_use_policy_file_thresholds(spark, frame, small_tables, tmp_path):
    input_path = str(tmp_path / "in.parquet")
    policy_file = tmp_path / "policy.json"
    frame(
        [
            (1, payload(make_applicant())),
            (2, payload(make_applicant(), make_applicant(sex="F"))),
        ],
        SCHEMA,
    ).write.parquet(input_path)

    def score_with_policy(policy_json: str) -> list:
        policy_file.write_text(policy_json)
        model_path = f"{small_tables}/saved_model.parquet"
        responses_df = answer_requests(
            spark, input_path, model_path, str(tmp_path), str(policy_file)
        )
        return responses_df.selectExpr(
            "request_id", "decision", "limit_final > 0"
        ).collect()

    assert score_with_policy('{"thr_pd_month": 0.99}') == [(1, "Approve", True)]
    assert score_with_policy('{"thr_pd_month": 0, "review_upper": 0.99}') == [
        (1, "Review", True)
    ]
    assert score_with_policy("not json") == [(1, "Decline", False)]
    rejected_df = select_rejections(
        spark.read.parquet(str(tmp_path / "outcomes.parquet"))
    )
    assert [row[:3] for row in rejected_df.collect()] == [(2, "bad_record", "sex")]
