"""Parsing, validation and response building for JSON scoring requests.

A request is an object whose ``applicants`` field is a non-empty array of records. Each record must have
every feature as a finite number or numeric string, with whole numbers for integer features.
The optional ``applicant_id`` must be a string. If any record is invalid, the whole request is rejected.

Except for ``count_deliveries``, all operations are stateless and shuffle-free, so they support streaming.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.config import FixedThresholds, LimitPolicy
from loanloom.functions.decisions import decide_fixed
from loanloom.functions.numbers import parse_double_sql
from loanloom.functions.sql import bind, literal_array, named, named_struct, quoted
from loanloom.functions.text import (
    STRICT_JSON_OPTIONS,
    parse_json_object,
    prefix_json_strings,
)
from loanloom.operators.limits import grant_limits, with_annual_pd
from loanloom.schema import FEATURE_TYPES, FEATURES, INTEGER_FEATURES, require_columns

VALID = "valid"
VERDICT_COLUMNS = ("verdict", "n_records", "n_bad_records", "bad_fields")
RESPONSE_COLUMNS = (
    "request_id",
    "applicant_no",
    "applicant_id",
    "pd_month",
    "pd_1y",
    "decision",
    "limit_final",
)
REJECTION_COLUMNS = ("request_id", "verdict", "bad_fields", "payload")

# The ID is a variant to preserve its JSON type. String fields accept both numbers and numeric strings.
_NUMERIC_RECORD_SCHEMA = (
    f"struct<applicant_id variant, {', '.join(f'{name} double' for name in FEATURES)}>"
)
_STRING_RECORD_SCHEMA = (
    f"struct<applicant_id variant, {', '.join(f'{name} string' for name in FEATURES)}>"
)


def count_deliveries(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and count their occurrences in ``n_deliveries``. Retries are exact duplicate rows."""
    return requests_df.groupBy(*requests_df.columns).agg(
        *named(n_deliveries="count(1)")
    )


def validate_applicants(requests_df: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding ``VERDICT_COLUMNS`` and, for valid requests, typed ``records``.

    ``verdict`` is malformed (not a JSON object), no_applicants, bad_record or valid. ``bad_fields``
    lists the fields that are invalid in any record; a non-object element fails every feature check.
    """
    checks = {
        "applicant_id": "nvl(schema_of_variant(r.applicant_id), 'VOID') IN ('STRING', 'VOID')",
        **{name: f"abs(r.{name}) < double('inf')" for name in FEATURES},
        **{name: f"r.{name} = try_cast(r.{name} AS int)" for name in INTEGER_FEATURES},
    }
    # Encode each record's validation errors as a bitmask with one bit per field, in reporting order.
    fields = sorted(checks)
    error_mask_sql = " + ".join(
        f"IF({checks[name]}, 0, {1 << bit})" for bit, name in enumerate(fields)
    )
    bad_fields_sql = f"filter({literal_array(fields)}, (name, bit) -> exists(_faults, mask -> getbit(mask, bit) = 1))"
    verdict = (
        F.when(F.expr("size(_faults) > 0"), "bad_record")
        .when(F.expr("size(records) > 0"), VALID)
        .when(
            parse_json_object("payload", "applicants string").isNotNull(),
            "no_applicants",
        )
        .otherwise("malformed")
    )
    return (
        _with_parsed_records(require_columns(requests_df, "request_id", "payload"))
        .withColumn(
            "_faults",
            F.expr(f"array_remove(transform(records, r -> {error_mask_sql}), 0)"),
        )
        .withColumn("verdict", verdict)
        .selectExpr(
            *map(quoted, requests_df.columns),
            "verdict",
            "nvl(array_size(records), 0) AS n_records",
            "nvl(array_size(_faults), 0) AS n_bad_records",
            f"IF(size(_faults) > 0, array_join({bad_fields_sql}, ','), NULL) AS bad_fields",
            "IF(size(records) > 0 AND size(_faults) = 0, records, NULL) AS records",
        )
    )


def explode_records(
    validated_df: DataFrame, keep_cols: Sequence[str], keep_rejected: bool = False
) -> DataFrame:
    """Explode valid requests to one row per record: ``keep_cols``, 1-based ``applicant_no``, ID and features.

    If ``keep_rejected`` is set, each rejected request is retained as one row with null record columns.
    """
    # An inner explode or a filter on the verdict would be pushed down and parse each payload twice.
    exploded_df = validated_df.selectExpr(
        *keep_cols, "posexplode_outer(records) AS (place, record)"
    )
    return (
        exploded_df if keep_rejected else exploded_df.filter("place IS NOT NULL")
    ).selectExpr(
        *keep_cols,
        "place + 1 AS applicant_no",
        "string(record.applicant_id) AS applicant_id",
        *[f"{dtype}(record.{name}) AS {name}" for name, dtype in FEATURE_TYPES.items()],
    )


def nullify_valid_payloads(validated_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid requests, so only payloads to be quarantined are passed downstream."""
    return validated_df.withColumn(
        "payload", F.expr(f"IF(verdict = '{VALID}', NULL, payload)")
    )


def build_responses(
    scored_df: DataFrame,
    thresholds: FixedThresholds = FixedThresholds(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Add ``pd_1y``, ``decision`` and ``limit_final``. Applicants sent to review also receive a limit."""
    decisions_df = scored_df.withColumn(
        "decision",
        decide_fixed("pd_month", thresholds.approve, thresholds.review_upper),
    )
    return grant_limits(with_annual_pd(decisions_df), fund_reviews=True, policy=policy)


def process_requests(
    requests_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    thresholds: FixedThresholds = FixedThresholds(),
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Validate and score requests in one pass, returning responses and rejections tagged by ``outcome``.

    There is one row per answered applicant and one per rejected request. Columns that do not apply are null.
    """
    validated_df = nullify_valid_payloads(validate_applicants(requests_df))
    records_df = explode_records(validated_df, REJECTION_COLUMNS, keep_rejected=True)
    return build_responses(score_fn(records_df), thresholds, policy).selectExpr(
        *REJECTION_COLUMNS,
        *[
            f"IF(verdict = '{VALID}', {name}, NULL) AS {name}"
            for name in RESPONSE_COLUMNS[1:]
        ],
        f"IF(verdict = '{VALID}', 'answered', 'rejected') AS outcome",
    )


def select_responses(outcomes_df: DataFrame) -> DataFrame:
    """Select the applicant responses from the output of ``process_requests``."""
    return outcomes_df.filter("outcome = 'answered'").select(*RESPONSE_COLUMNS)


def select_rejections(outcomes_df: DataFrame) -> DataFrame:
    """Select the requests rejected by ``process_requests``, with the reason and original payload."""
    return outcomes_df.filter("outcome = 'rejected'").select(*REJECTION_COLUMNS)


def _with_parsed_records(requests_df: DataFrame) -> DataFrame:
    """Parse the ``applicants`` array into ``records`` (null if absent), setting non-numeric features to null.

    Nearly all payloads are parsed once. If that fails, a second parse handles numbers sent as strings.
    Only payloads that match neither schema fall back to element-by-element parsing.
    """

    def parse_applicants(record_schema: str) -> Column:
        return parse_json_object("payload", f"applicants array<{record_schema}>")[
            "applicants"
        ]

    def extract_array_elements(json_col: Column, key: str) -> Column:
        return F.from_json(
            parse_json_object(json_col, f"{key} string")[key],
            "array<string>",
            STRICT_JSON_OPTIONS,
        )

    def parse_record(prefixed_element: Column, element: Column) -> Column:
        # Variants reject objects with duplicate keys, so infer the ID's type from the prefixed JSON instead.
        prefixed_id = F.from_json(
            prefixed_element, "_applicant_id string", STRICT_JSON_OPTIONS
        )["_applicant_id"]

        def with_typed_id(record: Column) -> Column:
            non_string_sentinel = F.when(
                ~prefixed_id.startswith("_"), F.lit(False).cast("variant")
            )
            return record.withField(
                "applicant_id",
                non_string_sentinel.otherwise(record["applicant_id"].cast("variant")),
            )

        string_record = F.from_json(
            element,
            _STRING_RECORD_SCHEMA.replace("variant", "string"),
            STRICT_JSON_OPTIONS,
        )
        return F.when(
            prefixed_element.startswith("{"), bind(string_record, with_typed_id)
        )

    prefixed_elements = extract_array_elements(
        prefix_json_strings("payload"), "_applicants"
    )
    fallback_records = F.zip_with(
        prefixed_elements,
        extract_array_elements(F.col("payload"), "applicants"),
        parse_record,
    )
    typed_record_sql = named_struct(
        {
            "applicant_id": "r.applicant_id",
            **{name: parse_double_sql(f"r.{name}") for name in FEATURES},
        }
    )
    return (
        requests_df.withColumn("records", parse_applicants(_NUMERIC_RECORD_SCHEMA))
        .withColumn(
            "_texts",
            F.when(
                F.isnull("records"),
                F.coalesce(parse_applicants(_STRING_RECORD_SCHEMA), fallback_records),
            ),
        )
        .withColumn(
            "records",
            F.expr(
                f"IF(_texts IS NULL, records, transform(_texts, r -> {typed_record_sql}))"
            ),
        )
    )
