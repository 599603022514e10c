"""Names, types and defaults of the account and application columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Six months of history, latest month first.
PAY_STATUS = tuple(f"pay_{month}" for month in range(1, 7))
BILL_AMOUNTS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAY_AMOUNTS = tuple(f"pay_amt{month}" for month in range(1, 7))

FEATURES = (
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *PAY_STATUS,
    *BILL_AMOUNTS,
    *PAY_AMOUNTS,
)
INTEGER_FEATURES = ("sex", "education", "marriage", "age", *PAY_STATUS)
FEATURE_TYPES = {
    name: "int" if name in INTEGER_FEATURES else "double" for name in FEATURES
}

# The categorical and numeric parts of the model's feature vector, each in vector order.
CATEGORICAL_FEATURES = (*PAY_STATUS, "sex", "education", "marriage")
NUMERIC_FEATURES = (*BILL_AMOUNTS, *PAY_AMOUNTS, "age", "limit_bal")

# Defaults for missing feature columns. They are never used to fill nulls in an existing column.
FEATURE_DEFAULTS = dict.fromkeys(FEATURES, 0) | {
    "limit_bal": 50_000,
    "sex": 2,
    "education": 2,
    "marriage": 2,
    "age": 35,
}
DEFAULT_LIMIT = {"limit_bal": FEATURE_DEFAULTS["limit_bal"]}

# Accepted source headers per column, in priority order. Other columns are matched by their own name.
HEADER_ALIASES = {
    "pay_1": ("pay_0", "pay_1"),
    "target": ("default_payment_next_month", "target"),
}

# Candidate names for detecting score and label columns in files with an unknown schema, in priority order.
SCORE_NAMES = (
    "score",
    "pd",
    "pd_month",
    "prob_default",
    "probability",
    "proba",
    "risk_score",
    "p_default",
    "p_bad",
    "pd_1y",
    "pd_next_month",
)
SCORE_NAME_PATTERN = "pd|prob|score"
LABEL_NAMES = ("y", "target", "default", "default_flag", "label", "is_bad", "bad")

# Candidate keys for joining decisions to applications, in priority order.
JOIN_KEYS = ("row_id", "applicant_id", "customer_id", "id")

# Explicit schemas for the streaming sources. Timestamps are timezone-naive and represent UTC.
REQUEST_SCHEMA = "request_id bigint, sent_at timestamp_ntz, payload string"
DECISION_LOG_SCHEMA = (
    "entry_id bigint, row_id bigint, batch_id bigint, scenario string, decided_at timestamp_ntz, "
    "sex int, age int, pd_month double, decision string, limit_granted double"
)
APPLICATION_SCHEMA = (
    "row_id bigint, batch_id bigint, applicant_id string, received_at timestamp_ntz, "
    + ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing all missing required columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"missing column(s) {missing}; the input has {df.columns}"
        )
    return df


def find_first_column(candidates: Iterable[str], columns: Iterable[str]) -> str | None:
    """Return the first of ``candidates`` present in ``columns``, or None if there is no match."""
    available = set(columns)
    return next((name for name in candidates if name in available), None)
