"""Cleaning of raw account data: column name normalization, type casting and outlier clipping."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.config import CLIP_QUANTILES
from loanloom.functions.numbers import (
    finite_or_null_sql,
    parse_double_sql,
    to_integer_label,
)
from loanloom.functions.sql import literal, quoted, to_column, with_sql_columns
from loanloom.functions.text import get_header_aliases, normalize_header
from loanloom.operators.quantiles import column_quantiles
from loanloom.schema import (
    FEATURE_DEFAULTS,
    FEATURE_TYPES,
    FEATURES,
    LABEL_NAMES,
    SCORE_NAME_PATTERN,
    SCORE_NAMES,
    MissingColumnError,
    find_first_column,
    require_columns,
)
from loanloom.session import collect_bounded

USABLE = "usable"
EMPTY = "empty"
BAD_LABEL = "bad_label"


def canonicalize_columns(
    rows: DataFrame, names: Sequence[str] = (*FEATURES, "target")
) -> DataFrame:
    """Rename headers to the canonical ``names``, ignoring case and punctuation.

    Each name matches its highest-priority alias, using the last column if headers are duplicated. Other
    columns pass through, with the suffix ``_unused`` if they would collide with an assigned name.
    """
    header_indexes = {
        normalize_header(header): index for index, header in enumerate(rows.columns)
    }
    names_by_index = {
        header_indexes[alias]: name
        for name in names
        if (alias := find_first_column(get_header_aliases(name), header_indexes))
    }
    assigned_names = set(names_by_index.values())
    fallback_names = [
        f"{header}_unused" if header.lower() in assigned_names else header
        for header in rows.columns
    ]
    new_names = [
        names_by_index.get(index, header) for index, header in enumerate(fallback_names)
    ]
    return rows if new_names == rows.columns else rows.toDF(*new_names)


def select_columns(
    rows: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the ``columns`` that exist, in the given order. Raise if a ``required`` column is missing."""
    existing_cols = set(require_columns(rows, *required).columns)
    return rows.selectExpr(*[quoted(name) for name in columns if name in existing_cols])


def nullify_non_finite(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (all columns by default)."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    selected_cols = [name for name in float_cols if columns is None or name in columns]
    return with_sql_columns(
        rows, {name: finite_or_null_sql(quoted(name)) for name in selected_cols}
    )


def coerce_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the ``columns`` that exist to double. Non-numeric and non-finite values become null."""
    cast_exprs = {
        name: (
            parse_double_sql(quoted(name))
            if dtype == "string"
            else f"double({quoted(name)})"
        )
        for name, dtype in rows.dtypes
        if name in columns and dtype != "double"
    }
    return nullify_non_finite(with_sql_columns(rows, cast_exprs), columns)


def drop_empty_rows(
    rows: DataFrame, columns: Sequence[str] = (*FEATURES, "target")
) -> DataFrame:
    """Drop rows with no finite number in any of ``columns``, which may be string or numeric."""
    numeric_exprs = [
        finite_or_null_sql(
            parse_double_sql(quoted(name)) if dtype == "string" else quoted(name)
        )
        for name, dtype in rows.dtypes
        if name in columns
    ]
    return rows.filter(f"coalesce({', '.join(numeric_exprs)}) IS NOT NULL")


def fill_missing_columns(
    rows: DataFrame, defaults: Mapping[str, float | None] = FEATURE_DEFAULTS
) -> DataFrame:
    """Append each missing feature column with its default value. Existing nulls are not filled."""
    missing_cols = [name for name in defaults if name not in rows.columns]
    return with_sql_columns(
        rows,
        {
            name: f"{FEATURE_TYPES[name]}({literal(defaults[name])})"
            for name in missing_cols
        },
    )


def type_accounts(raw_df: DataFrame) -> DataFrame:
    """Cast the labelled export to typed features and a 0/1 ``target``, adding ``n_missing`` and ``row_status``.

    The status is ``USABLE`` if the label is 0 or 1, ``EMPTY`` if the row has no numbers, and ``BAD_LABEL`` otherwise.
    """
    selected_df = select_columns(
        canonicalize_columns(raw_df),
        ["row_id", *FEATURES, "target"],
        ["row_id", "target"],
    )
    typed_df = fill_missing_columns(
        coerce_types(selected_df, [*FEATURES, "target"]), dict.fromkeys(FEATURES)
    )
    n_missing_sql = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    return typed_df.selectExpr("*", f"{n_missing_sql} AS n_missing").selectExpr(
        "row_id",
        *FEATURES,
        "IF(target = 0 OR target = 1, int(target), NULL) AS target",
        "n_missing",
        f"""CASE WHEN target = 0 OR target = 1 THEN '{USABLE}'
                 WHEN target IS NULL AND n_missing = {len(FEATURES)} THEN '{EMPTY}'
                 ELSE '{BAD_LABEL}' END AS row_status""",
    )


def get_bad_label_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that ``type_accounts`` marks as ``BAD_LABEL``, with their raw values."""
    canonical_df = require_columns(canonicalize_columns(raw_df), "target")
    labelled_df = coerce_types(
        canonical_df.selectExpr("*", "target AS _label"), ["_label"]
    )
    return drop_empty_rows(
        labelled_df.filter("NOT (_label <=> 0 OR _label <=> 1)").drop("_label")
    )


def compute_clip_bounds(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> dict[str, tuple[float, float]]:
    """Compute exact quantile bounds for clipping outliers, skipping columns with no finite values."""
    bounds_df = column_quantiles(rows, columns, dict(zip(("low", "high"), quantiles)))
    return {
        row.feature: (row.low, row.high)
        for row in collect_bounded(bounds_df, len(columns), "bounds")
        if row.n
    }


def winsorize(rows: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip columns to their ``bounds`` and count each row's clipped values in ``n_clipped``."""
    clip_exprs, clip_flags = {}, ["0"]
    for name, column_bounds in bounds.items():
        value, (low, high) = quoted(name), map(literal, column_bounds)
        clip_exprs[name] = (
            f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"
        )
        clip_flags.append(f"IF({value} < {low} OR {value} > {high}, 1, 0)")
    return with_sql_columns(
        coerce_types(rows, list(bounds)),
        {**clip_exprs, "n_clipped": " + ".join(clip_flags)},
    )


def find_score_label(columns: Sequence[str]) -> tuple[str, str | None]:
    """Detect the score column and the optional label column by name."""
    pattern_matches = (
        name for name in columns if re.search(SCORE_NAME_PATTERN, name.lower())
    )
    score_col = find_first_column(SCORE_NAMES, columns) or next(pattern_matches, None)
    if score_col is None:
        raise MissingColumnError(
            f"no score column among {list(columns)}; expected one of {SCORE_NAMES}"
        )
    return score_col, find_first_column(LABEL_NAMES, columns)


def select_score_label(
    rows: DataFrame, score_alias: str = "_score", label_alias: str = "_label"
) -> DataFrame:
    """Append the detected score and label as numeric columns. The label is null if no label column exists."""
    score_col, label_col = find_score_label(rows.columns)
    aliased_cols = {
        score_alias: to_column(score_col),
        label_alias: to_column(label_col) if label_col else F.lit(None),
    }
    typed_df = coerce_types(rows.withColumns(aliased_cols), list(aliased_cols))
    return (
        typed_df.withColumn(label_alias, to_integer_label(label_alias))
        if label_col
        else typed_df
    )
