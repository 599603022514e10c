"""Join decisions to their source applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.lookup import lookup_join
from loanloom.operators.ranking import with_global_row_number
from loanloom.schema import JOIN_KEYS, MissingColumnError, find_first_column


def find_join_key(decisions_df: DataFrame, cohort_df: DataFrame) -> str | None:
    """Return the highest-priority join key present in both inputs, or None."""
    return find_first_column(
        JOIN_KEYS, set(decisions_df.columns) & set(cohort_df.columns)
    )


def join_on_key(
    decisions_df: DataFrame, cohort_df: DataFrame, suffix: str = "_coh"
) -> DataFrame:
    """Left join decisions to the cohort on their shared key and add a ``matched`` flag.

    Conflicting cohort column names get ``suffix``. The cohort should have one row per key, and null keys
    never match. Pass only the required columns, since their size determines the join strategy.
    """
    join_key = find_join_key(decisions_df, cohort_df)
    if join_key is None:
        raise MissingColumnError(f"the inputs share none of the keys {JOIN_KEYS}")
    renames = {
        name: name + suffix
        for name in cohort_df.columns
        if name != join_key and name in decisions_df.columns
    }
    lookup_df = cohort_df.withColumnsRenamed(renames).withColumn("matched", F.lit(True))
    return lookup_join(decisions_df, lookup_df, [join_key]).withColumn(
        "matched", F.col("matched").isNotNull()
    )


def join_by_position(
    decisions_df: DataFrame,
    cohort_df: DataFrame,
    decision_order: Sequence[str],
    cohort_order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Inner join on the row number (``row_no``) within each group, for inputs with no shared key.

    The longer side is truncated, and only cohort columns missing from the decisions are added.
    """
    extra_cols = [
        name for name in cohort_df.columns if name not in decisions_df.columns
    ]
    numbered_df = with_global_row_number(cohort_df, cohort_order, by, "row_no").select(
        *by, "row_no", *extra_cols
    )
    return with_global_row_number(decisions_df, decision_order, by, "row_no").join(
        numbered_df, [*by, "row_no"]
    )
