"""Train, validation and test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.config import SEED
from loanloom.functions.sql import literal, named
from loanloom.operators.cleaning import nullify_non_finite, select_columns
from loanloom.operators.cumulative import order_statistics
from loanloom.operators.lookup import attach_thresholds
from loanloom.schema import FEATURES, require_columns
from loanloom.session import checkpoint

TRAIN = "train"
VALID = "valid"
TEST = "test"


def seeded_hash(salt: str, seed: int, *key_cols: str) -> Column:
    """Return a deterministic 64-bit hash of the key columns that is stable across retries and reruns.

    Different salts give independent pseudo-random values. A single bigint key produces no collisions.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``splits``."""
    return require_columns(df, "split").filter(F.col("split").isin(*splits))


def stratified_split(
    df: DataFrame,
    label_col: str = "target",
    key_col: str = "row_id",
    holdout_fraction: float = 0.4,
    seed: int = SEED,
    name: str = "split",
) -> DataFrame:
    """Hold out exactly ``round(holdout_fraction * size)`` rows per class: half for test, the rest for validation.

    Each class is split at two order statistics of a seeded hash of the unique ``key_col``. Computing
    these cutoffs reads only the labels and hashes, so the full rows are never shuffled.
    """
    hashed_df = df.withColumn("_draw", seeded_hash("split", seed, key_col))
    rank_sql = f"ceil(round(total_n * {literal(float(holdout_fraction))}) * probe)"
    order_stats_df = order_statistics(
        checkpoint(hashed_df.select(label_col, "_draw")),
        "_draw",
        "array(0.5D, 1D)",
        rank_sql,
        by=[label_col],
    )
    cutoffs_df = order_stats_df.groupBy(label_col).agg(
        *named(_last_test="min(value)", _last_valid="max(value)")
    )
    split_sql = f"CASE WHEN _draw <= _last_test THEN '{TEST}' WHEN _draw <= _last_valid THEN '{VALID}' ELSE '{TRAIN}' END"
    assigned_df = attach_thresholds(hashed_df, cutoffs_df, [label_col]).withColumn(
        name, F.expr(split_sql)
    )
    return assigned_df.drop("_draw", "_last_test", "_last_valid")


def with_holdout_flag(
    df: DataFrame,
    fraction: float,
    seed: int,
    name: str,
    label_col: str = "target",
    key_col: str = "row_id",
) -> DataFrame:
    """Add boolean column ``name``, true for exactly ``ceil(fraction * size)`` rows per class, chosen by seeded hash."""
    hashed_df = df.withColumn("_draw", seeded_hash("early stopping", seed, key_col))
    # Use decimals: floating-point error can push the product just above an integer, which ceil would round up.
    fractions_sql = f"array({fraction!r}BD)"
    label_hashes_df = checkpoint(hashed_df.select(label_col, "_draw"))
    cutoffs_df = order_statistics(
        label_hashes_df, "_draw", fractions_sql, "ceil(total_n * probe)", by=[label_col]
    )
    joined_df = attach_thresholds(
        hashed_df,
        cutoffs_df.select(label_col, F.col("value").alias("_last")),
        [label_col],
    )
    return joined_df.withColumn(name, F.expr("nvl(_draw <= _last, false)")).drop(
        "_draw", "_last"
    )


def sample_batch(accounts_df: DataFrame, batch_size: int = 1_000) -> DataFrame:
    """Return the first ``batch_size`` test accounts by ``row_id``, without the label and split columns.

    The cutoff is found from the IDs alone. Features are then read with a filter that skips most of the table.
    """
    test_df = require_columns(filter_by_split(accounts_df, TEST), "row_id")
    (max_row_id,) = (
        test_df.select("row_id")
        .orderBy("row_id")
        .limit(batch_size)
        .agg(F.max("row_id"))
        .first()
    )
    return nullify_non_finite(
        select_columns(
            test_df.filter(F.col("row_id") <= max_row_id), ["row_id", *FEATURES]
        )
    )
