"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loanloom.functions.sql import named, quoted, unique_column_name
from loanloom.session import checkpoint, collect_bounded, get_shuffle_partitions

# Hot keys are detected from a sample. Any key outside the top 100 accounts for under 1% of the rows.
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 100

# The Bloom filter is broadcast as at most MAX_BLOOM_WORDS 64-bit words. At the target keys per word, the false
# positive rate is under 1%. Above the maximum keys per word, the filter is not worth building.
MAX_BLOOM_WORDS = 1 << 21
TARGET_BLOOM_KEYS_PER_WORD = 4
MAX_BLOOM_KEYS_PER_WORD = 24

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table; ``how`` is left, inner, left_semi or left_anti.

    If the lookup fits in ``broadcast_bytes`` (default: the session's broadcast threshold), it is broadcast
    and ``df`` is not shuffled. Otherwise both sides are shuffled and the hot keys of ``df`` are salted.
    The size check scans the lookup, so it should be a stored or checkpointed table.
    """
    if fits_broadcast(lookup_df, broadcast_bytes):
        return _equi_join(df, F.broadcast(lookup_df), keys, how, match_nulls)
    return _salted_shuffle_join(df, lookup_df, keys, how, match_nulls)


def selective_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    broadcast_bytes: int | None = None,
    pin: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, optimized for wide or very large inputs with few matching rows.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only candidate rows
    that pass it are shuffled. Left and anti joins scan ``df`` again for the remaining rows. If ``df`` is expensive
    to compute, pass ``pin`` to materialize the candidates so that hot key detection does not recompute them.
    """
    if fits_broadcast(lookup_df, broadcast_bytes):
        return _equi_join(df, F.broadcast(lookup_df), keys, how, match_nulls)
    n_keys = lookup_df.count()
    if n_keys > MAX_BLOOM_KEYS_PER_WORD * MAX_BLOOM_WORDS:
        return _salted_shuffle_join(df, lookup_df, keys, how, match_nulls)

    key_hash = _key_hash_sql(df, lookup_df, keys)
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    word_index = f"pmod({key_hash}, {min(n_keys // TARGET_BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    bloom_df = checkpoint(
        lookup_df.groupBy(*named(**{word_col: word_index})).agg(
            *named(**{bits_col: f"bit_or({mask})"})
        )
    )
    probe_df = df.join(
        F.broadcast(bloom_df), F.expr(f"{word_index} = {word_col}"), "left"
    )
    might_match = F.expr(f"({mask}) & ~nvl({bits_col}, 0L) = 0")
    candidates_df, unmatched_df = (
        probe_df.filter(condition).drop(word_col, bits_col)
        for condition in (might_match, ~might_match)
    )
    joined_df = _salted_shuffle_join(
        pin(candidates_df) if pin else candidates_df, lookup_df, keys, how, match_nulls
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def attach_thresholds(
    df: DataFrame, thresholds_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's threshold columns to its rows, or nulls if the group has no thresholds.

    Without ``by``, ``thresholds_df`` must have at most one row, whose values are added as literals.
    Existing columns of ``df`` with the same names are replaced.
    """
    fields = [field for field in thresholds_df.schema if field.name not in by]
    if by:
        base_df = df.drop(*[field.name for field in fields])
        return lookup_join(base_df, checkpoint(thresholds_df), by, match_nulls=True)
    threshold_rows = collect_bounded(
        thresholds_df, 1, "row of thresholds for an ungrouped table"
    )
    values = threshold_rows[0].asDict() if threshold_rows else {}
    return df.withColumns(
        {
            field.name: F.lit(values.get(field.name)).cast(field.dataType)
            for field in fields
        }
    )


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether the table's measured size is within ``max_bytes``, or else ``spark.sql.autoBroadcastJoinThreshold``.

    The row count, which Parquet has in its footers, settles it for a large table. Nothing fits in a
    session that has turned broadcasts off.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    remaining_bytes = (max_bytes or threshold) - df.count() * 8 * (len(df.columns) + 1)
    size_exprs = [
        _byte_size_sql(field)
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if size_exprs and remaining_bytes >= 0:
        remaining_bytes -= sum(
            df.selectExpr(*[f"nvl(sum({expr}), 0)" for expr in size_exprs]).first()
        )
    return remaining_bytes >= 0


def _salted_shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_hash = _key_hash_sql(df, lookup_df, keys)
    hot_key_hashes = _find_hot_key_hashes(df, key_hash)
    if not hot_key_hashes:
        return _equi_join(df, lookup_df, keys, how, match_nulls)

    # Salt by input partition ID: it spreads even duplicate rows and is stable across task retries.
    salt_col = _unique_column_name(df, lookup_df, "_salt")
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot_key = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    salted_df = df.withColumn(
        salt_col, F.expr(f"IF({is_hot_key}, pmod(spark_partition_id(), {n_salts}), 0)")
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.expr(f"explode(sequence(0, IF({is_hot_key}, {n_salts - 1}, 0)))")
    )
    return _equi_join(
        salted_df, replicated_df, [*keys, salt_col], how, match_nulls
    ).drop(salt_col)


def _byte_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"8L * array_size({quoted(field.name)})"
    return f"octet_length(string({quoted(field.name)}))"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _key_hash_sql(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the join keys, cast to common types so equal keys hash the same in both tables."""
    quoted_keys = list(map(quoted, keys))
    common_dtypes = (
        df.selectExpr(*quoted_keys).union(lookup_df.selectExpr(*quoted_keys)).dtypes
    )
    return f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtype})' for key, dtype in common_dtypes)})"


def _find_hot_key_hashes(df: DataFrame, key_hash: str) -> list[int]:
    counts_df = (
        df.selectExpr(f"{key_hash} AS key")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys_df = counts_df.filter(
        F.col("count") >= HOT_KEY_MIN_ROWS * HOT_KEY_SAMPLE_FRACTION
    )
    return [row.key for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {
        key: _unique_column_name(left, right, f"_key{index}")
        for index, key in enumerate(keys)
    }
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _unique_column_name(left: DataFrame, right: DataFrame, name: str) -> str:
    while (
        candidate := unique_column_name(left, unique_column_name(right, name))
    ) != name:
        name = candidate
    return name
