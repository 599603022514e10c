"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from loanloom.functions.sql import quoted
from loanloom.operators.lookup import lookup_join, selective_join
from loanloom.staging import store

# Broadcast lookup tables up to this measured size to avoid shuffling full document texts.
BROADCAST_THRESHOLD_BYTES = 32 << 20

# Row numbering uses at least this many buckets per group, and more if a bucket would exceed its target size.
MIN_NUMBERING_BUCKETS = 256
ROWS_PER_NUMBERING_BUCKET = 1_000_000


def select_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` so other columns cannot collide with an operator's intermediate columns.

    Every operator that identifies documents uses this function, and therefore requires integer ids.
    """
    if not isinstance(
        id_type := df.select(quoted(id_col)).schema[0].dataType, IntegralType | NullType
    ):
        raise TypeError(
            f"{id_col} is {id_type.simpleString()}, but ids must be integers; xxhash64 turns any id into one"
        )
    return df.selectExpr(
        f"bigint({quoted(id_col)}) AS doc_id", f"string({quoted(text_col)}) AS text"
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table on null-safe keys, broadcasting it if small and salting hot keys otherwise."""
    return lookup_join(
        df,
        lookup,
        keys,
        how,
        match_nulls=True,
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )


def join_sparse_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, without shuffling unmatched rows.

    Use this when few rows match, such as when joining detection results back to their documents.
    """
    return selective_join(
        df,
        lookup,
        keys,
        how,
        match_nulls=True,
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
        pin=materialize,
    )


def add_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in an order determined only by ``key_cols``.

    Each group is numbered in hash buckets, each offset by the total size of the preceding buckets, so no task
    processes a whole group. ``df`` is read twice and should be materialized.
    """
    n_buckets = max(MIN_NUMBERING_BUCKETS, df.count() // ROWS_PER_NUMBERING_BUCKET)
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_part")
    ) - F.col("count")
    offsets = store(
        bucketed.groupBy(group_col, "_part")
        .count()
        .select(group_col, "_part", bucket_offset.alias("_shift")),
        "shifts",
    )
    numbered = bucketed.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(group_col, "_part").orderBy(*key_cols))
        - 1,
    )
    with_offsets = join_lookup(numbered, offsets, [group_col, "_part"]).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return with_offsets.drop("_part", "_shift")


def clean_labels(
    labels: DataFrame, label_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other labels and null ids. Conflicts resolve to 1."""
    typed = labels.selectExpr(
        f"bigint({quoted(id_col)}) AS doc_id",
        f"try_cast({quoted(label_col)} AS int) AS label",
    )
    return (
        typed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
