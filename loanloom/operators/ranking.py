"""Distributed row numbering over a whole table or groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, named
from loanloom.operators.lookup import lookup_join
from loanloom.session import checkpoint


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1 and sorted by ``order_by``.

    Equivalent to ``row_number`` over a window, but uses a range-partitioned sort to distribute large groups
    across tasks. The range key includes the input partition ID so identical rows are distributed too.
    """
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*by, *order_by, "_source")
        .sortWithinPartitions(*by, *order_by)
        .drop("_source")
    )
    return number_sorted_rows(sorted_df, F.spark_partition_id(), by, name)


def number_sorted_rows(
    df: DataFrame, block_id: Column, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Number presorted rows by ``block_id``, then by their position in the block's partition.

    A group's rows must be contiguous within a block. The input is not shuffled. It is checkpointed
    so that task retries cannot change the row order after the offsets are computed.
    """
    checkpointed_df = checkpoint(
        df.withColumns({"_block": block_id, "_serial": F.monotonically_increasing_id()})
    )
    block_stats_df = checkpointed_df.groupBy(*by, "_block").agg(
        *named(length="count(1)", last="max(_serial)")
    )
    cumulative_count = F.sum("length").over(Window.partitionBy(*by).orderBy("_block"))
    offsets_df = block_stats_df.select(
        *by, "_block", (cumulative_count - F.col("last")).alias("_shift")
    )
    joined_df = lookup_join(
        checkpointed_df, checkpoint(offsets_df), [*by, "_block"], match_nulls=True
    )
    return joined_df.withColumn(name, F.expr("_serial + _shift")).drop(
        "_block", "_serial", "_shift"
    )
