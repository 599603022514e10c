"""Single-pass aggregation over multiple reporting dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.demographics import BATCH_DIMENSIONS, Dimension
from loanloom.functions.sql import literal_array, named

GROUP_KEYS = ("dimension_no", "group_no")


def get_available_dimensions(
    df: DataFrame, dimensions: Sequence[Dimension] = BATCH_DIMENSIONS
) -> list[Dimension]:
    """Return the dimensions whose source column is in ``df`` or that need no source column."""
    return [dim for dim in dimensions if dim.source is None or dim.source in df.columns]


def expand_groups(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Explode each row into one row per dimension with a non-null group key, adding ``GROUP_KEYS``."""
    available_dims = get_available_dimensions(df, dimensions)
    keys = [
        dim.key(dim.source) if dim in available_dims else F.lit(None).cast("int")
        for dim in dimensions
    ]
    return df.select("*", F.posexplode(F.array(*keys)).alias(*GROUP_KEYS)).filter(
        "group_no IS NOT NULL"
    )


def label_groups(
    groups_df: DataFrame, dimensions: Sequence[Dimension], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``dimension`` and ``group_value`` labels, keeping ``group_no`` as a sort key."""
    labels = F.array(*[dim.label(F.col("group_no")) for dim in dimensions])
    return groups_df.withColumn(
        "group_value", F.get(labels, "dimension_no")
    ).selectExpr(
        *by,
        f"{literal_array(dim.name for dim in dimensions)}[dimension_no] AS dimension",
        "group_value",
        *[name for name in groups_df.columns if name not in (*by, "dimension_no")],
    )


def aggregate_by_dimensions(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count ``n`` and ``agg_exprs`` for each group of every dimension."""
    groups_df = (
        expand_groups(df, dimensions)
        .groupBy(*by, *GROUP_KEYS)
        .agg(*named(n="count(1)"), *agg_exprs)
    )
    return label_groups(groups_df, dimensions, by)


def rank_groups_by_size(
    df: DataFrame,
    dimensions: Sequence[Dimension] = BATCH_DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return group sizes with an ascending ``size_rank``, breaking ties by lower code or younger age band."""
    size_window = Window.partitionBy(*by, "dimension").orderBy("n", "group_no")
    ranked_df = aggregate_by_dimensions(df, dimensions, [], by).withColumn(
        "size_rank", F.row_number().over(size_window)
    )
    return ranked_df.drop("group_no")
