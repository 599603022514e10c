"""Partition rows into size-balanced shards with similar metadata, using a k-d tree.

Each node is split along its widest dimension at the weighted median until every leaf reaches the target size.
A node with an odd leaf count is split at the corresponding weighted quantile instead. All nodes at a level
are split together, and each median is computed exactly by iterative histogram refinement, so rows are
neither sorted nor shuffled while the tree is built.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.functions.sql import named, to_column
from loanloom.llm.frames import join_lookup, add_group_row_number
from loanloom.staging import ScratchDir, store

# Total bins per pass across a level's nodes, and the minimum per node. These bound the rows collected to the driver.
HISTOGRAM_BINS = 16_384
MIN_NODE_BINS = 16

ROWS_PER_FILE = 100_000

# A position along a dimension packs the coordinate into the high bits and a tie-breaking hash into the low bits.
_GRID_SIZE = 1 << 30
_HEAVY_GROUP_TIES = 1 << 20


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    weight_col: str,
    id_col: str,
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group_col: str | None = None,
    max_group_share: float = math.inf,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based index within the shard), replacing any columns with those names.

    Pass either ``n_shards`` or ``target_bytes`` per shard, in the unit of ``weight_col``. ``df`` is materialised
    once, so it should hold metadata rather than text. Numeric dimensions are compared by their range within a node
    relative to their global range. Other types are treated as categorical and ordered by hash.
    Rows with the same ``group_col`` map to one point and therefore one shard, regardless of group weight. To limit
    skew, set ``max_group_share``: groups weighing more than that fraction of a shard may then be split.

    Null or non-finite coordinates are treated as the minimum, null or negative weights as 0, and null groups as
    ungrouped. Ties are broken by a hash of the id, weight, group and coordinates; rows equal in all of these get
    the same shard and distinct slots. With fewer rows than shards, some shards stay empty. Empty input returns
    an empty result.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and a positive value for either n_shards or target_bytes"
        )
    group_key = to_column(group_col) if group_col else F.lit(None)
    row_hash = F.xxhash64(group_key, *map(to_column, (id_col, weight_col, *dimensions)))
    with ScratchDir(df.sparkSession, "kd-tree") as scratch:
        raw_points = scratch.store(
            df.select(
                F.struct("*").alias("row"),
                row_hash.alias("row_hash"),
                F.when(group_key.isNull(), row_hash)
                .otherwise(F.xxhash64(group_key))
                .alias("group_hash"),
                F.greatest(to_column(weight_col).cast("long"), F.lit(0)).alias(
                    "weight"
                ),
                *[
                    _to_coordinate(df, name).alias(f"x{axis}")
                    for axis, name in enumerate(dimensions)
                ],
            )
        )
        axes = [f"x{axis}" for axis in range(len(dimensions))]
        root_extent = _compute_node_extents(
            raw_points.withColumn("node", F.lit(0)), axes
        ).get(0)
        total_weight = root_extent.weight if root_extent else 0
        n_shards = n_shards or max(1, math.ceil(total_weight / target_bytes))
        points = scratch.store(
            _quantize_coordinates(
                raw_points,
                axes,
                root_extent,
                max_group_share * max(total_weight, 1) / n_shards,
                scratch,
            )
        )
        assignments = store(
            _build_kd_tree(points, axes, n_shards).select("row", "row_hash", "node"),
            "shards",
        )
    numbered = add_group_row_number(assignments, "node", ["row_hash"], "slot")
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return numbered.select(
        *[F.col("row")[name].alias(name) for name in data_cols],
        F.col("node").alias("shard"),
        "slot",
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new directory as Parquet, partitioned by ``shard``.

    Each file holds ``rows_per_file`` consecutive slots in order, so multiple tasks can write a large shard in parallel.
    Empty shards get no ``shard=N`` directory.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    partitioned = df.repartition(
        "shard", F.expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def _to_coordinate(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, NumericType):
        value = to_column(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(
        to_column(name).isNotNull(), F.xxhash64(to_column(name)).cast("double")
    )


def _compute_node_extents(points: DataFrame, axes: Sequence[str]) -> dict[int, Row]:
    """Collect each node's total ``weight`` and its per-axis bounds, ``lows`` and ``highs``."""
    lows = F.array(*map(F.min, axes)).alias("lows")
    highs = F.array(*map(F.max, axes)).alias("highs")
    return {
        row.node: row
        for row in points.groupBy("node")
        .agg(F.sum("weight").alias("weight"), lows, highs)
        .collect()
    }


def _quantize_coordinates(
    raw_points: DataFrame,
    axes: Sequence[str],
    root_extent: Row | None,
    max_group_weight: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Scale coordinates to integers and add the tie-breaker ``tie``. Rows in a group use its minimum coordinates."""
    group_stats = raw_points.groupBy("group_hash").agg(
        *named(
            members="count(1)",
            group_weight="sum(weight)",
            **{f"group_{axis}": f"min({axis})" for axis in axes},
        )
    )
    salt = F.when(
        F.col("group_weight") > max_group_weight,
        F.pmod("row_hash", F.lit(_HEAVY_GROUP_TIES)),
    ).otherwise(0)
    tie_breaker = F.pmod(F.col("group_hash").bitwiseXOR(salt), F.lit(_GRID_SIZE)).alias(
        "tie"
    )

    def quantize_axis(axis_index: int, axis: str) -> Column:
        low, high = (
            F.lit(root_extent and root_extent[bound][axis_index]).cast("double")
            for bound in ("lows", "highs")
        )
        fraction = F.try_divide(
            F.nvl(f"group_{axis}", axis) / 2 - low / 2, high / 2 - low / 2
        )
        return F.nvl((fraction * (_GRID_SIZE - 1)).cast("long"), F.lit(0)).alias(axis)

    quantized_cols = [
        quantize_axis(axis_index, axis) for axis_index, axis in enumerate(axes)
    ]
    with_group_stats = join_lookup(
        raw_points, scratch.store(group_stats.filter("members > 1")), ["group_hash"]
    )
    return with_group_stats.select(
        "row", "row_hash", "weight", tie_breaker, *quantized_cols
    )


def _build_kd_tree(points: DataFrame, axes: Sequence[str], n_shards: int) -> DataFrame:
    """Assign each point to a leaf ``node``. A node's id is the first shard number in its subtree."""
    points, leaf_counts = points.withColumn("node", F.lit(0)), {0: n_shards}
    while leaf_counts := {
        node: n_leaves for node, n_leaves in leaf_counts.items() if n_leaves > 1
    }:
        extents = {
            node: extent
            for node, extent in _compute_node_extents(points, axes).items()
            if node in leaf_counts
        }
        searches = {
            node: _init_split_search(extent, leaf_counts[node])
            for node, extent in extents.items()
        }
        cuts = _find_weighted_medians(points, axes, searches)
        splits = {
            node: dict(
                axis=searches[node]["axis"], cut=cut, left=leaf_counts[node] // 2
            )
            for node, cut in cuts.items()
        }
        child = F.expr("int(node + IF(position > plan.cut, plan.left, 0))")
        points = _with_axis_position(
            points, axes, splits, "axis int, cut long, left int"
        ).withColumn("node", child)
        left_children = [(node, leaf_counts[node] // 2) for node in splits]
        leaf_counts = dict(
            left_children
            + [
                (node + n_left, leaf_counts[node] - n_left)
                for node, n_left in left_children
            ]
        )
    return points


def _init_split_search(extent: Row, n_leaves: int) -> dict:
    """Return the node's widest axis, the position range along it and the target weight of the left child."""
    axis = max(range(len(extent.lows)), key=lambda i: extent.highs[i] - extent.lows[i])
    low = extent.lows[axis] * _GRID_SIZE
    high = (extent.highs[axis] + 1) * _GRID_SIZE - 1
    return dict(
        axis=axis,
        low=low,
        high=high,
        wanted=extent.weight * (n_leaves // 2) // n_leaves,
    )


def _find_weighted_medians(
    points: DataFrame, axes: Sequence[str], searches: Mapping[int, dict]
) -> dict[int, int]:
    """For each node, find the inclusive upper bound that brings the left child's weight closest to its target."""
    cuts = {}
    while searches:
        positioned = _with_axis_position(
            points, axes, searches, "axis int, low long, high long"
        )
        n_bins = max(MIN_NODE_BINS, HISTOGRAM_BINS // len(searches))
        bin_number = F.expr(
            f"(position - plan.low) div ((plan.high - plan.low) div {n_bins} + 1)"
        ).alias("bin")
        bins = positioned.filter("position BETWEEN plan.low AND plan.high").groupBy(
            "node", bin_number
        )
        histogram = bins.agg(
            *named(low="min(position)", high="max(position)", weight="sum(weight)")
        ).drop("bin")

        next_searches = {}
        remaining_weight = {node: search["wanted"] for node, search in searches.items()}
        for node, low, high, weight in sorted(histogram.collect()):
            if node not in remaining_weight:
                continue
            if remaining_weight[node] > weight:
                remaining_weight[node] -= weight
            elif low == high:
                cuts[node] = (
                    low if 2 * remaining_weight.pop(node) >= weight else low - 1
                )
            else:
                next_searches[node] = searches[node] | dict(
                    low=low, high=high, wanted=remaining_weight.pop(node)
                )
        searches = next_searches
    return cuts


def _with_axis_position(
    points: DataFrame, axes: Sequence[str], plans: Mapping[int, dict], plan_schema: str
) -> DataFrame:
    """Add the ``plan`` of each point's node, if any, and the point's ``position`` along the plan's axis."""
    plans_json = json.dumps(
        [plans.get(node) for node in range(max(plans, default=0) + 1)]
    )
    plans_by_node = F.from_json(F.lit(plans_json), f"array<struct<{plan_schema}>>")
    with_plan = points.withColumn("plan", F.get(plans_by_node, "node"))
    return with_plan.withColumn(
        "position", F.get(F.array(*axes), "plan.axis") * _GRID_SIZE + F.col("tie")
    )
