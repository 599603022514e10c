"""Histogram-based training of MLlib gradient-boosted trees for large tables.

The thresholds, loss and split selection match MLlib, as does running one Spark job over all rows per tree level, but
the per-row cost is much lower. Each row is cached as one bin code per source column plus its margin. Only the smaller
child of a split is aggregated; its sibling's histogram is derived by subtraction from the parent.

Residuals are summed as integers, so the sums are independent of partitioning. Ties between splits go to the first
candidate, whereas in MLlib they are decided by rounding error.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from loanloom.config import Boosting
from loanloom.models.binning import Bins, fit_bins
from loanloom.models.encoding import InputReader
from loanloom.session import new_staging_path, owns_staging, shared_folder
from loanloom.sources.files import resolve, write_text
from loanloom.workers import settle_worker, configure_worker_pythonpath

# Rows per cached block. Small enough for a task to route one block while the next is being transferred.
BLOCK_ROWS = 1 << 16
# Maximum number of rows a task aggregates at once.
RUN_ROWS = 1 << 17
# Low-cardinality columns share a joint histogram, up to this many code combinations.
MAX_JOINT_CODES = 256
# Every task returns a full set of histograms, so prefer fewer, larger tasks.
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 4_000_000
# Above this task count, histograms are partially reduced on the executors first.
MAX_DIRECT_TASKS = 32
ROUNDS_PER_CHECKPOINT = 10


class BinnedBlock(NamedTuple):
    """A block of rows: bin ``codes`` by column, ``signs`` (1 for bad, -1 for good) and current margins (half log-odds)."""

    codes: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


@dataclass
class Node:
    """A node's row count, weight and mean residual. An internal node's children are at ``low`` and ``low + 1``."""

    n: int
    weight: float
    mean: float
    split: int = -1
    gain: float = -1.0
    low: int = -1


class Residuals(NamedTuple):
    """Tree targets quantized to ``unit``: label signs for the ``first`` tree, then the negative log loss gradient."""

    first: bool
    bad_weight: float
    unit: float

    def measures(
        self, signs: np.ndarray, margins: np.ndarray
    ) -> list[np.ndarray | None]:
        """Return per-row histogram weights: 1 (as None), the weighted residual and, with class weighting, the label."""
        residuals = (
            signs if self.first else 4 * signs / (1 + np.exp(2 * signs * margins))
        ) / self.unit
        if self.bad_weight == 1:
            return [None, np.rint(residuals)]
        return [
            None,
            np.rint(residuals * np.where(signs > 0, self.bad_weight, 1)),
            (signs > 0).astype(float),
        ]

    def weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the total weight and mean residual from summed ``measures``."""
        weight = (
            sums[0]
            if self.bad_weight == 1
            else sums[0] - sums[2] + self.bad_weight * sums[2]
        )
        return weight, sums[1] / np.where(weight > 0, weight, 1) * self.unit


def fit_histogram_gbt(
    booster: GBTClassifier,
    train_df: DataFrame,
    slot_groups: Sequence[Sequence[int]],
    settings: Boosting,
    bad_weight: float = 1,
    reader: InputReader = InputReader(),
) -> GBTClassificationModel:
    """Fit the model configured by ``booster`` to the inputs and ``target``. Slots in a group are mutually exclusive."""
    spark = train_df.sparkSession
    n_rows, n_bad, n_good = train_df.selectExpr(
        "count(1)", "count_if(target = 1)", "count_if(target = 0)"
    ).first()
    if n_bad + n_good < n_rows:
        raise ValueError("every target must be 0 or 1")
    bins = fit_bins(train_df, slot_groups, settings, n_rows, n_bad, bad_weight, reader)
    # Use the smallest unit for which a batch's sum is exact as a double and the sum over all rows fits in 64 bits.
    unit = 2.0 ** math.ceil(
        math.log2(4 * max(bad_weight, 1) * max(RUN_ROWS / 2**53, n_rows / 2**62))
    )
    splits = bins.splits()
    trees = []
    weights = [1.0, *[settings.learning_rate] * (booster.getMaxIter() - 1)]
    shared_folder(spark)
    blocks = _blocks(train_df, reader, bins, n_rows)
    cached = []
    checkpointed = []
    try:
        for iteration, weight in enumerate(weights):
            # A serialized cache is compressed and would have to be decompressed for every tree level.
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                checkpointed.append(blocks)
            residuals = Residuals(iteration == 0, bad_weight, unit)
            # Every root covers all rows, so compute its bin counts for the first tree and reuse them.
            root_histogram = _aggregate_histograms(
                blocks,
                partial(
                    _compute_partition_histograms,
                    {},
                    [0],
                    bins.widths,
                    residuals,
                    count=residuals.first,
                ),
            )
            if residuals.first:
                root_counts = root_histogram[0]
            root_histogram[0] = root_counts
            trees.append(
                _grow_tree(
                    blocks, root_histogram, splits, bins.widths, residuals, settings
                )
            )
            _release_storage(spark, cached[:-1], checkpointed[:-1])
            del cached[:-1], checkpointed[:-1]
            margin_updates = np.array([weight * node.mean for node in trees[-1]])
            blocks = blocks.map(
                partial(
                    _update_margins, _build_routes(trees[-1], splits), margin_updates
                )
            )
    finally:
        _release_storage(spark, cached, checkpointed)
    return _to_mllib_model(spark, booster, trees, weights, splits, len(bins.cuts))


def _blocks(df: DataFrame, reader: InputReader, bins: Bins, n_rows: int) -> RDD:
    """Encode all rows as ``BinnedBlock``s, partitioned so that each tree level runs in full waves of tasks."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed = np.vstack(
                [bins.encode(reader.matrix(batch)), np.asarray(batch["target"]) == 1]
            )
            yield pa.record_batch({"packed": [packed.tobytes()]})

    def assemble_blocks(packed_rows: Iterator[Row]) -> Iterator[np.ndarray]:
        buffer = np.zeros((len(bins.groups) + 1, 0), dtype=bins.code_type)
        for (packed,) in packed_rows:
            buffer = np.hstack(
                [buffer, np.frombuffer(packed, buffer.dtype).reshape(len(buffer), -1)]
            )
            while buffer.shape[1] > BLOCK_ROWS:
                yield buffer[:, :BLOCK_ROWS].copy()
                buffer = buffer[:, BLOCK_ROWS:]
        yield buffer

    configure_worker_pythonpath(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        math.ceil(n_rows / MIN_TASK_ROWS),
        n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)),
    )
    encoded_df = reader.select(df, "target").mapInArrow(encode_batches, "packed binary")
    matrix_rdd = encoded_df.repartition(n_partitions).rdd.mapPartitions(assemble_blocks)
    return matrix_rdd.map(
        lambda matrix: BinnedBlock(
            matrix[:-1], 2 * matrix[-1].astype(np.int8) - 1, np.zeros(matrix.shape[1])
        )
    )


def _aggregate_histograms(
    blocks: RDD, histogram_fn: Callable[[Iterator], Iterator[np.ndarray]]
) -> np.ndarray:
    histogram_rdd = blocks.mapPartitions(histogram_fn)
    return (
        histogram_rdd.treeReduce(np.add)
        if histogram_rdd.getNumPartitions() > MAX_DIRECT_TASKS
        else histogram_rdd.reduce(np.add)
    )


def _grow_tree(
    blocks: RDD,
    root_histogram: np.ndarray,
    splits: np.recarray,
    widths: list[int],
    residuals: Residuals,
    settings: Boosting,
) -> list[Node]:
    """Grow one tree level by level from ``root_histogram``. Histograms are indexed by measure, node and bin."""
    nodes: list[Node] = []

    def add_node(sums: np.ndarray) -> int:
        nodes.append(Node(int(sums[0]), *map(float, residuals.weight_and_mean(sums))))
        return len(nodes) - 1

    histograms = root_histogram
    bin_offsets = np.cumsum([0, *widths])[splits.column]
    frontier = [add_node(histograms[:, 0, : widths[0]].sum(axis=1))]
    for depth in range(settings.max_depth if len(splits) else 0):
        cumulative = histograms.cumsum(axis=2)
        right = cumulative.take(bin_offsets + splits.last, axis=2) - cumulative.take(
            bin_offsets + splits.first - 1, axis=2
        )
        left = cumulative[:, :, [widths[0] - 1]] - right
        (left_weight, left_mean), (right_weight, right_mean) = map(
            residuals.weight_and_mean, (left, right)
        )
        is_valid = np.minimum(left[0], right[0]) >= settings.min_leaf_rows
        gains = (right_mean - left_mean) ** 2 * left_weight * right_weight * is_valid
        split_nodes = []
        for frontier_idx, best_split in enumerate(gains.argmax(axis=1).tolist()):
            if gains[frontier_idx, best_split] > 0:
                node = nodes[frontier[frontier_idx]]
                node.split, node.gain, node.low = (
                    best_split,
                    float(gains[frontier_idx, best_split]) / node.weight**2,
                    len(nodes),
                )
                children = [
                    add_node(side[:, frontier_idx, best_split])
                    for side in (left, right)
                ]
                split_nodes.append(
                    (frontier_idx, *sorted(children, key=lambda child: nodes[child].n))
                )
        if not split_nodes or depth + 1 == settings.max_depth:
            break
        parents, smaller_children, larger_children = map(list, zip(*split_nodes))
        smaller_histograms = _aggregate_histograms(
            blocks,
            partial(
                _compute_partition_histograms,
                _build_routes(nodes, splits),
                smaller_children,
                widths,
                residuals,
            ),
        )
        frontier = smaller_children + larger_children
        histograms = np.concatenate(
            [smaller_histograms, histograms[:, parents] - smaller_histograms], axis=1
        )
    return nodes


def _build_routes(
    nodes: Sequence[Node], splits: np.recarray
) -> dict[int, tuple[int, ...]]:
    """Map each internal node to its left child, its split column, and the first and last bin codes routed right."""
    return {
        node_idx: (node.low, *splits.item(node.split)[2:])
        for node_idx, node in enumerate(nodes)
        if node.low > 0
    }


def _assign_leaves(routes: dict[int, tuple[int, ...]], codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Comparing a whole byte column is cheaper than selecting each node's rows."""
    index_type = np.min_scalar_type(2 * len(routes)).type

    def traverse(node_idx: int) -> np.ndarray:
        if node_idx not in routes:
            return index_type(node_idx)
        left_child, column, first_code, last_code = routes[node_idx]
        left = traverse(left_child)
        right = traverse(left_child + 1)
        is_right = (
            codes[column] == first_code
            if first_code == last_code
            else codes[column] >= first_code
        )
        return is_right.view(np.uint8) * (left ^ right) ^ left

    return np.broadcast_to(traverse(0), codes.shape[1])


def _compute_partition_histograms(
    routes: dict[int, tuple[int, ...]],
    wanted: list[int],
    widths: list[int],
    residuals: Residuals,
    blocks: Iterator,
    count: bool = True,
) -> Iterator[np.ndarray]:
    """Yield a partition's sums by measure, ``wanted`` node and bin. If ``count`` is false, row counts stay 0."""

    def select_rows(block: BinnedBlock) -> list[np.ndarray]:
        if not routes:
            return [np.zeros(len(block.signs), dtype=index_dtype), *block]
        positions = node_positions.take(
            _assign_leaves(routes, block.codes), mode="wrap"
        )
        row_indices = np.flatnonzero(positions < len(wanted))
        # All indices are in range, and wrap mode is twice as fast as bounds checking.
        return [
            array.take(row_indices, axis=-1, mode="wrap")
            for array in (positions, *block)
        ]

    settle_worker()
    index_dtype = np.min_scalar_type(len(wanted) * max(MAX_JOINT_CODES, *widths))
    column_groups = _group_columns(widths)
    node_positions, histograms = (
        np.full(2 * len(routes) + 1, len(wanted), dtype=index_dtype),
        None,
    )
    node_positions[wanted] = range(len(wanted))
    for batch in batched(map(select_rows, blocks), RUN_ROWS // BLOCK_ROWS):
        positions, codes, signs, margins = map(np.hstack, zip(*batch))
        measures = residuals.measures(signs, margins)
        if histograms is None:
            histograms = [
                np.zeros((len(measures), len(wanted), *widths[group]), dtype=np.int64)
                for group in column_groups
            ]
        for group, histogram in zip(column_groups, histograms):
            flat_indices = positions
            for column, width in zip(codes[group], widths[group]):
                flat_indices = flat_indices * width + column
            flat_indices = flat_indices.astype(np.intp)
            for sums, measure in zip(histogram, measures):
                if count or measure is not None:
                    sums += (
                        np.bincount(flat_indices, measure, sums.size)
                        .astype(np.int64)
                        .reshape(sums.shape)
                    )
    yield np.concatenate(
        [
            sums
            for histogram in histograms
            for sums in _marginalize_histogram(histogram)
        ],
        axis=2,
    )


def _group_columns(widths: list[int]) -> list[slice]:
    """Return slices of adjacent columns that share a joint histogram."""
    starts = [0]
    for column in range(1, len(widths)):
        if math.prod(widths[starts[-1] : column + 1]) > MAX_JOINT_CODES:
            starts.append(column)
    return list(map(slice, starts, [*starts[1:], len(widths)]))


def _marginalize_histogram(joint_histogram: np.ndarray) -> list[np.ndarray]:
    """Reduce a joint histogram, indexed by measure, node and code combination, to one histogram per column."""
    axes = range(2, joint_histogram.ndim)
    return [
        joint_histogram.sum(axis=tuple(other for other in axes if other != axis))
        for axis in axes
    ]


def _update_margins(
    routes: dict[int, tuple[int, ...]], steps: np.ndarray, block: BinnedBlock
) -> BinnedBlock:
    settle_worker()
    return block._replace(
        margins=block.margins + steps.take(_assign_leaves(routes, block.codes))
    )


def _release_storage(
    spark: SparkSession, cached: Sequence[RDD], saved: Sequence[RDD]
) -> None:
    """Unpersist the cached blocks and delete the checkpoints of completed iterations."""
    for blocks in cached:
        blocks.unpersist()
    for path in filter(None, (blocks.getCheckpointFile() for blocks in saved)):
        file_system, hadoop_path = resolve(spark, path)
        file_system.delete(hadoop_path, True)


@owns_staging
def _to_mllib_model(
    spark: SparkSession,
    booster: GBTClassifier,
    trees: Sequence[Sequence[Node]],
    weights: Sequence[float],
    splits: np.recarray,
    n_inputs: int,
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them back, the only way MLlib accepts fitted trees."""

    def build_metadata_json(class_name: str, params: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": n_inputs, "numTrees": len(trees)}
        return json.dumps(
            header
            | {"uid": booster.uid, "paramMap": params, "defaultParamMap": {}}
            | sizes
        )

    staging_path = new_staging_path(spark, "trees")
    tree_ids = np.arange(len(trees), dtype=np.int32)
    params = {
        param.name: booster.getOrDefault(param)
        for param in filter(booster.isSet, booster.params)
    }
    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        params | {"impurity": booster.getImpurity()},
    )
    tree_metadata = build_metadata_json(
        "regression.DecisionTreeRegressionModel", {"maxDepth": booster.getMaxDepth()}
    )
    nodes = pa.array(
        [node for tree in trees for node in _serialize_nodes(tree, splits)]
    )
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": [tree_metadata] * len(trees),
            "weights": weights,
        },
        "data": {"treeID": tree_ids.repeat(list(map(len, trees))), "nodeData": nodes},
    }
    write_text(spark, f"{staging_path}/metadata/part-00000", model_metadata)
    for name, columns in tables.items():
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(
            f"{staging_path}/{name}"
        )
    return GBTClassificationModel.read().session(spark).load(staging_path)


def _serialize_nodes(tree: Sequence[Node], splits: np.recarray) -> Iterator[dict]:
    """Yield node records with depth-first IDs. Variances affect neither splits nor scores, so they are left as NaN."""
    node_ids, stack = {}, [0]
    while stack:
        node_idx = stack.pop()
        node_ids[node_idx] = np.int32(len(node_ids))
        stack += (
            [tree[node_idx].low + 1, tree[node_idx].low]
            if tree[node_idx].low > 0
            else []
        )
    sentinel = np.int32(-1)
    for node_idx, node_id in node_ids.items():
        node = tree[node_idx]
        is_leaf = tree[node_idx].low < 0
        slot, *threshold = (sentinel,) if is_leaf else splits.item(node.split)[:2]
        yield {
            "id": node_id,
            "prediction": node.mean,
            "impurity": math.nan,
            "impurityStats": [node.weight, node.weight * node.mean, math.nan],
            "rawCount": node.n,
            "gain": node.gain,
            "leftChild": sentinel if is_leaf else node_ids[node.low],
            "rightChild": sentinel if is_leaf else node_ids[node.low + 1],
            "split": {
                "featureIndex": np.int32(slot),
                "leftCategoriesOrThreshold": threshold,
                "numCategories": sentinel,
            },
        }
