"""Flat array representation of fitted trees, used to generate scoring SQL and compute per-tree margins on executors.

MLlib needs a vector per row and only returns the sum over all trees. Per-iteration losses need the cumulative sum,
and permutation importance needs to replace individual terms. Leaf values are integers, so sums are independent of
summation order, and rows that reach the same leaves tie exactly.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel

from loanloom.functions.sql import literal
from loanloom.models.bitmap_trees import MAX_DEPTH, BitmapTrees

# Fixed-point resolution of margins, in log-odds.
MARGIN_UNIT = 2.0**-48

# Number of (row, tree) pairs traversed per chunk.
_PAIRS_PER_CHUNK = 1 << 19
_DEBUG_LINE_PATTERN = re.compile(
    r"\(weight (\S+)\)|If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|(Else)"
)


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. Traversal follows ``children[node, input > cut]``; leaves point to themselves."""

    roots: np.ndarray
    slots: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "Forest":
        """Parse the model's debug string, which lists the nodes depth-first at full precision."""
        roots = []
        nodes = []
        children = []
        parent_stack = []
        scale = 0.0
        for (
            weight,
            slot,
            threshold,
            prediction,
            else_token,
        ) in _DEBUG_LINE_PATTERN.findall(model.toDebugString):
            node_id = len(nodes)
            if weight:
                roots.append(node_id)
                # MLlib's margin is half the log-odds.
                scale = 2 * float(weight) / MARGIN_UNIT
            elif else_token:
                children[parent_stack.pop()][1] = node_id
            elif slot:
                parent_stack.append(node_id)
                nodes.append((int(slot), float(threshold), 0))
                children.append([node_id + 1, None])
            else:
                nodes.append((0, 0.0, round(scale * float(prediction))))
                children.append([node_id, node_id])
        slots, thresholds, values = map(np.array, zip(*nodes))
        return cls(
            np.array(roots),
            slots,
            thresholds,
            np.array(children),
            values,
            model.getMaxDepth(),
        )

    def margin_sql(self, input_exprs: Sequence[str]) -> str:
        """Build SQL for the fixed-point sum of all trees as nested conditionals over ``input_exprs``."""

        def build_tree_sql(node: int) -> str:
            left, right = self.children[node]
            if left == node:
                return f"{self.values[node]}L"
            return f"IF({input_exprs[self.slots[node]]} <= {literal(self.cuts[node])}, {build_tree_sql(left)}, {build_tree_sql(right)})"

        def build_sum_sql(roots: np.ndarray) -> str:
            return (
                build_tree_sql(roots[0])
                if len(roots) == 1
                else f"({' + '.join(map(build_sum_sql, np.array_split(roots, 2)))})"
            )

        # Whole-stage codegen would compile the forest into one method far beyond the JVM's size limit. A lambda
        # excludes the projection from whole-stage codegen, so it is compiled separately into many small methods.
        return f"({build_sum_sql(self.roots)} + transform(array(0L), zero -> zero)[0])"

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slice batches so that intermediate arrays stay within a few megabytes, regardless of the tree count."""
        chunk_size = max(_PAIRS_PER_CHUNK // len(self.roots), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield batch.slice(start, chunk_size)

    def tree_margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's log-odds, in multiples of ``MARGIN_UNIT``."""
        if self.depth <= MAX_DEPTH:
            return self._bitmaps.tree_margins(inputs.T).T
        row_indices, nodes = self._starts(len(inputs))
        for _ in range(self.depth):
            nodes = self._step(nodes, self._tested(inputs, row_indices, nodes))
        return self.values[nodes].reshape(len(inputs), -1)

    def staged_margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's cumulative log-odds after 0, 1, 2, ... trees, without an intercept."""
        cumulative = np.zeros((len(self.roots) + 1, len(inputs)), dtype=np.int64)
        for previous, current, margins in zip(
            cumulative, cumulative[1:], self.tree_margins(inputs).T
        ):
            np.add(previous, margins, out=current)
        return cumulative.T * MARGIN_UNIT

    def swap_changes(
        self, original: np.ndarray, donor: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Return the fixed-point margin delta per row and input when only that input takes the donor's value.

        ``margins`` are the ``tree_margins`` of ``original``. A tree is rescored only for the inputs it splits on. Deep
        trees are rescored only where a split on the row's original path changes outcome, starting from that split.
        """
        if self.depth <= MAX_DEPTH:
            return self._bitmaps.swap_changes(original.T, donor.T, margins.T).T
        row_indices, nodes = self._starts(len(original))
        deltas = np.zeros(original.shape, dtype=np.int64)
        diverged_slots = np.full((self.depth, len(row_indices)), -1)
        for level in range(self.depth):
            original_next, donor_next = (
                self._step(nodes, self._tested(inputs, row_indices, nodes))
                for inputs in (original, donor)
            )
            diverged_pairs = np.flatnonzero(original_next != donor_next)
            # Skip inputs that already diverged at an ancestor, since their path never reaches this node.
            diverged_pairs = diverged_pairs[
                (
                    diverged_slots[:level, diverged_pairs]
                    != self.slots[nodes[diverged_pairs]]
                ).all(axis=0)
            ]
            row = row_indices[diverged_pairs]
            slot = self.slots[nodes[diverged_pairs]]
            node = donor_next[diverged_pairs]
            for _ in range(level + 1, self.depth):
                original_values = self._tested(original, row, node)
                donor_values = self._tested(donor, row, node)
                node = self._step(
                    node,
                    np.where(self.slots[node] == slot, donor_values, original_values),
                )
            np.add.at(
                deltas.ravel(),
                row * original.shape[1] + slot,
                self.values[node] - margins.ravel()[diverged_pairs],
            )
            diverged_slots[level, diverged_pairs], nodes = slot, original_next
        return deltas

    @cached_property
    def _bitmaps(self) -> BitmapTrees:
        return BitmapTrees.of(
            self.roots, self.slots, self.cuts, self.children, self.values, self.depth
        )

    def _starts(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(n_rows), len(self.roots)), np.tile(
            self.roots, n_rows
        )

    def _tested(
        self, inputs: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return inputs.take(row_indices * inputs.shape[1] + self.slots.take(nodes))

    def _step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.children.take(2 * nodes + (values > self.cuts.take(nodes)))
