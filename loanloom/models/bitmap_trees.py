"""Batch inference for shallow trees using bitmaps with one bit per row.

Row-by-row traversal needs several random memory reads per level. Instead, each distinct split is evaluated once for
the whole batch and stored as a bitmap. A node's rows are its parent's rows masked by the split, so one CPU instruction
routes 64 or more rows. Every node is visited, so this is only faster for shallow trees.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A row's decision path uses one bit per level and must fit in one byte.
MAX_DEPTH = 8
# Number of (row, tree) pairs processed together, sized so that their bitmaps stay in the CPU cache.
_PAIRS_PER_GROUP = 1 << 16


@dataclass(frozen=True)
class BitmapTrees:
    """Trees padded to a uniform depth. Methods take a batch as a sequence of columns, one per input slot.

    ``slots`` and ``cuts`` define the distinct splits, sorted by slot; slot -1 marks padding below a leaf. ``tests``
    holds the split index by node position (in level order) and tree, and ``values`` the leaf value by tree and path.
    Bit ``k`` of a path, or of a position within its level, is set if the input exceeded the cut at level ``k``.
    """

    slots: np.ndarray
    cuts: np.ndarray
    tests: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        slots: np.ndarray,
        cuts: np.ndarray,
        children: np.ndarray,
        values: np.ndarray,
        depth: int,
    ) -> "BitmapTrees":
        """Build bitmap trees from the node arrays of a ``Forest``."""
        levels = [roots[None, :]]
        for _ in range(max(depth, 1)):
            levels.append(np.vstack([children[levels[-1], 0], children[levels[-1], 1]]))
        is_leaf = children[:, 0] == np.arange(len(children))
        unique_splits, split_ids = np.unique(
            np.c_[np.where(is_leaf, -1, slots), cuts], axis=0, return_inverse=True
        )
        node_splits = split_ids.ravel()[np.vstack(levels[:-1])]
        leaf_values = values[levels[-1]].T.copy()
        return cls(
            unique_splits[:, 0].astype(int),
            unique_splits[:, 1],
            node_splits,
            leaf_values,
        )

    def tree_margins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the leaf value for each tree and row."""
        bitmaps = self._above(columns)
        n_rows = len(columns[0])
        group_size = max(_PAIRS_PER_GROUP // n_rows, 1)
        groups = np.split(
            self.tests, range(group_size, len(self.values), group_size), axis=1
        )
        paths = (
            path
            for node_splits in groups
            for path in _paths(bitmaps, node_splits, n_rows)
        )
        margins = np.empty((len(self.values), n_rows), dtype=np.int64)
        for tree, path in enumerate(paths):
            margins[tree] = self.values[tree].take(path)
        return margins

    def swap_changes(
        self,
        own: Sequence[np.ndarray],
        donor: Sequence[np.ndarray],
        margins: np.ndarray,
    ) -> np.ndarray:
        """Return the change in total margin, per slot and row, when that slot of ``own`` takes the ``donor`` value.

        ``margins`` is the ``tree_margins`` of ``own``. Only slots on a row's original decision path can affect a tree,
        so each tree is evaluated once per level rather than once per slot.
        """
        bitmaps = np.vstack([self._above(own), self._above(donor)])
        n_rows = margins.shape[1]
        deltas = np.zeros((len(own), n_rows), dtype=np.int64)
        for node_splits, slots, values, baseline in zip(
            *self._swaps, self.values, margins
        ):
            paths = _paths(bitmaps, node_splits, n_rows)
            changed_idx = np.flatnonzero(paths != paths[-1])
            levels = changed_idx // n_rows
            path = paths.take(changed_idx).astype(np.intp)
            row_idx = changed_idx - levels * n_rows
            slot = slots.take(levels * len(values) + path)
            np.add.at(
                deltas.ravel(),
                slot * n_rows + row_idx,
                values.take(path) - baseline.take(row_idx),
            )
        return deltas

    @cached_property
    def _swaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-tree lookup tables: the split index by node position and variant, and the split slot by level and path.

        Variant ``k`` swaps the slot that a path first splits on at level ``k``; the last variant is the unswapped
        baseline. The donor's split indices follow those of the original row.
        """
        paths = np.arange(self.values.shape[1])
        widths = 1 << np.arange(len(paths).bit_length() - 1)[:, None]
        slots = self.slots[self.tests.T].take(widths - 1 + paths % widths, axis=1)
        first_level = np.hstack(
            [
                (slots == slots[:, [k]]).argmax(axis=1)[:, : 1 << k]
                for k in range(len(widths))
            ]
        )
        is_swapped = first_level[:, :, None] == np.arange(len(widths) + 1)
        return self.tests.T[:, :, None] + is_swapped * len(self.slots), slots

    @cached_property
    def _spans(self) -> dict[int, slice]:
        """The slice of split indices for each slot that is used in a split."""
        return {
            slot: slice(*np.searchsorted(self.slots, [slot, slot + 1]))
            for slot in set(self.slots.tolist()) - {-1}
        }

    def _above(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return one bitmap per split, marking the rows that exceed its cut point."""
        n_bytes = -(-len(columns[0]) // 8)
        bitmaps = np.zeros((len(self.slots), -(-n_bytes // 8)), dtype=np.uint64)
        for slot, span in self._spans.items():
            is_left = np.ascontiguousarray(columns[slot]) <= self.cuts[span, None]
            bitmaps.view(np.uint8)[span, :n_bytes] = ~np.packbits(is_left, axis=1)
        return bitmaps


def _paths(bitmaps: np.ndarray, node_splits: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's decision path in each tree, given ``node_splits`` indexed by node position and tree."""
    node_masks = np.empty(
        (len(node_splits) + 1, node_splits.shape[1], bitmaps.shape[1]), dtype=np.uint64
    )
    branches = []
    node_masks[0] = ~np.uint64(0)
    while (width := 1 << len(branches)) < len(node_masks):
        left = node_masks[:width]
        right = node_masks[width : 2 * width]
        bitmaps.take(
            node_splits[width - 1 : 2 * width - 1], axis=0, out=right, mode="clip"
        )
        right &= left
        left ^= right
        branches.append(np.bitwise_or.reduce(right, axis=0))
    paths = np.zeros((node_splits.shape[1], n_rows), dtype=np.uint8)
    for branch in reversed(branches):
        paths += paths
        paths += np.unpackbits(branch.view(np.uint8), axis=1, count=n_rows)
    return paths
