"""Tests comparing bitmap tree evaluation with row-by-row tree traversal."""

from dataclasses import replace

import numpy as np
import pytest

from loanloom.models.bitmap_trees import MAX_DEPTH
from loanloom.models.forest import Forest


def make_unbalanced_forest(
    rng: np.random.Generator, depth: int, n_trees: int
) -> Forest:
    nodes, children = [], []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append(
            (rng.integers(5), float(rng.integers(-3, 4)), rng.integers(-(2**50), 2**50))
        )
        children.append([node_id, node_id])
        if remaining_depth and rng.random() < 0.85:
            children[node_id] = [
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            ]
        return node_id

    roots = [build_subtree(depth) for _ in range(n_trees)]
    slots, thresholds, values = map(np.array, zip(*nodes))
    return Forest(np.array(roots), slots, thresholds, np.array(children), values, depth)


@pytest.mark.parametrize("depth", [0, 1, 7, MAX_DEPTH])
@pytest.mark.parametrize("n_rows", [1, 64, 3_001])
def test_bitmap_margins_and_swap_changes_match_traversal(monkeypatch, depth, n_rows):
    rng = np.random.default_rng(depth)
    forest = make_unbalanced_forest(rng, depth, 30)
    inputs, donor_inputs = rng.integers(-4, 5, size=(2, n_rows, 6)).astype(float)
    traversal_forest = replace(forest, depth=MAX_DEPTH + 1)
    expected_margins = traversal_forest.tree_margins(inputs)
    expected_changes = traversal_forest.swap_changes(
        inputs, donor_inputs, expected_margins
    )
    monkeypatch.setattr(
        Forest, "_step", lambda *_: pytest.fail("a shallow tree needs no walk")
    )
    assert np.array_equal(forest.tree_margins(inputs), expected_margins)
    assert np.array_equal(
        forest.swap_changes(inputs, donor_inputs, expected_margins), expected_changes
    )
