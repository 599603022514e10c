"""Tests that permutation importance packs score changes into few shuffle rows and counts concordant pairs exactly."""

import numpy as np
import pytest

from loanloom.models import importance
from tests.support import pairwise_auc


@pytest.mark.parametrize("edges", [[], [0.2, 0.5, 0.500001, 0.9, 7.0]])
def test_packed_score_changes_limit_shuffle_rows_and_give_exact_auc_per_trial(
    frame, edges
):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=200).tolist()
    base_scores = np.where(rng.random(200) < 0.4, 0.5, rng.random(200)).tolist()
    trials = {
        (slot, repeat): rng.random(200).round(2).tolist()
        for slot in (0, 3)
        for repeat in (1, 2)
    }
    rows = [
        (*trial, *row)
        for trial, scores in (trials | {(None, 1): base_scores}).items()
        for row in zip(labels, base_scores, scores)
    ]
    swaps_df = frame(
        rows, "slot int, repeat int, bad int, own_score double, new_score double"
    ).repartition(3)

    packed_df = importance._pack_moves(swaps_df, 2, edges)
    assert packed_df.count() <= 3 * (len(edges) + 1)
    deltas = importance._compute_concordance_deltas(packed_df, 2).collect()
    n_pairs = sum(labels) * (200 - sum(labels))
    base_auc = pairwise_auc(zip(base_scores, labels))
    assert [
        row.gained / n_pairs for row in deltas if row.slot is None
    ] == pytest.approx([base_auc], abs=1e-12)
    actual = {
        (row.slot, row.repeat): base_auc + row.gained / n_pairs
        for row in deltas
        if row.slot is not None
    }
    assert actual == pytest.approx(
        {trial: pairwise_auc(zip(scores, labels)) for trial, scores in trials.items()},
        abs=1e-12,
    )
