"""Viterbi decoding with a constant penalty for every label change.

The recurrence is sequential, but its only state is each label's score gap to the best label, capped at the penalty.
Items are therefore split into short lanes that are processed in parallel from a speculative initial state, and a lane
is recomputed until its initial state matches the previous lane's final state. Scores are integers, so the convergence
check is exact and the result equals that of the sequential recurrence, for one long sequence or many short ones.
"""

import numpy as np

from loanloom.llm.words import lengths_to_offsets

LANE_ITEMS = 128


def viterbi_decode(scores: np.ndarray, lengths: np.ndarray, penalty: int) -> np.ndarray:
    """Return each item's label on the path that maximizes the sum of ``scores[item, label]`` minus penalties.

    The items form consecutive sequences of the given ``lengths``. Ties are broken by preferring to keep the current
    label, then by the lowest label.
    """
    if not len(scores):
        return np.zeros(0, dtype=np.int64)
    offsets = lengths_to_offsets(lengths[lengths > 0])
    gaps = _compute_score_gaps(scores, offsets[:-1], penalty)
    # Backpointers: for each item and label, the index where that label's run starts.
    run_starts = np.zeros(scores.shape, dtype=np.int32)
    run_starts[1:] = (gaps[:-1] > penalty) * np.arange(1, len(scores), dtype=np.int32)[
        :, None
    ]
    run_starts[offsets[:-1]] = offsets[:-1, None]
    np.maximum.accumulate(run_starts, axis=0, out=run_starts)

    labels = np.full(len(scores), -1)
    first, last = offsets[:-1], offsets[1:] - 1
    while len(last):
        label = gaps[last].argmin(axis=1)
        start = run_starts[last, label]
        labels[start] = label
        first, last = first[start > first], start[start > first] - 1
    starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[starts], np.diff(starts, append=len(labels)))


def _compute_score_gaps(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, per item and label, the score gap between the best path overall and the best one ending in that label."""
    n_items, n_labels = scores.shape
    n_lanes = -(-n_items // LANE_ITEMS)
    padded = np.pad(scores, [(0, n_lanes * LANE_ITEMS - n_items), (0, 0)])
    emissions = padded.reshape(n_lanes, LANE_ITEMS, n_labels).transpose(1, 2, 0).copy()
    # No transition penalty applies at the start of a sequence.
    costs = np.full(n_lanes * LANE_ITEMS, penalty, dtype=scores.dtype)
    costs[sequence_starts] = 0
    costs = costs.reshape(n_lanes, LANE_ITEMS).T

    gaps = np.empty_like(emissions)
    initial_gaps = np.zeros((n_labels, n_lanes), dtype=scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        gaps[..., stale_lanes] = _run_forward_pass(
            emissions.take(stale_lanes, axis=2),
            costs.take(stale_lanes, axis=1),
            initial_gaps[:, stale_lanes],
        )
        final_gaps = np.minimum(gaps[-1, :, :-1], costs[0, 1:])
        stale_lanes = (
            np.flatnonzero((final_gaps != initial_gaps[:, 1:]).any(axis=0)) + 1
        )
        initial_gaps[:, 1:] = final_gaps
    return gaps.transpose(2, 0, 1).reshape(-1, n_labels)[:n_items]


def _run_forward_pass(
    emissions: np.ndarray, costs: np.ndarray, gap: np.ndarray
) -> np.ndarray:
    """Overwrite each step's emission scores in place with the score gaps after that step."""
    for emission, cost in zip(emissions, costs):
        emission -= np.minimum(gap, cost)
        gap = np.subtract(emission.max(axis=0), emission, out=emission)
    return emissions
