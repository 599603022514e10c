"""Reassign points to their nearest codebook entry after a codebook update, using bounds to prune the search.

This follows Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (2012). Each point stores an
upper bound on the distance to its assigned entry, its ``b`` next closest entries with sorted lower bounds, and one
outer bound for all remaining entries. When entries move, the bounds are loosened by the distance moved, per the
triangle inequality. Only entries whose lower bound no longer exceeds the upper bound can have become the nearest,
so only their distances are recomputed.

All values are integers. Upper bounds and entry shifts round up, lower bounds round down, and ambiguous cases are
resolved with exact squared distances. The result matches an exhaustive search, with ties broken by lowest index.
"""

from typing import NamedTuple

import numpy as np

MAX_ENTRIES = 256
# Up to this limit, doubles represent every product and sum in a squared distance exactly.
MAX_SQUARED_DISTANCE = 1 << 52


class Bounds(NamedTuple):
    """Per-point distance bounds for one subspace, carried between iterations.

    Each row of ``entries`` starts with the assigned entry, and each row of ``limits`` with its upper bound. The ``b``
    tracked entries and their lower bounds follow. ``limits`` ends with the outer bound, and its lower bounds are
    non-decreasing.
    """

    entries: np.ndarray
    limits: np.ndarray

    @property
    def b(self) -> int:
        """The number of entries tracked with an individual lower bound."""
        return self.entries.shape[1] - 1

    def resized(self, b: int) -> "Bounds":
        """Return bounds that track ``b`` entries. When shrinking, the first truncated bound becomes the outer bound.

        When growing, new slots are padded with the last entry and the outer bound until a full search fills them.
        """
        padding = [(0, 0), (0, max(b - self.b, 0))]
        return Bounds(
            np.pad(self.entries[:, : b + 1], padding, "edge"),
            np.pad(self.limits[:, : b + 2], padding, "edge"),
        )


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between points and codebook entries."""
    dot_products = (points.astype(float) @ codebook.T.astype(float)).astype(np.int64)
    return squared_norms(points)[:, None] - 2 * dot_products + squared_norms(codebook)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis."""
    return np.einsum("...d,...d->...", vectors, vectors)


def search(points: np.ndarray, codebook: np.ndarray, b: int) -> Bounds:
    """Compute tight bounds by exhaustive search. ``b`` must be less than the number of entries."""
    packed = _pack_and_sort_distances(
        squared_distances(points, codebook), np.arange(len(codebook))
    )
    tight_bounds = _compute_tight_bounds(
        packed[:, np.minimum(np.arange(b + 2), len(codebook) - 1)]
    )
    return Bounds(tight_bounds.entries[:, :-1], tight_bounds.limits)


def update_bounds(
    points: np.ndarray,
    old_bounds: Bounds,
    old_codebook: np.ndarray,
    new_codebook: np.ndarray,
    b: int,
) -> tuple[Bounds, np.ndarray]:
    """Update the bounds for the change from ``old_codebook`` to ``new_codebook`` and resize them to ``b``.

    Also returns each point's candidate count: the number of tracked entries whose distances were recomputed, or
    ``old_bounds.b + 1`` if the outer bound also failed and a full search was needed.
    """
    entries, limits = _loosen_bounds(
        old_bounds, _ceil_sqrt(squared_norms(new_codebook - old_codebook))
    )
    ambiguous_rows = np.flatnonzero(limits[:, 0] >= limits[:, 1])
    limits[ambiguous_rows, 0] = _ceil_sqrt(
        squared_norms(points[ambiguous_rows] - new_codebook[entries[ambiguous_rows, 0]])
    )
    n_candidates = np.count_nonzero(limits[:, 1:] <= limits[:, :1], axis=1)
    for count in np.unique(
        n_candidates[(n_candidates > 0) & (n_candidates <= old_bounds.b)]
    ):
        rows = np.flatnonzero(n_candidates == count)
        cols = slice(count + 1)
        sq_distances = squared_norms(
            points[rows, None] - new_codebook[entries[rows, cols]]
        )
        entries[rows, cols], limits[rows, cols] = _compute_tight_bounds(
            _pack_and_sort_distances(sq_distances, entries[rows, cols])
        )
    bounds = Bounds(entries, _make_monotonic(limits)).resized(b)
    needs_search = n_candidates > old_bounds.b
    bounds.entries[needs_search], bounds.limits[needs_search] = search(
        points[needs_search], new_codebook, b
    )
    return bounds, n_candidates


def _loosen_bounds(bounds: Bounds, shifts: np.ndarray) -> Bounds:
    slack = np.pad(
        shifts[bounds.entries], [(0, 0), (0, 1)], constant_values=shifts.max()
    )
    slack[:, 0] *= -1
    return Bounds(
        bounds.entries.copy(), _make_monotonic(np.maximum(bounds.limits - slack, 0))
    )


def _make_monotonic(limits: np.ndarray) -> np.ndarray:
    """Replace each lower bound in place with its suffix minimum, so it also holds for all later entries."""
    limits[:, :0:-1] = np.minimum.accumulate(limits[:, :0:-1], axis=1)
    return limits


def _pack_and_sort_distances(
    sq_distances: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Pack each squared distance and entry index into one integer, then sort each row."""
    return np.sort(sq_distances * MAX_ENTRIES + entries, axis=1)


def _compute_tight_bounds(packed: np.ndarray) -> Bounds:
    sq_distances, entries = np.divmod(packed, MAX_ENTRIES)
    return Bounds(
        entries,
        np.hstack([_ceil_sqrt(sq_distances[:, :1]), _floor_sqrt(sq_distances[:, 1:])]),
    )


def _floor_sqrt(values: np.ndarray) -> np.ndarray:
    roots = np.sqrt(values).astype(np.int64)
    return roots - (roots * roots > values)


def _ceil_sqrt(values: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(values)
    return roots + (roots * roots < values)
