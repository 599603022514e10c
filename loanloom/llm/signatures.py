"""Prefix filtering with k-wise signatures: any two sufficiently similar sets share at least one signature.

Follows Wang et al., "Local Similarity Search for Unstructured Text". Tokens are sorted by ascending document
frequency and grouped into classes. A class 1 token is a signature by itself; class k tokens form signatures
only in combinations of k, which are far more selective. Each class is hashed into buckets and combinations
are generated within a bucket, which keeps their number proportional to the size of the set.

A set that shares no signature with a prefix contains at most k - 1 of the prefix's tokens in each class k
bucket, so each additional token in a bucket guarantees one more mismatch. The prefix is extended until it
guarantees more mismatches than the threshold allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from loanloom.llm.words import combine_hashes, concat_ranges

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]

# A class that would generate more combinations per token than this is merged into the previous class.
MAX_COMBINATIONS_PER_TOKEN = 32


@dataclass(frozen=True)
class JaccardRule:
    """Jaccard match criteria for two texts, and the document frequency upper bounds of the token classes.

    By default, signatures are single tokens up to a frequency of 32, pairs up to 1,024 and triples above that.
    The class limits affect only performance, never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent between 1 and 100"
            )
        if (
            list(self.class_limits) != sorted(self.class_limits)
            or min(self.class_limits, default=1) < 1
        ):
            raise ValueError("class_limits must be positive and rising")

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum token overlap needed for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.min_percent // 100)

    @property
    def affordable_limits(self) -> tuple[int, ...]:
        """The leading ``class_limits`` that stay within ``MAX_COMBINATIONS_PER_TOKEN``.

        A lower threshold means longer prefixes in fewer buckets, where a large k gives far more combinations than tokens.
        """
        threshold = self.min_percent / 100
        for extra_tokens in range(1, len(self.class_limits) + 1):
            mismatches_per_bucket = math.ceil(
                extra_tokens * (extra_tokens + 1) * (1 - threshold) / threshold**2
            )
            if (
                math.comb(mismatches_per_bucket + extra_tokens - 1, extra_tokens)
                > MAX_COMBINATIONS_PER_TOKEN
            ):
                return self.class_limits[: extra_tokens - 1]
        return self.class_limits


def prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray, rule: JaccardRule
) -> Postings:
    """Compute prefix signatures for non-empty sets, given the concatenation of each set's sorted ``tokens``.

    Returns the set index, the signature, and the maximum size of a set that can still match
    if this is the first signature that the two share.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((frequencies, set_ids))
    tokens = tokens[order]
    frequencies = frequencies[order]

    # Pairs are matched at the smaller set's size level, so also emit signatures at the levels of smaller candidates.
    set_levels = _size_level(sizes)
    min_levels = _size_level(rule.min_overlap(sizes))
    postings = []
    for level in range(min_levels.min(), set_levels.max() + 1):
        in_level = ((min_levels <= level) & (level <= set_levels))[set_ids]
        postings += _level_signatures(
            set_ids[in_level],
            tokens[in_level],
            frequencies[in_level],
            sizes,
            level,
            rule,
        )
    sets, signatures, mismatches = map(np.concatenate, zip(*postings))

    order = np.lexsort((mismatches, signatures, sets))
    first_idx = order[_positions_in_runs(sets[order], signatures[order]) == 0]
    sets, signatures, overlaps = (
        sets[first_idx],
        signatures[first_idx],
        sizes[sets[first_idx]] - mismatches[first_idx],
    )
    return (
        sets,
        signatures,
        overlaps * (100 + rule.min_percent) // rule.min_percent - sizes[sets],
    )


def _level_signatures(
    set_ids: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    level: int,
    rule: JaccardRule,
) -> Iterator[Postings]:
    """Yield set indices, signatures and the guaranteed mismatch count before each signature, for one size level."""
    limits = rule.affordable_limits
    max_width = len(limits) + 1
    # With more buckets than this a set could run out of tokens before its prefix is complete.
    n_buckets = (rule.min_overlap(1 << level) - 1) // max(1, sum(range(max_width)))
    widths = 1 + np.searchsorted(limits if n_buckets else (), frequencies)
    buckets = (tokens % np.uint64(max(n_buckets, 1))).astype(
        np.int64
    ) * max_width + widths

    bucket_order = np.lexsort((buckets, set_ids))
    positions = np.empty_like(bucket_order)
    ranks = np.empty_like(bucket_order)
    positions[bucket_order] = np.arange(len(bucket_order))
    ranks[bucket_order] = _positions_in_runs(
        set_ids[bucket_order], buckets[bucket_order]
    )

    end_idx = np.flatnonzero(ranks >= widths - 1)
    mismatches = _positions_in_runs(set_ids[end_idx])
    in_prefix = (mismatches <= (sizes - rule.min_overlap(sizes))[set_ids[end_idx]]) & (
        frequencies[end_idx] > 1
    )
    end_idx = end_idx[in_prefix]
    mismatches = mismatches[in_prefix]

    for width in range(1, max_width + 1):
        class_idx = np.flatnonzero(widths[end_idx] == width)
        n_preceding = ranks[end_idx[class_idx]]
        for offsets in combinations(
            range(1, n_preceding.max(initial=0) + 1), width - 1
        ):
            selected = class_idx[n_preceding >= max(offsets, default=0)]
            token_idx = end_idx[selected]
            signatures = tokens[token_idx]
            for offset in offsets:
                signatures = combine_hashes(
                    signatures, tokens[bucket_order[positions[token_idx] - offset]]
                )
            yield set_ids[token_idx], signatures, mismatches[selected]


def _size_level(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1] - 1


def _positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive elements with equal ``keys``."""
    boundaries = (
        np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
    )
    lengths = np.diff(boundaries, prepend=0, append=len(keys[0]))
    return concat_ranges(np.zeros_like(lengths), lengths)
