"""Interpolated Kneser-Ney bigram models for two text classes, estimated from their full word counts.

Each level discounts its counts and passes the backoff mass to the next level:

    bigram     how often the word follows the preceding word
    word       number of distinct preceding words (continuation count)
    stem       backoff mass from words with the same byte prefix
    shared     number of classes that contain the stem, plus one

The last level and the distribution of word forms within a stem are the same for both classes. A term that is too
rare to retain its own count in either class therefore gets its probability from the shared counts.

Words are identified by hash: 26 bits for the stem, 14 more for the form, and 24 when used as the next word's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql import named
from loanloom.llm.frames import join_lookup
from loanloom.llm.words import NON_WORD, Words, lookup_sorted, iter_row_chunks
from loanloom.session import run_concurrently
from loanloom.staging import ScratchDir
from loanloom.workers import configure_worker_pythonpath

STEM_BYTES = 5
# Counts are fixed-point integers with this many units per occurrence, so weighted sums are exact.
COUNT_UNIT = 1 << 12
MAX_ENTRIES = 10_000_000

_CLASSES = ("count0", "count1")
_FORM_BITS, _WORD_BITS = 14, 40


class Counts(NamedTuple):
    """Lookup table with sorted keys and one row of counts per key. Missing keys map to a trailing row of zeros."""

    keys: np.ndarray
    figures: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame) -> "Counts":
        """Collect a DataFrame of ``key`` and count columns scaled by ``COUNT_UNIT`` to the driver."""
        table = df.limit(MAX_ENTRIES + 1).toArrow().sort_by("key")
        if len(table) > MAX_ENTRIES:
            raise ValueError(
                f"a level of the language models has over {MAX_ENTRIES:,} entries; train on less text"
            )
        keys, *counts = (column.to_numpy() for column in table.columns)
        return cls(
            keys, np.pad(np.stack(counts, axis=1), [(0, 1), (0, 0)]) / COUNT_UNIT
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row of counts for each key."""
        return self.figures[lookup_sorted(self.keys, keys)]


@dataclass(frozen=True)
class KneserNeyModels:
    """Models for both classes. Counts at or below their discount contribute only backoff mass and need no entry.

    ``bigrams`` and ``words`` hold discounted counts per class. ``contexts`` holds discounted and raw totals.
    ``stems`` holds discounted counts, the number of classes and the number of forms. ``totals`` holds, per class,
    the total word count, the word-level backoff mass and the stem-level backoff mass.
    """

    bigrams: Counts
    contexts: Counts
    words: Counts
    stems: Counts
    totals: np.ndarray

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the per-class log probability of each word given the preceding word."""
        bigrams, bigram_idx = np.unique(bigram_keys(words), return_inverse=True)
        word_keys, word_idx = np.unique(
            bigrams & ((1 << _WORD_BITS) - 1), return_inverse=True
        )
        word_total, stem_total, stem_backoff = self.totals
        stem_counts, n_classes, n_forms = np.split(
            self.stems.of(word_keys >> _FORM_BITS), [2, 3], axis=1
        )
        shared_probs = (n_classes + 1) / (self.stems.figures[:, 2] + 1).sum()
        stem_probs = _interpolate(
            stem_counts, stem_backoff, stem_total, shared_probs
        ) / (n_forms + 1)
        word_probs = _interpolate(
            self.words.of(word_keys), stem_total, word_total, stem_probs
        )
        discounted, total = np.split(self.contexts.of(bigrams >> _WORD_BITS), 2, axis=1)
        return np.log(
            _interpolate(
                self.bigrams.of(bigrams),
                total - discounted,
                total,
                word_probs[word_idx],
            )
        )[bigram_idx]


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into words on whitespace and ASCII punctuation, lowercasing A-Z."""
    return Words.of(texts, separators=NON_WORD)


def bigram_keys(words: Words) -> np.ndarray:
    """Pack each word's context, stem and form hashes into one key. A text's first word has a special start context."""
    stem_hashes = replace(words, lengths=np.minimum(words.lengths, STEM_BYTES)).hashes
    word_keys = (stem_hashes << _FORM_BITS | words.hashes >> (64 - _FORM_BITS)) & (
        (1 << _WORD_BITS) - 1
    )
    return (words.previous(words.hashes) << _WORD_BITS | word_keys).view(np.int64)


def fit_kneser_ney(
    examples: DataFrame,
    bigram_discount: float,
    word_discount: float,
    scratch: ScratchDir,
) -> KneserNeyModels:
    """Fit both models from rows with ``text``, a ``label`` of 0 or 1, and a ``weight`` scaled by ``COUNT_UNIT``."""
    scaled_bigram_discount, scaled_word_discount = (
        round(d * COUNT_UNIT) for d in (bigram_discount, word_discount)
    )
    bigrams = scratch.store(_count_bigrams(examples))
    frequent_bigrams = scratch.store(_apply_discount(bigrams, scaled_bigram_discount))

    def collect_contexts() -> Counts:
        discounted_df = scratch.store(
            _sum_counts_by_key(frequent_bigrams, f"shiftright(key, {_WORD_BITS})").toDF(
                "key", "kept0", "kept1"
            )
        )
        context_df = bigrams.selectExpr(
            f"shiftright(key, {_WORD_BITS}) AS key", *_CLASSES
        )
        return Counts.collect(
            discounted_df.join(
                _sum_counts_by_key(
                    join_lookup(context_df, discounted_df, ["key"], "left_semi"), "key"
                ),
                "key",
            )
        )

    def collect_lower_levels() -> tuple[Counts, Counts]:
        words = scratch.store(
            _sum_counts_by_key(
                bigrams, f"key & {(1 << _WORD_BITS) - 1}", f"least({{}}, {COUNT_UNIT})"
            )
        )
        stems = _sum_counts_by_key(
            words,
            f"shiftright(key, {_FORM_BITS})",
            f"least({{}}, {scaled_word_discount})",
            forms=f"sum({COUNT_UNIT})",
        )
        return Counts.collect(
            _apply_discount(words, scaled_word_discount)
        ), Counts.collect(stems)

    contexts, (words, (stem_keys, stems)) = run_concurrently(
        examples.sparkSession, collect_contexts, collect_lower_levels
    )
    backoff, n_forms = np.split(stems, [2], axis=1)
    discounted = np.maximum(backoff - scaled_word_discount / COUNT_UNIT, 0)
    totals = np.stack(
        [
            words.figures.sum(axis=0) + backoff.sum(axis=0),
            backoff.sum(axis=0),
            (backoff - discounted).sum(axis=0),
        ]
    )
    stem_counts = Counts(
        stem_keys,
        np.hstack(
            [discounted, np.count_nonzero(backoff, axis=1, keepdims=True), n_forms]
        ),
    )
    return KneserNeyModels(
        Counts.collect(frequent_bigrams), contexts, words, stem_counts, totals
    )


def _interpolate(
    discounted: np.ndarray,
    backoff: np.ndarray,
    total: np.ndarray,
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower_probs``, weighted by backoff mass. Back off fully if ``total`` is 0."""
    return np.where(
        total > 0,
        (discounted + backoff * lower_probs) / np.where(total > 0, total, 1),
        lower_probs,
    )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            words = tokenize_words(chunk["text"])
            keys, key_idx = np.unique(bigram_keys(words), return_inverse=True)
            labels, weights = (
                chunk[name].to_numpy()[words.owners] for name in ("label", "weight")
            )
            counts = np.bincount(
                labels * len(keys) + key_idx, weights, 2 * len(keys)
            ).astype(np.int64)
            yield pa.record_batch([keys, *np.split(counts, 2)], ["key", *_CLASSES])

    configure_worker_pythonpath(examples.sparkSession)
    return _sum_counts_by_key(
        examples.mapInArrow(count_partition, "key long, count0 long, count1 long"),
        "key",
    )


def _sum_counts_by_key(
    counts: DataFrame, key_expr: str, count_template: str = "{}", **extra_aggs: str
) -> DataFrame:
    sums = {name: f"sum({count_template.format(name)})" for name in _CLASSES}
    return counts.groupBy(*named(key=key_expr)).agg(*named(**sums, **extra_aggs))


def _apply_discount(counts: DataFrame, discount: int) -> DataFrame:
    frequent_df = counts.filter(f"greatest({', '.join(_CLASSES)}) > {discount}")
    return frequent_df.selectExpr(
        "key", *[f"greatest({name} - {discount}, 0) AS {name}" for name in _CLASSES]
    )
