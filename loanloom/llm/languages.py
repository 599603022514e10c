"""Language identification for whole texts and for spans within mixed-language texts.

A word's script determines its candidate languages. Each candidate scores the word by the likelihood of its
character n-grams. Viterbi decoding over these scores penalizes each language switch, so a name or loanword takes
the language of its sentence, while a quoted paragraph becomes a separate span.

Training counts features from all labelled texts into a fixed-size hash space in one scan. Inference is also one scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import quoted, to_column
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.scripts import SCRIPTS, ScriptWords
from loanloom.llm.totals import sum_partition_counts
from loanloom.llm.viterbi import viterbi_decode
from loanloom.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    iter_text_chunks,
)
from loanloom.session import collect_bounded
from loanloom.workers import share

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Maximum number of model weights, at two bytes each.
MAX_WEIGHTS = 1 << 25

DETECTION_SCHEMA = "struct<lang string, score double, spans array<struct<start long, end long, lang string, score double>>>"

# Scores are fixed-point integers with this many units per nat.
_UNITS_PER_NAT = 64
_MIN_SCORE = -(1 << 20)
_EXCLUDED_SCORE = -(1 << 28)
# Limit on the bytes of text per chunk multiplied by the number of languages.
_CHUNK_CELLS = 1 << 23
_CHUNK_BYTES = 1 << 20
_MODEL_KIND = "language model"


@dataclass(frozen=True)
class LanguageSettings:
    """N-grams of up to ``max_order`` letters, including word boundaries, are hashed into ``2 ** feature_bits`` buckets.

    Each language's n-gram frequencies are interpolated with the mean over all languages, weighted by ``smoothing``.
    A language is a candidate for any script used by at least ``min_script_share`` of its words. Each language switch
    costs ``switch_penalty`` nats.
    """

    max_order: int = 4
    feature_bits: int = 17
    smoothing: float = 0.01
    min_script_share: float = 0.01
    switch_penalty: float = 16.0


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with per-language ``priors`` and hashed n-gram ``weights``.

    ``languages`` is sorted by descending frequency. ``candidates`` marks the languages written in each script.
    """

    languages: np.ndarray
    priors: np.ndarray
    weights: np.ndarray
    candidates: np.ndarray
    max_order: int
    switch_penalty: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        return cls(**load_parameters(spark, path, _MODEL_KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(spark, path, _MODEL_KIND, **vars(self))

    def identify(
        self, df: DataFrame, text_col: str = "text", output_col: str = "language"
    ) -> DataFrame:
        """Add or replace the struct ``output_col`` with the language detected from each row's untruncated text alone.

        The ``spans`` are word-aligned. Each has zero-based ``start`` and ``end`` code point offsets, a ``lang`` and
        its probability. The top-level ``lang`` is the one with the most letters, with ties going to the more common
        language. Its ``score`` is its fraction of all letters, each weighted by its span's probability.

        Null texts and texts without letters return ``und`` with a score of 0 and no spans, as do all texts if the
        model had no training data. Words in an unknown script are merged into the surrounding span and add nothing
        to the score.
        """
        shared_model = share(df.sparkSession, self)
        chunk_bytes = min(_CHUNK_BYTES, _CHUNK_CELLS // len(self.languages))

        @F.arrow_udf(DETECTION_SCHEMA)
        def detect_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    shared_model.value.find(texts[chunk])
                    for chunk in iter_text_chunks(texts, chunk_bytes)
                ]
            )

        return df.withColumn(
            output_col, detect_language(to_column(text_col).cast("string"))
        )

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Detect languages for one chunk of texts and return the structs described in ``identify``."""
        words = ScriptWords.of(texts)
        scores = self.word_scores(words)
        labels = viterbi_decode(
            scores, words.per_text, round(self.switch_penalty * _UNITS_PER_NAT)
        )

        text_idx = np.repeat(np.arange(len(texts)), words.per_text)
        first_word = np.flatnonzero(
            np.diff(text_idx * len(self.languages) + labels, prepend=-1)
        )
        last_word = np.append(first_word, len(labels))[1:] - 1
        span_text_idx = text_idx[first_word]
        span_labels = labels[first_word]
        span_logits = (
            np.add.reduceat(scores, first_word, axis=0, dtype=np.int64) / _UNITS_PER_NAT
        )
        span_probs = np.exp(
            span_logits[np.arange(len(first_word)), span_labels]
            - np.logaddexp.reduce(span_logits, axis=1)
        )

        has_known_script = self.candidates.any(axis=1)[words.scripts][words.kinds]
        letter_counts = np.add.reduceat(words.lengths * has_known_script, first_word)
        votes = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        np.add.at(votes, (span_text_idx, span_labels), letter_counts)
        text_labels = votes.argmax(axis=1)
        support = np.bincount(
            span_text_idx,
            letter_counts * span_probs * (span_labels == text_labels[span_text_idx]),
            len(texts),
        )
        text_scores = support / np.maximum(
            np.bincount(text_idx, words.lengths, len(texts)), 1
        )

        names = pa.array([*self.languages.tolist(), UNDETERMINED])
        span_fields = [
            words.starts[first_word],
            words.starts[last_word] + words.lengths[last_word],
            names.take(span_labels),
            span_probs,
        ]
        spans = pa.StructArray.from_arrays(
            span_fields, ["start", "end", "lang", "score"]
        )
        text_spans = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(span_text_idx, minlength=len(texts))), spans
        )
        text_langs = names.take(
            np.where(words.per_text > 0, text_labels, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [text_langs, text_scores, text_spans], ["lang", "score", "spans"]
        )

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Score each word per language. Distinct words are scored once, and priors are added to a text's first word."""
        totals = np.zeros((len(words.scripts), len(self.languages)), dtype=np.int64)
        is_candidate = self.candidates[words.scripts]
        candidate_languages = np.flatnonzero(is_candidate.any(axis=0))
        buckets, offsets = _hash_ngrams(
            words, self.max_order, self.weights.shape[1] - 1
        )
        for language in candidate_languages:
            position_scores = (
                self.weights[language].take(buckets).sum(axis=0, dtype=np.int64)
            )
            totals[:, language] = np.add.reduceat(position_scores, offsets[:-1])
        # Each letter appears in n-grams of every order, so the unscaled sum would overcount its evidence.
        scaled = totals // self.max_order
        relative_scores = scaled - np.where(
            is_candidate, scaled, scaled.min(initial=0)
        ).max(axis=1, keepdims=True)
        excluded_scores = _EXCLUDED_SCORE * is_candidate.any(axis=1, keepdims=True)
        scores = np.where(
            is_candidate, np.maximum(relative_scores, _MIN_SCORE), excluded_scores
        ).astype(np.int32)[words.kinds]
        scores[
            lengths_to_offsets(words.per_text)[:-1][words.per_text > 0]
        ] += self.priors
        return scores


def train_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on the full text of every row with a non-null text and language. Rows are not deduplicated."""
    labelled_df = docs.selectExpr(
        f"string({quoted(lang_col)}) AS lang", f"string({quoted(text_col)}) AS text"
    )
    language_rows = collect_bounded(
        labelled_df.select("lang").dropna().distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)
    if len(languages) << settings.feature_bits > MAX_WEIGHTS:
        raise ValueError(
            f"{len(languages)} languages need fewer than {settings.feature_bits} feature bits"
        )
    n_texts, script_counts, ngram_counts = _count_language_features(
        labelled_df.dropna(), languages, settings
    )
    observed_idx = np.argsort(-n_texts, kind="stable")[: np.count_nonzero(n_texts)]
    if not len(observed_idx):
        zero_weights = np.zeros((1, 2), dtype=np.int16)
        no_candidates = np.zeros((len(SCRIPTS), 1), dtype=bool)
        return LanguageModel(
            np.array([UNDETERMINED]),
            _quantize_log_ratios(np.ones(1)),
            zero_weights,
            no_candidates,
            1,
            0.0,
        )

    freqs = _normalize_counts(ngram_counts[observed_idx])
    mean_freqs = freqs.mean(axis=0)
    lift = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    weights = np.pad(
        _quantize_log_ratios((1 - settings.smoothing) * lift + settings.smoothing),
        [(0, 0), (0, 1)],
    )
    candidates = (
        _normalize_counts(script_counts[observed_idx]) >= settings.min_script_share
    ).T
    names = np.array(languages)[observed_idx]
    priors = _quantize_log_ratios(_normalize_counts(n_texts[observed_idx]))
    return LanguageModel(
        names, priors, weights, candidates, settings.max_order, settings.switch_penalty
    )


def _count_language_features(
    labelled_df: DataFrame, languages: list[str], settings: LanguageSettings
) -> tuple[np.ndarray, ...]:
    """Return per-language counts of texts containing words, words by script and n-grams by hash bucket."""
    n_buckets = 1 << settings.feature_bits
    row_size = 1 + len(SCRIPTS) + n_buckets

    def count_features(texts: pa.Array) -> np.ndarray:
        words = ScriptWords.of(texts)
        word_counts = np.bincount(words.kinds, minlength=len(words.scripts))
        buckets, offsets = _hash_ngrams(words, settings.max_order, n_buckets)
        position_weights = np.repeat(word_counts.astype(float), np.diff(offsets))
        ngram_counts = sum(
            np.bincount(order_buckets, position_weights, n_buckets + 1)
            for order_buckets in buckets
        )[:-1]
        script_counts = np.bincount(words.scripts, word_counts, len(SCRIPTS))
        return np.concatenate(
            [[np.count_nonzero(words.per_text)], script_counts, ngram_counts]
        ).astype(np.int64)

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for chunk in iter_row_chunks(
                    [batch.filter(pc.equal(batch["lang"], lang))], _CHUNK_BYTES
                ):
                    counts[lang] = counts.get(lang, 0) + count_features(chunk["text"])
        return ((languages.index(lang) * row_size, row) for lang, row in counts.items())

    totals = sum_partition_counts(
        labelled_df, count_partition, len(languages) * row_size
    ).reshape(-1, row_size)
    return totals[:, 0], totals[:, 1:-n_buckets], totals[:, -n_buckets:]


def _hash_ngrams(
    words: ScriptWords, max_order: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of the distinct words and return the buckets and word offsets.

    Words are padded on both sides and concatenated. ``buckets[order - 1, position]`` is the bucket of the n-gram
    starting at that position, or ``n_buckets`` if the n-gram extends past the padded word.
    """
    offsets = lengths_to_offsets(words.spelling_lengths + 2)
    code_points = np.zeros(offsets[-1] + max_order, dtype=np.uint64)
    code_points[concat_ranges(offsets[:-1] + 1, words.spelling_lengths)] = (
        words.spellings
    )
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    buckets = np.empty((max_order, offsets[-1]), dtype=np.int64)
    hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for order_idx in range(max_order):
        hashes = combine_hashes(
            hashes, code_points[order_idx : order_idx + offsets[-1]]
        )
        is_valid = (
            remaining > order_idx if order_idx else code_points[: offsets[-1]] > 0
        )
        buckets[order_idx] = np.where(
            is_valid, hashes.view(np.int64) & (n_buckets - 1), n_buckets
        )
    return buckets, offsets


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _quantize_log_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log(ratios) * _UNITS_PER_NAT).astype(np.int16)
