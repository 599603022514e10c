"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches". Training runs on
shards of the examples in parallel, and the optimiser states are averaged after each epoch.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName
from loanloom.llm.frames import join_lookup, clean_labels, select_texts
from loanloom.llm.logistic import sigmoid
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.words import Words, combine_hashes, mix64, iter_text_chunks
from loanloom.staging import ScratchDir
from loanloom.workers import share

# Each word produces four features, so use a smaller chunk size than usual.
_CHUNK_BYTES = 1 << 19

# State deltas are summed in fixed point with this unit, so the result does not depend on shard order.
_STATE_UNIT = 2.0**-30

# Byte lookup table for word shapes: letters and digits map to their character class, punctuation to itself.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    dtype=np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters for the classifier.

    ``max_examples`` caps the number of labelled training documents; larger sets are sampled by a hash of
    the id. ``alpha`` and ``beta`` set the per-weight learning rate; ``l1`` and ``l2`` set the regularisation.
    """

    feature_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3
    max_examples: int = 30_000
    shard_examples: int = 1_000


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. Feature 0 is the intercept."""

    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**load_parameters(spark, path, "quality model"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(spark, path, "quality model", weights=self.weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the probability of label 1 for each text using a sparse dot product."""
        margins = [
            np.add.reduceat(self.weights[features] * values, offsets[:-1])
            for offsets, features, values in _extract_sparse_features(
                texts, len(self.weights)
            )
        ]
        return sigmoid(np.concatenate([np.empty(0), *margins]))

    def score(self, text: ColumnOrName) -> Column:
        """Apply ``probabilities`` to a text column. Null or blank texts are scored from the intercept alone."""
        shared_model = share(SparkSession.active(), self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(shared_model.value.probabilities(texts))

        return quality_score(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, using only their text for features.

    Null labels and null ids are ignored, null text is treated as empty, and duplicate documents count as separate
    examples. With no examples, every score is 0.5. The model does not depend on partitioning or row order.
    """
    spark = documents.sparkSession
    state = np.zeros((2, 1 << settings.feature_bits))
    with ScratchDir(spark, "quality") as scratch:
        texts = select_texts(documents, id_col, text_col)
        matched_labels = clean_labels(labels, label_col, id_col).join(
            texts, "doc_id", "left_semi"
        )
        sampled_labels = scratch.store(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                settings.max_examples
            )
        )
        examples = scratch.store(
            join_lookup(texts, sampled_labels, ["doc_id"], "inner").withColumn(
                "turn", F.xxhash64("doc_id")
            )
        )
        n_shards = math.ceil(examples.count() / settings.shard_examples)
        for _ in range(settings.epochs if n_shards else 0):
            state = _train_epoch(examples, n_shards, state, settings)
    return QualityModel(ftrl_weights(*state, settings))


def ftrl_weights(z: np.ndarray, n: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Compute the FTRL weights from the accumulated gradients ``z`` and squared gradients ``n``."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded_z / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: FtrlSettings,
) -> None:
    """Update ``state`` in place for one example. Its two rows are ``z`` and ``n``."""
    z, n = state[0, features], state[1, features]
    weights = ftrl_weights(z, n, settings)
    gradient = (sigmoid(weights @ values) - label) * values
    updated_n = n + gradient**2
    state[0, features] = (
        z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha * weights
    )
    state[1, features] = updated_n


def _train_epoch(
    examples: DataFrame, n_shards: int, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Train one epoch on each shard and return the averaged state. Collects at most one row per feature."""
    initial_state = share(examples.sparkSession, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("text", "ascending")])
        local_state = initial_state.value.copy()
        labels = iter(shard["label"].to_pylist())
        for offsets, features, values in _extract_sparse_features(
            shard["text"].combine_chunks(), local_state.shape[1]
        ):
            for row in map(slice, offsets[:-1], offsets[1:]):
                ftrl_update(
                    local_state, features[row], values[row], next(labels), settings
                )
        delta = np.rint((local_state - initial_state.value) / _STATE_UNIT).astype(
            np.int64
        )
        updated_features = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {
                "feature": updated_features,
                "z": delta[0, updated_features],
                "n": delta[1, updated_features],
            }
        )

    shards = examples.groupBy(F.pmod("turn", F.lit(n_shards)))
    deltas_by_feature = shards.applyInArrow(
        train_shard, "feature long, z long, n long"
    ).groupBy("feature")
    total_deltas = deltas_by_feature.sum("z", "n").toArrow()
    averaged_state = state.copy()
    initial_state.unpersist()
    features, *sums = (column.to_numpy() for column in total_deltas.columns)
    averaged_state[:, features] += np.stack(sums) * (_STATE_UNIT / n_shards)
    return averaged_state


def _extract_sparse_features(
    texts: pa.Array, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a CSR feature matrix for each chunk of texts, as row offsets, feature indices and values.

    Features are unigrams and bigrams of words and word shapes. Each value is the square root of the n-gram's
    relative frequency in the text, so the scale of a row does not depend on text length.
    """
    for rows in iter_text_chunks(texts, _CHUNK_BYTES):
        words = Words.of(texts[rows], lower=False)
        shapes = _compute_word_shapes(words)
        ngrams = [
            words.hashes,
            combine_hashes(words.previous(words.hashes), words.hashes),
        ]
        ngrams += [shapes, combine_hashes(words.previous(shapes), shapes)]
        row_starts = np.arange(len(words.per_text)) * n_features
        flat_indices = [
            row_starts[words.owners]
            + 1
            + (ngram % np.uint64(n_features - 1)).astype(np.int64)
            for ngram in ngrams
        ]
        flat_indices, counts = np.unique(
            np.concatenate([row_starts, *flat_indices]), return_counts=True
        )
        row_indices, features = np.divmod(flat_indices, n_features)
        values = np.where(
            features == 0,
            1.0,
            np.sqrt(counts / np.maximum(words.per_text, 1)[row_indices]),
        )
        yield np.append(
            np.searchsorted(flat_indices, row_starts), len(flat_indices)
        ), features, values


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last character class and whether it repeats the previous word.

    These features generalise to unseen words.
    """
    first = _BYTE_CLASSES[words.data[words.starts]]
    last = _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
    return mix64(
        first << 16 | last << 8 | (words.hashes == words.previous(words.hashes))
    )
