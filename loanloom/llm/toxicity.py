"""A toxicity classifier built from two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Each word gets a log-likelihood under both models. Most words differ slightly by chance, because the toxic sample
is small and skewed toward some topics and languages, and over a whole text that noise outweighs the few informative
words. Each word therefore contributes only the amount by which its log-likelihood ratio exceeds a margin (``doubt``).
The mean over the text is its evidence, which Platt scaling, fitted on the training documents, maps to a score from 0 to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, literal
from loanloom.llm.frames import (
    join_lookup,
    join_sparse_lookup,
    clean_labels,
    select_texts,
)
from loanloom.llm.kneser_ney import (
    COUNT_UNIT,
    KneserNeyModels,
    Counts,
    fit_kneser_ney,
    tokenize_words,
)
from loanloom.llm.logistic import fit_platt
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.words import iter_row_chunks, iter_text_chunks
from loanloom.staging import ScratchDir
from loanloom.workers import share, configure_worker_pythonpath

_FAMILY_SHINGLE_WORDS = 5
# Platt scaling is fitted on a histogram of sqrt(evidence), with this many bins per unit.
_EVIDENCE_BINS = 2_000
_CHUNK_BYTES = 1 << 20
_NGRAM_LEVELS = ("bigrams", "contexts", "words", "stems")
_ARTIFACT_KIND = "toxicity model"


@dataclass(frozen=True)
class KneserNeySettings:
    """Training hyperparameters for the classifier.

    The discounts are larger than in a predictive language model: a bigram must recur before it counts as evidence
    for a class. ``doubt`` is the margin, in nats. Texts with the same label and minimum shingle hash are mostly
    duplicates; all are counted, but their total weight is capped at ``max_copies`` texts (None disables the cap).
    Larger label sets are downsampled by hash to about ``max_examples``, which bounds the model size.
    """

    bigram_discount: float = 8.0
    word_discount: float = 2.0
    doubt: float = 2.5
    max_copies: int | None = 4
    max_examples: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic language models, and the Platt scaling parameters that map sqrt(evidence) to a score."""

    models: KneserNeyModels
    doubt: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        params = load_parameters(spark, path, _ARTIFACT_KIND)
        levels = [
            Counts(*(params.pop(f"{level}_{field}") for field in Counts._fields))
            for level in _NGRAM_LEVELS
        ]
        return cls(KneserNeyModels(*levels, params.pop("totals")), **params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        params = {
            "totals": self.models.totals,
            "doubt": self.doubt,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        for level in _NGRAM_LEVELS:
            params |= {
                f"{level}_{field}": array
                for field, array in getattr(self.models, level)._asdict().items()
            }
        save_parameters(spark, path, _ARTIFACT_KIND, **params)

    def log_ratios(self, texts: pa.Array, doubt: float | None = None) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to non-toxic, or 0 if it has no words.

        If ``doubt`` is set, each word contributes only the amount by which its ratio exceeds that margin.
        """
        means = [np.empty(0)]
        for rows in iter_text_chunks(texts, _CHUNK_BYTES):
            words = tokenize_words(texts[rows])
            non_toxic, toxic = self.models.log_likelihoods(words).T
            ratios = (
                toxic - non_toxic
                if doubt is None
                else np.maximum(toxic - non_toxic - doubt, 0)
            )
            means.append(
                np.bincount(words.owners, ratios, len(words.per_text))
                / np.maximum(words.per_text, 1)
            )
        return np.concatenate(means)

    def evidence(self, text: ColumnOrName) -> Column:
        """Return a column of ``log_ratios`` computed with the model's ``doubt`` margin."""
        shared_model = share(SparkSession.active(), self)

        @F.arrow_udf("double")
        def toxic_evidence(texts: pa.Array) -> pa.Array:
            return pa.array(
                shared_model.value.log_ratios(texts, shared_model.value.doubt)
            )

        return toxic_evidence(text)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full, untruncated text is toxic. Null texts and texts without words score 0."""
        probability = 0.5 + 0.5 * F.tanh(
            0.5 * (self.slope * F.sqrt(self.evidence(text)) + self.intercept)
        )
        return F.when(
            F.regexp_like(text, F.lit(r"[^\s\p{Punct}]")), probability
        ).otherwise(0.0)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: KneserNeySettings = KneserNeySettings(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels``. Text is the only feature.

    Null labels, null ids and texts without words are ignored, and repeated rows count as duplicates. With no examples,
    every text that has words scores 0.5.
    """
    with ScratchDir(documents.sparkSession, "toxicity") as scratch:
        valid_labels = scratch.store(clean_labels(labels, label_col, id_col))
        sampled = valid_labels.where(
            f"abs(xxhash64(doc_id) / {literal(2.0**63)}) * {valid_labels.count()} <= {settings.max_examples}"
        )
        labelled = join_sparse_lookup(
            select_texts(documents, id_col, text_col), sampled, ["doc_id"], "inner"
        )
        examples = _downweight_duplicates(
            labelled.select("label", "text"), settings.max_copies, scratch
        )
        models = fit_kneser_ney(
            examples, settings.bigram_discount, settings.word_discount, scratch
        )
        model = ToxicityModel(models, settings.doubt)

        binned = examples.withColumn(
            "bin", F.round(F.sqrt(model.evidence("text")) * _EVIDENCE_BINS)
        )
        histogram = (
            binned.groupBy("bin", "label")
            .sum("weight")
            .toPandas()
            .sort_values(["bin", "label"])
        )
    bins, classes, weights = histogram.to_numpy(dtype=float).T
    slope, intercept = fit_platt(bins / _EVIDENCE_BINS, classes, weights / COUNT_UNIT)
    return replace(model, slope=slope, intercept=intercept)


def _downweight_duplicates(
    labelled: DataFrame, max_copies: int | None, scratch: ScratchDir
) -> DataFrame:
    """Drop texts without words and add a ``weight`` column that downweights near-duplicates.

    Without this, every word of a heavily duplicated text would appear predictive of its label.
    """

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            shingle_sets = tokenize_words(chunk["text"]).shingle_sets(
                _FAMILY_SHINGLE_WORDS
            )
            min_hashes = pa.array(
                [
                    hashes.view(np.int64)[0] if len(hashes) else None
                    for hashes in shingle_sets
                ],
                pa.int64(),
            )
            yield chunk.append_column("family", min_hashes)

    configure_worker_pythonpath(labelled.sparkSession)
    hashed = scratch.store(
        labelled.mapInArrow(
            add_min_hash, "label int, text string, family long"
        ).dropna()
    )
    limit = literal(max_copies)
    large_groups = scratch.store(
        hashed.groupBy("label", "family").count().where(f"count > {limit}")
    )
    weight = f"nvl(ceil({COUNT_UNIT} * {limit} / count), {COUNT_UNIT}) AS weight"
    return join_lookup(hashed, large_groups, ["label", "family"]).selectExpr(
        "label", "text", weight
    )
