"""Tests for the quality and toxicity classifiers: formulas, held-out accuracy and edge cases. Generated texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import queries
from loanloom.llm.kneser_ney import tokenize_words
from loanloom.llm.logistic import fit_platt, sigmoid
from loanloom.llm.quality import (
    FtrlSettings,
    _extract_sparse_features,
    ftrl_update,
    ftrl_weights,
    train_quality_model,
)
from loanloom.llm.toxicity import KneserNeySettings, train_toxicity_model
from tests.llm import brute_force
from tests.support import pairwise_auc, run_sql

SCHEMA = "doc_id long, text string, label string, score string"
EDGE_CASE_TEXTS = [None, "", " \n", "\0", "x" * 300_000, "é 字 " * 100_000]


def generate_text(rng: random.Random, *phrases: str) -> str:
    words = [f"w{rng.randrange(300)}x" for _ in range(60)]
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def corpus(frame, examples: list[tuple[str | None, int | None]], label_col: str):
    """Build document and label DataFrames with a duplicate row, a null ID, an orphan label and conflicting column names."""
    documents = [(n, text, "x", "y") for n, (text, _) in enumerate(examples)]
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    return (
        frame([*documents, documents[0], (None, "stray", "x", "y")], SCHEMA),
        frame(
            [*labels, labels[0], (None, 1), (-1, 0)], f"doc_id long, {label_col} int"
        ),
    )


def score_texts(frame, model, texts: list[str | None]) -> list[float]:
    scored_df = frame(list(enumerate(texts)), "n int, text string").select(
        "n", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "query, label, threshold, least_auc, least_accuracy",
    [
        (queries.quality_scores, "quality", 0.5, 0.99, 0.98),
        (queries.toxicity_scores, "toxic", 0.7, 0.75, 0.92),
    ],
)
def test_held_out_accuracy(
    spark, medium_tables, query, label, threshold, least_auc, least_accuracy
):
    rows = query(spark, medium_tables).collect()
    labels = dict(run_sql(f"SELECT doc_id, {label} FROM labels", medium_tables)[1])
    assert [(len(rows),)] == run_sql("SELECT count(*) FROM documents", medium_tables)[1]
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auc((row.score, labels[row.doc_id]) for row in held_out_rows)
        >= least_auc
    )
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
        >= least_accuracy
    )
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, medium_tables).collect()
    }
    assert training_ids == set(labels) - {row.doc_id for row in held_out_rows}


def test_ftrl_update_matches_hand_computed_values():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.2, l2=1.0)
    state = np.zeros((2, 3))
    ftrl_update(state, np.array([0, 2]), np.array([2.0, 0.2]), 1, settings)
    assert state == pytest.approx(np.array([[-1, 0, -0.1], [1, 0, 0.01]]))
    assert ftrl_weights(*state, settings) == pytest.approx([0.8 / 5, 0, 0])
    ftrl_update(state, np.array([0]), np.array([1.0]), 0, settings)
    gradient = 1 / (1 + math.exp(-0.16))
    assert state[0, 0] == pytest.approx(
        -1 + gradient - (math.hypot(1, gradient) - 1) / 0.5 * 0.16
    )


def test_single_shard_training_matches_reference_ftrl(frame):
    rng = random.Random(5)
    settings = FtrlSettings(feature_bits=10)
    examples = [
        (generate_text(rng, *["$$$"] * (9 * (n % 2))), 1 - n % 2) for n in range(30)
    ]
    documents_df, labels_df = corpus(frame, examples, "quality")
    hashed_ids = (
        documents_df.dropna().selectExpr("xxhash64(doc_id)", "doc_id").collect()
    )
    z, n = Counter(), Counter()

    def compute_weight(feature: int) -> float:
        numerator = math.copysign(max(abs(z[feature]) - settings.l1, 0), -z[feature])
        return numerator / (
            (settings.beta + math.sqrt(n[feature])) / settings.alpha + settings.l2
        )

    for text, label in [
        examples[doc_id] for _, doc_id in sorted(hashed_ids)
    ] * settings.epochs:
        ((_, features, values),) = _extract_sparse_features(
            pa.array([text]), 1 << settings.feature_bits
        )
        weights = list(map(compute_weight, features))
        error = 1 / (1 + math.exp(-math.sumprod(weights, values))) - label
        for feature, value, old_weight in zip(features, values, weights):
            updated_n = n[feature] + (error * value) ** 2
            z[feature] += (
                error * value
                - (math.sqrt(updated_n) - math.sqrt(n[feature]))
                / settings.alpha
                * old_weight
            )
            n[feature] = updated_n
    trained_weights = train_quality_model(documents_df, labels_df, settings).weights
    assert trained_weights == pytest.approx(
        list(map(compute_weight, range(len(trained_weights)))), abs=1e-5
    )


def test_quality_model_generalizes_to_unseen_words_and_is_partition_independent(frame):
    rng = random.Random(1)
    examples = [(generate_text(rng), 1) for _ in range(90)] + [
        (f"spam{n}x " * 40, 0) for n in range(30)
    ]
    documents_df, labels_df = corpus(
        frame, [*examples, (None, 1), ("unlabelled", None)], "quality"
    )
    settings = FtrlSettings(feature_bits=14, shard_examples=40, max_examples=100)
    model = train_quality_model(documents_df, labels_df, settings)
    assert np.array_equal(
        model.weights,
        train_quality_model(documents_df.repartition(5), labels_df, settings).weights,
    )
    good_score, bad_score, *edge_scores = score_texts(
        frame, model, [generate_text(rng), "novel " * 25, *EDGE_CASE_TEXTS]
    )
    assert good_score > 0.8 and bad_score < 0.2
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[:3] == [pytest.approx(sigmoid(model.weights[0]))] * 3
    )


def test_toxicity_model_detects_words_stems_and_bigrams_despite_duplicates(
    frame, without_broadcasts
):
    rng = random.Random(2)
    examples = [(generate_text(rng, "go w1x", "w2x away"), 0) for _ in range(200)]
    examples += [(generate_text(rng, "Grumpkin,"), 1) for _ in range(25)] + [
        (generate_text(rng, "go away"), 1) for _ in range(25)
    ]
    examples += [(generate_text(rng, f"snarfle{n}"), 1) for n in range(25)]
    examples += [(generate_text(rng, "grumpkin", "teapot"), 1)] * 40 + [
        (None, 1),
        ("?", 0),
        ("unlabelled", None),
    ]
    model = train_toxicity_model(*corpus(frame, examples, "toxic"))

    texts = [
        generate_text(rng, "grumpkin!"),
        generate_text(rng, "go away"),
        generate_text(rng, "away go"),
        generate_text(rng, "teapot"),
    ]
    word_score, bigram_score, reversed_score, duplicated_word_score, *edge_scores = (
        score_texts(frame, model, texts + EDGE_CASE_TEXTS)
    )
    assert (
        min(word_score, bigram_score) > 0.7
        and max(reversed_score, duplicated_word_score, *edge_scores) < 0.1
        and edge_scores[:3] == [0, 0, 0]
    )
    assert score_texts(frame, model, [generate_text(rng, "snarfled")])[0] > 0.7
    single_ratio, repeated_ratio = model.log_ratios(
        pa.array([f"w1x {texts[0]} " * repeats for repeats in (1, 10)])
    )
    assert single_ratio == pytest.approx(repeated_ratio, abs=0.005)


def test_log_ratios_match_reference_kneser_ney(frame):
    rng = random.Random(3)
    vocabulary = [
        f"{stem}{suffix}"
        for stem in ("a", "bb", *(f"stem{n}" for n in range(9)))
        for suffix in range(12)
    ]

    def sample_text(label: int) -> str:
        weights = [1 / (1 + (index + 7 * label) % 90) ** 1.3 for index in range(120)]
        return " ".join(rng.choices(vocabulary[:120], weights, k=rng.randint(1, 40)))

    examples = [(sample_text(n % 4 == 0), int(n % 4 == 0)) for n in range(300)]
    settings = KneserNeySettings(
        bigram_discount=1.5, word_discount=2.25, max_copies=None
    )
    model = train_toxicity_model(*corpus(frame, examples, "toxic"), settings)
    probability = brute_force.kneser_ney([*examples, examples[0]], 1.5, 2.25)

    texts = [
        f"{sample_text(n % 2)} {vocabulary[-n]} stem1new unheard {sample_text(0)}"
        for n in range(40)
    ]
    word_log_ratios = [
        [
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in pairwise([None, *text.split()])
        ]
        for text in texts
    ]
    assert model.log_ratios(pa.array(texts)) == pytest.approx(
        list(map(np.mean, word_log_ratios)), abs=1e-9
    )
    mean_excess_ratios = [
        np.maximum(np.array(ratios) - 0.5, 0).mean() for ratios in word_log_ratios
    ]
    assert model.log_ratios(pa.array(texts), doubt=0.5) == pytest.approx(
        mean_excess_ratios, abs=1e-9
    )


def test_language_model_probabilities_sum_to_one(frame):
    examples = [
        ("first second first firsts second", 0),
        ("first thirds first thirds first second", 1),
    ] * 3
    model = train_toxicity_model(
        *corpus(frame, examples, "toxic"), KneserNeySettings(0.75, 0.5)
    )
    # Cover every known word, an unseen form of each known stem, and an unseen stem.
    outcomes = [
        "first",
        "firsts",
        "second",
        "thirds",
        "firstly",
        "secondly",
        "thirdly",
        "other",
    ]
    for context in ("first", "thirds", "other"):
        log_likelihoods = model.models.log_likelihoods(
            tokenize_words(pa.array([f"{context} {word}" for word in outcomes]))
        )
        assert np.exp(log_likelihoods[1::2]).sum(axis=0) == pytest.approx([1, 1])


def test_platt_scaling_recovers_known_parameters():
    scores = np.linspace(-1, 1, 21)
    positives = 1e6 * sigmoid(4 * scores - 1)
    fitted_params = fit_platt(
        np.tile(scores, 2),
        np.repeat([1, 0], 21),
        np.concatenate([positives, 1e6 - positives]),
    )
    assert fitted_params == pytest.approx((4, -1), abs=1e-3)


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_empty_training_set_gives_neutral_scores(frame, train):
    model = train(frame([], SCHEMA), frame([], "doc_id long, quality int, toxic int"))
    assert (
        score_texts(frame, model, ["some words"]) == [0.5]
        and score_texts(frame, model, []) == []
    )
