"""Tests for language identification: script-aware tokenization, Viterbi decoding and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import viterbi
from loanloom.llm.languages import LanguageModel, train_language_model
from loanloom.llm.queries import document_languages
from loanloom.llm.scripts import SCRIPTS, ScriptWords
from tests.support import run_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Per-language vocabularies for generating synthetic test texts.
WORDS = {
    "en": "the of and which would through house water should with there night",
    "de": "der und nicht über zwischen haus wasser sollte mit durch schon auch",
    "ru": "и не что это был дом вода который ещё тоже чтобы ночью",
    "uk": "і не що це був дім вода який ще також щоб уночі їхній",
    "ja": "これは 日本の 水です そして 家が あります",
    "zh": "这是 中国的 水 而且 我们 没有 房子",
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n_words))


@pytest.fixture(scope="module")
def model(frame) -> LanguageModel:
    rows = [
        (n, generate_text(lang, 60, n), lang)
        for lang in WORDS
        for n in range(12 if lang == "en" else 8)
    ]
    return train_language_model(
        frame(
            [*rows, (0, None, "xx"), (0, "42", "xx"), (None, "unlabelled", None)],
            DOCUMENT_SCHEMA,
        )
    )


def reference_viterbi(scores: list[list[int]], penalty: int) -> list[int]:
    labels = range(len(scores[0]))
    paths = [(score, [label]) for label, score in enumerate(scores[0])]
    for row in scores[1:]:
        transitions = [
            max(
                (paths[prev][0] - penalty * (prev != curr), prev == curr, -prev)
                for prev in labels
            )
            for curr in labels
        ]
        paths = [
            (total + row[curr], [*paths[-neg_prev][1], curr])
            for curr, (total, _, neg_prev) in enumerate(transitions)
        ]
    return max(paths, key=lambda path: path[0])[1]


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_viterbi_decode_matches_reference(monkeypatch, penalty):
    monkeypatch.setattr(viterbi, "LANE_ITEMS", 8)
    rng = np.random.default_rng(penalty)
    lengths = np.array([0, 1, 7, 8, 0, 400, 2, 33, 0])
    scores = rng.integers(-4, 1, (lengths.sum(), 3), dtype=np.int32)
    sequences = [
        part.tolist() for part in np.split(scores, np.cumsum(lengths)) if len(part)
    ]
    expected = [
        label
        for sequence in sequences
        for label in reference_viterbi(sequence, penalty)
    ]
    assert viterbi.viterbi_decode(scores, lengths, penalty).tolist() == expected


def test_tokenization_splits_on_script_change_and_keeps_combining_marks():
    texts = ["Café́, CAFÉ; café 😀abcдом", None, "́ 12", "नमस्ते 日本のᚠ"]
    words = ScriptWords.of(pa.array(texts))
    text_indices = np.repeat(range(4), words.per_text)
    tokens = [
        texts[text_index][start:][:length]
        for text_index, start, length in zip(text_indices, words.starts, words.lengths)
    ]
    assert tokens == [
        "Café́",
        "CAFÉ",
        "café",
        "abc",
        "дом",
        "नमस्ते",
        "日本",
        "の",
        "ᚠ",
    ]
    assert words.kinds[1] == words.kinds[2]
    assert [SCRIPTS[script] for script in words.scripts[-5:]] == [
        "Cyrillic",
        "Devanagari",
        "Han",
        "Kana",
        "Other",
    ]


def test_segments_multilingual_text_into_language_spans(model):
    segments = {
        lang: generate_text(lang, 50 if lang == "uk" else 20, 99)
        for lang in ("en", "de", "ja", "uk", "zh", "ru")
    }
    text = ". ".join(segments.values())
    (prediction,) = model.find(pa.array([text])).to_pylist()
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == list(segments.items())
    letter_fraction = sum(map(str.isalpha, segments["uk"])) / sum(
        map(str.isalpha, text)
    )
    assert (prediction["lang"], prediction["score"]) == (
        "uk",
        pytest.approx(letter_fraction),
    )


def test_loanword_splits_span_only_when_script_is_incompatible(model):
    texts = [
        f"{generate_text('en', 10)} {word} {generate_text('en', 10, 1)}"
        for word in ("und", "ᚠᚢᚦ", "что")
    ]
    span_langs = [
        [span["lang"] for span in prediction["spans"]]
        for prediction in model.find(pa.array(texts)).to_pylist()
    ]
    assert span_langs == [["en"], ["en"], ["en", "ru", "en"]]


def test_identify_handles_edge_case_texts(frame, model):
    long_text = f"{generate_text('en', 100_000)} {generate_text('de', 200_000)}"
    texts = [None, "", " 12 -- 😀", "ᚠᚢᚦ", "und", "und", long_text]
    documents_df = frame(
        [(None, text, "en", "clash") for text in texts],
        f"{DOCUMENT_SCHEMA}, language string",
    )
    predictions = [
        row.language
        for row in model.identify(documents_df).select("language").collect()
    ]
    assert [pred.lang for pred in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
        "de",
    ]
    assert [pred.score for pred in predictions[:4]] == [0] * 4 and [
        len(pred.spans) for pred in predictions[2:]
    ] == [0, 1, 1, 1, 2]
    assert predictions[-1].spans[-1].end == len(long_text)


def test_held_out_accuracy_without_label_leakage(spark, small_tables, tables):
    rows = run_sql(
        "SELECT doc_id, text, lang FROM documents ORDER BY doc_id", small_tables
    )[1]
    predictions = sorted(document_languages(spark, small_tables).collect())
    is_correct = [
        pred.lang_pred == lang
        for pred, (_, _, lang) in zip(predictions, rows, strict=True)
        if pred.held_out
    ]
    assert (
        len(is_correct) > 30
        and np.mean(is_correct) >= 0.95
        and all(0 <= pred.score <= 1 for pred in predictions)
    )
    relabelled_rows = [
        (*row[:2], "xx" if pred.held_out else row[2])
        for pred, row in zip(predictions, rows)
    ]
    assert (
        sorted(
            document_languages(
                spark, tables(documents=(relabelled_rows[::-1], DOCUMENT_SCHEMA))
            ).collect()
        )
        == predictions
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label", None)]])
def test_language_is_undetermined_without_training_labels(spark, tables, rows):
    predictions = document_languages(
        spark, tables(documents=(rows, DOCUMENT_SCHEMA))
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * len(
        rows
    )
