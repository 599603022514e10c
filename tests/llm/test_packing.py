"""Tests for sequence packing: exact token IDs, valid plans, and no more sequences than best-fit decreasing needs."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.packing import assemble_sequences, pack_documents
from loanloom.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_sequences,
)
from loanloom.llm.queries import word_tokenization
from loanloom.llm.tokens import Encoder, tokenize_and_split

SCHEMA = "doc_id long, text string"
EDGE_CASE_FRAGMENTS = [*" \t\n\x0b\x1c\xa0́aΣİ7字😀'.<|", "'s", "Word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(word_tokenization().path)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(word_tokenization().path).read_text("utf-8"))


def reference_bin_count(histogram: np.ndarray) -> int:
    free_space = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1].tolist():
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else len(histogram) - 1)
            - length,
        )
    return len(free_space)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode_by_word(pa.array(["skipped text", *texts])[1:]).to_pylist()
        == expected
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_correctly_when_word_cache_is_full(tokenizer):
    encoder = Encoder(tokenizer.to_str(), cache_bytes=1)
    for text in ("one two", "three two"):
        assert (
            encoder.encode_by_word(pa.array([text]))[0].as_py()
            == tokenizer.encode(text).ids
        )


def test_invalid_utf8_is_tokenized_as_replacement_character(frame):
    df = frame([(1, b"caf\xe9"), (1, "caf\ufffd".encode())], "doc_id long, text binary")
    invalid_row, replacement_row = tokenize_and_split(
        df, word_tokenization(), 32
    ).collect()
    assert invalid_row == replacement_row


def test_enumerates_all_full_patterns():
    lengths = [2, 3, 4, 6, 7, 9, 12]
    expected = {
        parts[::-1]
        for parts in combinations_with_replacement([0, *lengths], 3)
        if sum(parts) == 12
    }
    assert sorted(
        map(tuple, enumerate_full_patterns(np.array(lengths), 12).tolist())
    ) == sorted(expected)


def test_least_squares_packing_outperforms_best_fit():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [40, 30, 30] * 400 + [35, 33, 32] * 300, minlength=101
    )
    patterns = enumerate_full_patterns(np.flatnonzero(histogram), 100)
    packed_counts = np.bincount(
        patterns.ravel(), np.repeat(fit_repeats(patterns, histogram), 3), 101
    )
    assert packed_counts == pytest.approx(histogram, rel=0.02)
    assert plan_sequences(histogram).total() <= 1_303 < reference_bin_count(histogram)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 9) | st.just(0), min_size=1, max_size=24))
def test_plan_packs_each_chunk_exactly_once(counts):
    histogram = np.array([0, *counts])
    assert best_fit_decreasing(histogram).total() == reference_bin_count(histogram)
    for scaled_histogram in (histogram, histogram * 10**10):
        packed_counts = np.zeros_like(scaled_histogram)
        for pattern, repeats in plan_sequences(scaled_histogram).items():
            assert 0 < sum(pattern) <= len(counts) and repeats > 0
            np.add.at(packed_counts, list(pattern), repeats)
        assert packed_counts.tolist() == scaled_histogram.tolist()


def test_padding_is_minimal_for_realistic_lengths():
    lengths = np.random.default_rng(0).lognormal(5, 1, 50_000).astype(int) % 512 + 1
    assert (
        plan_sequences(np.bincount(lengths, minlength=513)).total()
        <= 1.001 * lengths.sum() / 512
    )


def test_documents_round_trip_through_packed_sequences(
    frame, tokenizer, without_broadcasts
):
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        "Ünïcode 字 " * 3_000,
        *[f"word {n} " * (n % 9) for n in range(90)],
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    df = frame([(*row, "clash") for row in rows], f"{SCHEMA}, length string")
    packed_df = pack_documents(df, word_tokenization(), capacity=32, with_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    actual, token_counts = Counter(), defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        ids = sequences[row.sequence_id][row.offset :][: row.length]
        assert (row.offset, row.ids_crc32) == (
            token_counts[row.sequence_id],
            zlib.crc32(np.array(ids, "<u4")),
        )
        token_counts[row.sequence_id] += row.length
        actual[row.doc_id, row.piece, row.start, *ids] += 1
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 32, start, *ids[start : start + 32])
            for start in range(0, len(ids), 32)
        )
    assert actual == expected
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) == 32
    )
    assert pack_documents(frame([], SCHEMA), word_tokenization()).collect() == []
