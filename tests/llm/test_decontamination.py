"""Tests for winnowing-based decontamination against a brute-force sliding window. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from loanloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.brute_force import contamination

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def assert_matches_brute_force(
    frame, texts: list[str | None], items: list[tuple], width: int = 10
) -> None:
    rows = find_contamination(
        frame(list(enumerate(texts)), DOCUMENTS), frame(items, ITEMS), width
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        n_words, matched_positions, item_ids = contamination(
            texts[row.doc_id], items, width
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )
        assert all(span.end not in matched_positions for span in row.spans)


@pytest.mark.parametrize("width", [10, 7])
def test_finds_all_matching_windows_with_many_tied_hashes(
    frame, without_broadcasts, width
):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(150)]
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([6, 8, 9, 10, 11, 14, 25])
    ]
    assert_matches_brute_force(
        frame, [*texts, "a " * 40], [*items, (99, "a " * 12)], width
    )


def test_handles_casing_punctuation_short_items_and_edge_cases(frame):
    items = [
        (1, TEN_WORDS),
        (1, TEN_WORDS),
        (10, f"{TEN_WORDS} eleven"),
        (2, "Solo"),
        (3, "ÉTÉ à Paris"),
    ]
    items += [(4, "?!"), (5, None), (None, "x y")]
    filler = " ".join(f"w{n}" for n in range(30_000))
    texts = [
        None,
        "",
        "...",
        TEN_WORDS.upper().replace(" ", "_\n"),
        TEN_WORDS[4:],
        f"{filler} {TEN_WORDS} eleven",
        "solo solos SOLO",
    ]
    assert_matches_brute_force(
        frame, [*texts, "été à paris", "ÉtÉ à PARIS!", "x, y", "one\xa0two"], items
    )


def test_winnowing_fingerprint_density_is_about_two_sevenths(frame):
    words_df = frame([([f"w{n}" for n in range(7_000)],)], "words array<string>")
    (runs,) = words_df.select(winnow(F.col("words"), 10, 5)).first()
    assert len(runs) == pytest.approx(2_000, rel=0.05)
    assert [start for run in runs for start in range(run.first, run.last + 1)] == list(
        range(6_991)
    )


def test_drop_contaminated_filters_by_text_not_doc_id(frame):
    rows = [
        (1, TEN_WORDS, "a"),
        (1, TEN_WORDS, "a"),
        (None, TEN_WORDS, "b"),
        (1, "clean", "c"),
        (None, "clean", "d"),
        (2, None, "e"),
    ]
    documents_df = frame(rows, f"{DOCUMENTS}, text_hash string")
    items_df = frame([(1, TEN_WORDS)], ITEMS)
    assert drop_contaminated(documents_df, items_df).collect() == rows[3:]
    assert drop_contaminated(documents_df, frame([], ITEMS)).collect() == rows
    assert find_contamination(frame([], DOCUMENTS), items_df).collect() == []
