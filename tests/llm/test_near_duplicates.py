"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import near_duplicates
from loanloom.llm.components import connected_components
from loanloom.llm.near_duplicates import (
    drop_near_duplicates,
    join_similar,
    link_documents,
)
from loanloom.llm.signatures import JaccardRule, prefix_signatures
from loanloom.llm.words import Words, mix64, iter_text_chunks
from loanloom.staging import ScratchDir
from tests.llm.brute_force import (
    components,
    find_similar_pairs,
    shingles,
    smallest_reachable,
)

SCHEMA = "doc_id long, text string"


def apply_random_edits(
    words: list[str], rng: random.Random, n_edits: int, vocabulary: int = 10**6
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(vocabulary)}"
        ] * rng.randint(0, 1)
    return words


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aAÉé\0 \t\x0b\x1c\xa0", "b" * 7, "c" * 31])).map(
            "".join
        )
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    batch = pa.array(texts, pa.string())
    hashed_sets = [
        set(hashes.tolist())
        for chunk in iter_text_chunks(batch, 40)
        for hashes in Words.of(batch[chunk]).shingle_sets(3)
    ]
    reference_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("percent", [10, 35, 65, 80, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (3, 12), (2, 5, 9)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, class_limits):
    rng, sets = random.Random(5), []
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 130):
        base_tokens = rng.sample(range(300), size)
        for _ in range(12):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 5))
            sets.append({*sampled_tokens, *rng.sample(range(900), rng.randint(0, 2))})
    token_counts = Counter(token for tokens in sets for token in tokens)
    hashes = mix64(np.arange(900, dtype=np.uint64))
    flat_tokens = [
        token for tokens in sets for token in sorted(tokens, key=hashes.__getitem__)
    ]
    sizes = np.array(list(map(len, sets)))
    rule = JaccardRule(1, percent, class_limits)
    size_bounds = defaultdict(dict)
    frequencies = np.array([token_counts[token] for token in flat_tokens])
    for set_index, signature, max_size in zip(
        *prefix_signatures(hashes[flat_tokens], frequencies, sizes, rule)
    ):
        size_bounds[set_index][signature] = max_size
    assert sum(map(len, size_bounds.values())) <= 10 * len(flat_tokens)

    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            shared = size_bounds[a].keys() & size_bounds[b].keys()
            assert any(
                size_bounds[a][signature] >= sizes[b]
                and size_bounds[b][signature] >= sizes[a]
                for signature in shared
            )


def test_lower_thresholds_use_fewer_frequency_classes():
    assert [
        JaccardRule(min_percent=percent).affordable_limits for percent in (80, 35, 10)
    ] == [(32, 1024), (32,), ()]


def test_connected_components_on_path_star_and_random_graphs(spark, frame):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *[(n, 199) for n in range(100, 199)],
        (7, 7),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    with ScratchDir(spark, "test") as scratch:
        actual = sorted(
            connected_components(frame(edges, "a long, b long"), scratch).collect()
        )
    assert actual == [
        pair
        for pair in smallest_reachable(range(300), edges).items()
        if pair[0] != pair[1]
    ]


def test_link_documents_handles_edge_cases_and_exact_threshold(frame):
    long_text = [f"w{n}" for n in range(60_000)]
    texts = {
        -3: "a b c d e f g h i",
        1: "A\tB c d e f g h",
        2: "a b c d e f g",
        3: None,
        4: "",
        5: " \n",
        6: "Été chaud",
        7: "été chaud",
        8: " Été  CHAUD",
        9: " ".join(long_text),
        10: " ".join(long_text[5_000:]),
        11: "x " * 50,
        12: "x " * 5,
    }
    rows = [*texts.items(), (8, texts[8]), (None, texts[1])]
    actual = link_documents(frame(rows, SCHEMA)).drop("same_as").collect()
    component_ids = components(texts) | {None: None}
    assert Counter(map(tuple, actual)) == Counter(
        (n, len(shingles(text)), component_ids[n]) for n, text in rows
    )
    assert [component_ids[n] for n in (1, 2, 4, 7, 8, 10, 12)] == [
        -3,
        2,
        4,
        7,
        6,
        9,
        11,
    ]


@pytest.mark.parametrize("crowd_sets", [2, 1_000])
def test_components_match_brute_force_for_chained_edits_with_small_vocabulary(
    frame, without_broadcasts, monkeypatch, crowd_sets
):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 4)
    monkeypatch.setattr(near_duplicates, "CROWD_SETS", crowd_sets)
    rng = random.Random(1)
    texts = [
        [f"w{n}" for n in rng.sample(range(60), size)] for size in (6, 15, 17, 30, 34)
    ]
    while len(texts) < 300:
        texts.append(
            apply_random_edits(
                rng.choice(texts), rng, rng.randint(3, 14), vocabulary=60
            )
        )
    texts = dict(zip(rng.sample(range(1_000), 300), map(" ".join, texts)))
    components_df = link_documents(
        frame(list(texts.items()), SCHEMA), JaccardRule(1, 80, (60, 110))
    )
    expected = components(texts, size=1)
    assert dict(components_df.select("doc_id", "component_id").collect()) == expected
    assert 50 < len(set(expected.values())) < 250


def test_join_similar_finds_all_links_and_counts_exact_duplicates(
    frame, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 8)
    rng = random.Random(4)
    texts = [
        [f"w{n}" for n in rng.sample(range(60), size)]
        for size in (1, 6, 15, 17, 30, 34)
    ]
    while len(texts) < 250:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randint(0, 6), vocabulary=60)
        )
    texts = dict(zip(rng.sample(range(1_000), 250), map(" ".join, texts)))
    expected = find_similar_pairs(texts, size=1)
    duplicate_ids = {
        right_id
        for _, right_id, intersection_size, union_size in expected
        if intersection_size == union_size
    }
    distinct_set_links = [
        link for link in expected if duplicate_ids.isdisjoint(link[:2])
    ]
    assert len(duplicate_ids) > 20 and len(distinct_set_links) > 200

    join_result = join_similar(
        frame(list(texts.items()), SCHEMA), JaccardRule(1, 80, (40, 80))
    )
    assert sorted(join_result.links.collect()) == distinct_set_links
    degrees = Counter(doc_id for link in expected for doc_id in link[:2])
    assert dict(join_result.link_counts().select("doc_id", "n_links").collect()) == {
        n: degrees[n] for n in texts
    }


def test_join_similar_handles_edge_cases(frame):
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g h"
    rows = [
        (1, nine_words, 2),
        (2, eight_words, 2),
        (2, eight_words, 2),
        (3, eight_words.upper(), 2),
    ]
    rows += [(None, nine_words, 0), (4, None, 0), (5, "", 0)]
    join_result = join_similar(frame(rows, f"{SCHEMA}, same_as int"))
    assert join_result.links.collect() == [(1, 2, 4, 5)]
    link_counts = join_result.link_counts().select("doc_id", "n_links").collect()
    assert Counter(map(tuple, link_counts)) == Counter(
        (doc_id, n_links) for doc_id, _, n_links in rows
    )
    assert join_similar(frame([], SCHEMA)).link_counts().collect() == []


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each `_verify` call."""
    pair_counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    return pair_counts


def test_clusters_just_below_threshold_avoid_all_pairs_comparison(frame, compared):
    # Three template versions have a Jaccard similarity of about 0.77; a single document links a fourth to the first.
    rng = random.Random(6)
    common_words = [f"b{n}" for n in range(354)]
    versions = [
        common_words + [f"v{version}w{n}" for n in range(50)] for version in range(4)
    ]
    texts = {n: " ".join([*versions[n % 3], f"own{n}"]) for n in range(600)}
    texts |= {
        n: " ".join(apply_random_edits(versions[3], rng, 1)) for n in range(600, 640)
    }
    texts[640] = " ".join(versions[3] + versions[0][-25:])
    component_ids = dict(
        link_documents(frame(list(texts.items()), SCHEMA))
        .select("doc_id", "component_id")
        .collect()
    )
    assert component_ids == components(texts) and set(component_ids.values()) == {
        0,
        1,
        2,
    }
    assert sum(compared) < 20 * len(texts)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(frame, compared):
    rng = random.Random(3)
    base_words = [f"b{n}" for n in range(200)]
    rows = [(n, " ".join(apply_random_edits(base_words, rng, 2))) for n in range(600)]
    assert {
        row.component_id for row in link_documents(frame(rows, SCHEMA)).collect()
    } == {0}
    assert sum(compared) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(frame):
    rows = [
        (2, "same words", 1, "a"),
        (1, "Same words", 2, None),
        (1, "Same words", 2, None),
        (3, None, 3, "c"),
    ]
    rows += [(4, None, 4, "d"), (None, "same words", 5, "e")]
    deduplicated_df = drop_near_duplicates(
        frame(rows, "doc_id long, text string, component_id int, `row.id` string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id", "row.id"]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(rows[2:])


def test_handles_empty_input_and_rejects_invalid_threshold(frame):
    assert drop_near_duplicates(frame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="min_percent"):
        JaccardRule(min_percent=0)
