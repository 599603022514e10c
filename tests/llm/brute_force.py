"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations, pairwise


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def find_similar_pairs(
    texts: Mapping[int, str | None], size: int = 5, min_pct: int = 80
) -> list[tuple[int, int, int, int]]:
    """Return both IDs and the intersection and union sizes of pairs with Jaccard >= ``min_pct``%, sorted by ID."""
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= min_pct * union
    ]


def components(
    texts: Mapping[int, str | None], size: int = 5, min_pct: int = 80
) -> dict[int, int]:
    return smallest_reachable(
        texts, (pair[:2] for pair in find_similar_pairs(texts, size, min_pct))
    )


def contamination(
    text: str | None, items: Iterable[tuple], ngram_size: int = 10
) -> tuple[int, set[int], list[int]]:
    """Return the word count, the positions of contaminated words, and the IDs of the matching benchmark items."""

    def tokenize_words(raw_text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").encode().lower().decode(),
        )

    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if item_words
            else set()
        )
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids - {None})


def kneser_ney(
    examples: Iterable[tuple[str, int]], bigram_discount: float, backoff_discount: float
) -> Callable[[int, str | None, str], float]:
    """Fit a Kneser-Ney model per label and return a function for P(word | context). Context None is start of text."""
    bigrams, unigrams, stems = (
        [factory() for _ in range(2)]
        for factory in (lambda: defaultdict(Counter), Counter, Counter)
    )
    for text, label in examples:
        for context, word in pairwise([None, *text.split()]):
            bigrams[label][context][word] += 1
    for label in range(2):
        unigrams[label].update(
            word for continuations in bigrams[label].values() for word in continuations
        )
        for word, count in unigrams[label].items():
            stems[label][word[:5]] += min(count, backoff_discount)
    words_per_stem = Counter(word[:5] for word in unigrams[0] | unigrams[1])
    labels_per_stem = Counter([*stems[0], *stems[1]])

    def smooth(
        counts: Counter, key: str, discount: float, backoff_prob: float
    ) -> float:
        backoff_mass = sum(min(count, discount) for count in counts.values())
        return (
            (max(counts[key] - discount, 0) + backoff_mass * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    def compute_probability(label: int, context: str | None, word: str) -> float:
        stem_prior = (labels_per_stem[word[:5]] + 1) / (
            labels_per_stem.total() + len(labels_per_stem) + 1
        )
        stem_backoff = smooth(stems[label], word[:5], backoff_discount, stem_prior) / (
            words_per_stem[word[:5]] + 1
        )
        return smooth(
            bigrams[label][context],
            word,
            bigram_discount,
            smooth(unigrams[label], word, backoff_discount, stem_backoff),
        )

    return compute_probability
