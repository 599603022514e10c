"""Detect benchmark contamination in documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken) selects the minimum k-gram hash in each window of words as its
fingerprint. Identical windows have the same fingerprint, so joining on fingerprints misses no shared window.
Adjacent windows usually share a fingerprint, so only about two fingerprints per seven words enter the join.
Each match is then expanded to the windows that selected it, which are verified against the benchmark text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import bind, quoted, unique_column_name
from loanloom.llm.frames import join_lookup, join_sparse_lookup, select_texts
from loanloom.staging import ScratchDir, store

WINDOW_WORDS = 10

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each item is split into sliding windows of
    ``window_words`` words; a shorter item is a single window. ``spans`` lists the word ranges covered by matching
    windows (zero-based ``start``, exclusive ``end``), ``n_hit`` is their total length, and ``item_ids`` lists the
    matched items in sorted order.

    Null text has no words. Duplicate items count once, and an item with a null id still matches but is omitted
    from ``item_ids``. Documents with duplicate or null ids are each evaluated on their own text. Long texts are not
    truncated, empty input returns no rows, and an empty benchmark matches nothing.
    """
    texts = select_texts(documents, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    n_words = F.regexp_count(F.nvl("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    word_counts = texts.select(*_DOCUMENT_KEYS, n_words.alias("n_words"))
    joined = join_lookup(
        word_counts,
        _find_benchmark_matches(texts, benchmark, window_words),
        _DOCUMENT_KEYS,
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "nvl(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all columns."""
    texts = select_texts(documents, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    hash_col = unique_column_name(documents, "text_hash")
    # Null out the item ids so that the many items sharing a template match a document only once.
    benchmark_texts = benchmark.selectExpr("bigint(NULL) AS item_id", "text")
    contaminated_keys = (
        _find_benchmark_matches(texts, benchmark_texts, window_words)
        .select(*_DOCUMENT_KEYS)
        .toDF(id_col, hash_col)
    )
    hashed = documents.withColumn(hash_col, F.xxhash64(quoted(text_col)))
    return join_sparse_lookup(
        hashed, contaminated_keys, [id_col, hash_col], "left_anti"
    ).drop(hash_col)


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z only. Null text returns an empty array."""
    lowercased = F.translate(
        F.nvl(text, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def winnow(words: Column, width: int, k: int) -> Column:
    """Fingerprint each window of ``width`` words with its minimum ``k``-gram hash.

    Returns an array of structs, each holding a ``fingerprint`` and the ``first`` and ``last`` start offsets of the
    consecutive windows that selected it. ``words`` is referenced many times, so pass it through ``bind``.
    """
    n_windows = F.size(words) - (width - 1)

    def hash_kgram(i: Column) -> Column:
        return F.xxhash64(words[i], *[words[i + offset] for offset in range(1, k)])

    def compute_window_minima(hashes: Column) -> Column:
        if width == k:
            return hashes
        offsets = range(1, width - k + 1)
        return _build_array(
            n_windows,
            lambda i: F.least(hashes[i], *[hashes[i + offset] for offset in offsets]),
        )

    def run_length_encode(minima: Column) -> Column:
        def build_run_structs(run_starts: Column) -> Column:
            return F.transform(
                run_starts,
                lambda run_start, run_index: F.struct(
                    minima[run_start].alias("fingerprint"),
                    run_start.alias("first"),
                    (F.nvl(F.get(run_starts, run_index + 1), n_windows) - 1).alias(
                        "last"
                    ),
                ),
            )

        window_starts = F.sequence(F.lit(0), n_windows - 1)
        return bind(
            F.filter(
                window_starts, lambda i: ~minima[i].eqNullSafe(F.get(minima, i - 1))
            ),
            build_run_structs,
        )

    fingerprints = bind(
        bind(_build_array(F.size(words) - (k - 1), hash_kgram), compute_window_minima),
        run_length_encode,
    )
    return F.when(n_windows > 0, fingerprints).otherwise(F.array())


def _build_array(length: Column, value_at: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), length - 1), value_at)


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return a materialized table of ``spans`` and ``item_ids`` for documents that contain a benchmark window."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    with ScratchDir(texts.sparkSession, "winnowing") as scratch:
        search_params, benchmark_fingerprints, benchmark_windows = _index_benchmark(
            benchmark, window_words, scratch
        )

        def fingerprint_document(words: Column) -> Column:
            return F.concat(*[winnow(words, *params) for params in search_params])

        fingerprints = texts.select(
            *_DOCUMENT_KEYS,
            F.inline(bind(tokenize_words(F.col("text")), fingerprint_document))
        )
        hits = join_sparse_lookup(
            fingerprints,
            benchmark_fingerprints,
            ["fingerprint"],
            "inner",
            scratch.store,
        )
        hit_runs = hits.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_set(F.struct("width", "first", "last")).alias("runs")
        )

        candidates = join_sparse_lookup(
            texts, scratch.store(hit_runs), _DOCUMENT_KEYS, "inner"
        )
        candidate_windows = F.inline(
            bind(
                tokenize_words(F.col("text")),
                lambda words: _expand_runs_to_windows(words, F.col("runs")),
            )
        )
        matches = join_lookup(
            candidates.select(*_DOCUMENT_KEYS, candidate_windows),
            benchmark_windows,
            ["passage"],
            "inner",
        )
        contamination = matches.groupBy(*_DOCUMENT_KEYS).agg(
            _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return store(contamination, "leaks")


def _index_benchmark(
    benchmark: DataFrame, window_words: int, scratch: ScratchDir
) -> tuple[list[tuple[int, int]], DataFrame, DataFrame]:
    """Return the required ``(width, k)`` search parameters and the fingerprint and passage lookup tables."""
    tokenized = benchmark.select(
        "item_id", tokenize_words(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    items = scratch.store(
        tokenized.withColumn("width", F.least(F.size("words"), F.lit(window_words)))
    )
    lengths = {
        window_words,
        *(row.width for row in items.select("width").distinct().collect()),
    }
    params_by_length = {
        length: _choose_search_params(length, window_words)
        for length in sorted(lengths)
    }

    def fingerprint_item(length: int, width: int, k: int) -> Column:
        prefix = F.slice("words", 1, F.size("words") - length + width)
        runs = bind(prefix, lambda words: winnow(words, width, k))
        return F.when(
            F.col("width") == length,
            F.transform(runs, lambda run: run.withField("width", F.lit(length))),
        )

    items = items.withColumn(
        "runs",
        F.coalesce(
            *[
                fingerprint_item(length, *params)
                for length, params in params_by_length.items()
            ]
        ),
    )
    fingerprints = items.select(F.inline_outer("runs")).select("fingerprint", "width")
    windows = items.select(
        "item_id", F.inline(_expand_runs_to_windows(F.col("words"), F.col("runs")))
    ).select("passage", "item_id")
    return (
        sorted(set(params_by_length.values())),
        scratch.store(fingerprints.distinct()),
        scratch.store(windows.distinct()),
    )


def _choose_search_params(length: int, window_words: int) -> tuple[int, int]:
    """Return the window width and k-gram size used to find passages of ``length`` words.

    Short items are looked up by prefix. Items of similar length share a prefix length, which avoids
    hashing the documents once per distinct item length.
    """
    k = (window_words + 1) // 2
    if length == window_words:
        return window_words, k
    prefix_length = 1 << (min(length, k).bit_length() - 1)
    return prefix_length, prefix_length


def _expand_runs_to_windows(words: Column, runs: Column) -> Column:
    """Expand runs into one struct per window, with ``start``, ``end`` and the joined words as ``passage``."""

    def expand_run(run: Column) -> Column:
        return F.transform(
            F.sequence(run["first"], run["last"]),
            lambda start: F.struct(
                start.alias("start"),
                (start + run["width"]).alias("end"),
                F.array_join(F.slice(words, start + 1, run["width"]), " ").alias(
                    "passage"
                ),
            ),
        )

    return F.filter(
        F.flatten(F.transform(runs, expand_run)),
        lambda window: window["end"] <= F.size(words),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """

    def merge(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda start, i: F.nvl(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge
    )
