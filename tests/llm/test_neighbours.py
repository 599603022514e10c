"""Tests for the permutation index, using brute-force search as the reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from loanloom.llm import neighbours
from loanloom.llm.neighbours import (
    IndexSettings,
    InvertedFiles,
    build_index,
    select_valid_vectors,
)
from loanloom.llm.queries import nearest_neighbours
from tests.support import run_sql

SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors: np.ndarray, query_ids: range) -> float:
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[:10].tolist()))
    return hits / (10 * len(query_ids))


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    query, *others = (rng.permutation(12)[:5].tolist() for _ in range(30))

    def get_rank(permutation: list[int], pivot: int) -> int:
        return [*permutation, pivot].index(pivot)

    expected = [
        sum(abs(get_rank(query, pivot) - get_rank(other, pivot)) for pivot in range(12))
        for other in others
    ]
    assert (
        InvertedFiles(np.array(others)).footrule(np.array(query)).tolist() == expected
    )


def test_recall_across_multiple_shards_and_query_blocks(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 70)
    vectors = np.random.default_rng(1).normal(size=(9_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = frame(list(enumerate(vectors.tolist())), SCHEMA)
    results = build_index(df).search(df.filter("vec_id % 50 = 0")).collect()
    assert recall(results, vectors, range(0, 9_000, 50)) >= 0.9


def test_queries_on_clustered_vectors_probe_few_shards(frame):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(60, 32))[rng.integers(60, size=8_000)]
        + rng.normal(size=(8_000, 32)) / 4
    )
    df = frame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, IndexSettings(shard_vectors=250, min_rerank=50))
    queries_df = df.filter("vec_id % 50 = 0")
    probe_counts = (
        index.visits(select_valid_vectors(queries_df), 10)
        .groupBy("vec_id")
        .count()
        .collect()
    )
    assert (
        max(count for _, count in probe_counts) <= 8 and index.sizes.sum() == 32 * 250
    )
    assert (
        recall(index.search(queries_df).collect(), vectors, range(0, 8_000, 50)) >= 0.9
    )


def test_rerank_share_increases_until_recall_target_is_met(frame):
    vectors = np.random.default_rng(3).normal(size=(2_000, 16))
    df = frame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(
        df, IndexSettings(n_pivots=16, depth=4, min_rerank=10, rerank_share=0.2)
    )
    assert index.settings.rerank_share > 0.2
    assert (
        recall(
            index.search(df.filter("vec_id % 50 = 0")).collect(),
            vectors,
            range(0, 2_000, 50),
        )
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark, small_tables):
    vectors = np.array(
        [
            row[0]
            for row in run_sql(
                "SELECT embedding FROM embeddings ORDER BY vec_id", small_tables
            )[1]
        ]
    )
    assert (
        recall(
            nearest_neighbours(spark, small_tables).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_breaks_ties_by_lowest_id_among_many_duplicates(frame):
    df = frame(
        [(n, [1.0, 2.0] if n % 2 else [float(n), -1.0]) for n in range(400, 0, -1)],
        SCHEMA,
    )
    index = build_index(
        df, IndexSettings(n_pivots=8, depth=4, min_rerank=3, shard_vectors=100)
    )
    results = index.search(df.filter("vec_id = 3"), k=3).collect()
    assert sorted(results) == [(3, 1, 1, 0.0), (3, 2, 5, 0.0), (3, 3, 7, 0.0)]


def test_ignores_invalid_vectors(frame):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None]]
    invalid_vectors += [[math.nan, 1.0], [1.0, -math.inf], [math.inf, None]]
    base_rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (None, [1.0, 0.0])]
    rows = [(*row, "x") for row in [*base_rows, *enumerate(invalid_vectors, 3)]]
    df = frame(rows, f"{SCHEMA}, shard string")
    assert sorted(build_index(df).search(df).collect()) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert build_index(frame([], SCHEMA)).search(df).collect() == []


def test_rejects_mismatched_vector_dimensions(frame):
    df = frame([(1, [1.0]), (2, [1.0, 2.0])], SCHEMA)
    with pytest.raises(ValueError, match="differ in length"):
        build_index(df)
    with pytest.raises(PythonException, match="differ in length"):
        build_index(df.filter("vec_id = 1")).search(df)
