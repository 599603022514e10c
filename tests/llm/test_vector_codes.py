"""Tests for product quantisation with distance bounds, using brute-force k-means as the reference."""

import hashlib
import math

import numpy as np
import pytest

from loanloom.llm import distance_bounds
from loanloom.llm.queries import embedding_codes
from loanloom.llm.vector_codes import ProductQuantizationSettings, compress_vectors
from tests.llm.test_whitening import SCHEMA, INVALID_EMBEDDINGS


def all_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - codebook).sum(axis=2)


def reference_k_means(
    points: np.ndarray, n_centroids: int, n_iterations: int
) -> np.ndarray:
    codebook = points[:n_centroids].copy()
    for _ in range(n_iterations):
        assignments = all_distances(points, codebook).argmin(axis=1)
        for cluster in set(assignments):
            codebook[cluster] = points[assignments == cluster].sum(
                axis=0
            ) // np.count_nonzero(assignments == cluster)
    return codebook


@pytest.mark.parametrize(
    "spread, n_entries", [(2, 30), (200, 30), (10**7, 256), (5, 2), (5, 1)]
)
def test_bounds_stay_valid_and_track_nearest_centroid_across_updates(spread, n_entries):
    rng = np.random.default_rng(spread)
    points, codebook = (
        rng.integers(-spread, spread + 1, (size, 3)) for size in (500, n_entries)
    )
    bounds = distance_bounds.search(points, codebook, min(3, n_entries - 1))
    for _ in range(40):
        step = rng.choice([1, spread // 10 + 1])
        new_codebook = codebook + rng.integers(-step, step + 1, codebook.shape) * (
            rng.random((n_entries, 1)) < 0.3
        )
        bounds, _ = distance_bounds.update_bounds(
            points,
            bounds,
            codebook,
            new_codebook,
            min(rng.integers(1, 12), n_entries - 1),
        )
        codebook = new_codebook
        sq_distances = all_distances(points, new_codebook)
        assert (bounds.entries[:, 0] == sq_distances.argmin(axis=1)).all()
        assert (np.square(bounds.limits[:, 0]) >= sq_distances.min(axis=1)).all()
        for rank in range(bounds.b + 1):
            sq_distances[np.arange(len(points)), bounds.entries[:, rank]] = np.iinfo(
                np.int64
            ).max
            assert (
                np.square(bounds.limits[:, rank + 1]) <= sq_distances.min(axis=1)
            ).all()


def test_bound_count_adapts_to_usage():
    settings = ProductQuantizationSettings(min_bounds=1, max_bounds=6, search_share=0.1)
    assert settings.adapted_bounds(np.array([10, 10, 10, 70])) == 4
    assert settings.adapted_bounds(np.array([10, 10, 10, 10, 10, 50])) == 6
    assert settings.adapted_bounds(np.array([70, 15, 10, 2, 2, 1])) == 3
    assert settings.adapted_bounds(np.array([100, 0, 0, 0])) == 1


def test_codes_match_reference_k_means_with_few_full_searches_near_convergence(frame):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(12, 6))[rng.integers(12, size=3_000)]
        + rng.normal(size=(3_000, 6)) / 20
    )
    vectors[::3] = vectors[0]
    df = frame(list(enumerate(vectors.tolist()))[::-1], SCHEMA)
    codebooks, codes_df, search_stats = compress_vectors(
        df, ProductQuantizationSettings(n_parts=2, n_entries=40, n_rounds=6)
    )

    subspaces = np.split(np.floor(1024 * vectors).astype(np.int64), 2, axis=1)
    expected_codebooks = [reference_k_means(subspace, 40, 6) for subspace in subspaces]
    sq_distances = np.stack(
        list(map(all_distances, subspaces, expected_codebooks)), axis=1
    )
    expected_codes = [bytes(code) for code in sq_distances.argmin(axis=2).tolist()]
    assert (codebooks.entries == expected_codebooks).all()
    assert sorted(codes_df.collect()) == list(
        zip(range(3_000), expected_codes, sq_distances.min(axis=2).sum(axis=1).tolist())
    )
    assert (
        search_stats[0][-1] == 6_000
        and search_stats[-1][-1] < 600
        and len({len(counts) for counts in search_stats}) > 1
    )

    assert [
        row.code for row in codebooks.encode(df).orderBy("vec_id").collect()
    ] == expected_codes
    decoded = np.array(
        [
            row.embedding
            for row in codebooks.decode(codes_df).orderBy("vec_id").collect()
        ]
    )
    assert np.square(decoded - vectors).mean() < 0.05 * vectors.var()


def test_edge_case_rows_get_expected_codes(spark, tables, without_broadcasts):
    low, high = [-0.0001] * 4, [1.0] * 4
    rows = [
        (2, high, None),
        (2, high, None),
        (None, low, 1),
        (1, high, 1),
        *[(0, vector, 1) for vector in INVALID_EMBEDDINGS],
    ]
    schema = f"{SCHEMA}, label int, code string, state string"
    actual = embedding_codes(
        spark, tables(embeddings=([(*row, "x", "y") for row in rows], schema))
    ).collect()
    digest = hashlib.sha256(",".join(["1024,1024,1024,-1"] * 4).encode()).hexdigest()
    assert sorted(actual, key=lambda row: row.vec_id or math.inf) == [
        (vec_id, code * 4, 0, 0, digest)
        for vec_id, code in [(1, "00"), (2, "00"), (2, "00"), (None, "03")]
    ]


def test_empty_table_returns_no_codes(spark, tables):
    result_df = embedding_codes(spark, tables(embeddings=([], f"{SCHEMA}, label int")))
    assert (
        result_df.columns
        == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    "vectors, message",
    [
        ([[1.0] * 4, [1.0] * 8], "differ"),
        ([[1.0] * 6], "equal parts"),
        ([[1e9] * 4], "too large"),
    ],
)
def test_rejects_invalid_dimensions_and_out_of_range_values(frame, vectors, message):
    with pytest.raises(ValueError, match=message):
        compress_vectors(frame(list(enumerate(vectors)), SCHEMA))
