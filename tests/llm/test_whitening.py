"""Tests for whitening, using exact rational arithmetic and a NumPy eigendecomposition as references."""

import math
from fractions import Fraction

import numpy as np
import pytest

from loanloom.llm.queries import whitened_embeddings
from loanloom.llm.vectors import compute_vector_stats
from loanloom.llm.whitening import (
    MAX_QUANTIZED_VALUE,
    fit_whitening,
    compute_polarised_covariance,
    scaled_squared_distances,
)
from tests.support import run_sql

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [math.inf, None],
]


@pytest.mark.parametrize(
    "offset, spread", [(0, 50), (MAX_QUANTIZED_VALUE - 3, 3), (0, MAX_QUANTIZED_VALUE)]
)
def test_covariance_matches_correctly_rounded_exact_value(frame, offset, spread):
    rows = (
        offset + np.random.default_rng(0).integers(-spread, spread + 1, (97, 5))
    ).tolist()
    points_df = frame([(row,) for row in rows], "point array<long>")
    sums, covariance = compute_polarised_covariance(
        points_df, compute_vector_stats(points_df)
    )
    columns = list(zip(*rows))
    centred = [
        [value - Fraction(sum(column), len(rows)) for value in column]
        for column in columns
    ]
    expected = [
        [float(sum(x * y for x, y in zip(a, b)) / len(rows)) for b in centred]
        for a in centred
    ]
    assert sums.tolist() == list(map(sum, columns)) and covariance.tolist() == expected


def test_query_matches_numpy_eigendecomposition(spark, small_tables):
    ids, vectors = zip(
        *run_sql(
            "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id", small_tables
        )[1]
    )
    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(points, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (points - distinct.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    )

    result = (
        whitened_embeddings(spark, small_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert (actual["n"] == len(distinct)).all()
    assert (
        actual["deviation"].T
        == np.square(len(distinct) * points - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][-1] == pytest.approx(variances[:-5:-1] / variances.sum())
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-12
    )


def test_fit_deduplicates_vectors_and_apply_returns_all_valid_rows(frame):
    vectors = (
        np.random.default_rng(1).normal(size=(60, 2)) @ [[3.0, 1.0], [0.0, 0.5]]
    ).tolist()
    rows = [
        *enumerate(vectors),
        *[(7, vectors[7])] * 30,
        (None, vectors[8]),
        *enumerate(INVALID_EMBEDDINGS, 100),
    ]
    df = frame(
        [(*row, "kept", "replaced") for row in rows],
        f"{SCHEMA}, point string, whitened string",
    )
    whitening = fit_whitening(df)
    assert (
        whitening.n == 60
        and (fit_whitening(df.repartition(7)).axes == whitening.axes).all()
    )
    actual = whitening.apply(df).collect()
    assert [(row.vec_id, row.point) for row in actual] == [
        (vec_id, "kept") for vec_id, _ in rows[:91]
    ]
    assert all(row.whitened == actual[7].whitened for row in actual[60:90])
    assert np.cov(
        np.array([row.whitened for row in actual[:60]]).T, bias=True
    ) == pytest.approx(np.eye(2), abs=1e-12)


def test_whitens_equal_variance_axes_and_maps_zero_variance_axis_to_zero(frame):
    df = frame([(0, [x, y, 3.0]) for x in (-1.0, 1.0) for y in (-1.0, 1.0)], SCHEMA)
    whitening = fit_whitening(df)
    assert whitening.explained == [0.5, 0.5, 0] and whitening.identity_error < 1e-15
    assert {tuple(map(abs, row.whitened)) for row in whitening.apply(df).collect()} == {
        (1, 1, 0)
    }
    single_row_whitening = fit_whitening(df.limit(1), n_components=2)
    assert (
        single_row_whitening.explained,
        single_row_whitening.apply(df).first().whitened,
    ) == ([0, 0], [0, 0])


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_returns_no_rows_without_valid_vectors(spark, tables, vectors):
    result_df = whitened_embeddings(
        spark, tables(embeddings=(list(enumerate(vectors)), SCHEMA))
    )
    assert result_df.collect() == [] and [
        dtype for _, dtype in result_df.dtypes[3:7]
    ] == ["bigint", *["double"] * 3]


def test_deviation_is_null_on_int64_overflow_but_digits_are_preserved(spark, tables):
    data_dir = tables(
        embeddings=([(n, [2e6 if n else -2e6, float(n)]) for n in range(6)], SCHEMA)
    )
    actual = (
        whitened_embeddings(spark, data_dir)
        .filter("component = 1")
        .orderBy("vec_id")
        .collect()
    )
    expected = [
        (256 * (4 if n else 20) * 10**6) ** 2 + (256 * (6 * n - 15)) ** 2
        for n in range(6)
    ]
    assert [row.deviation for row in actual] == [None, *expected[1:]]
    assert [row.deviation_digits for row in actual] == list(map(str, expected))


@pytest.mark.parametrize(
    "n, spread", [(1, 5), (10**12, 300), (10**9, MAX_QUANTIZED_VALUE)]
)
def test_deviations_are_exact_for_any_training_set_size(n, spread):
    rng = np.random.default_rng(3)
    points = rng.integers(-spread, spread, (20, 64))
    sums = rng.integers(-spread * n, spread * n, 64)
    expected = [
        sum((n * x - total) ** 2 for x, total in zip(row, sums.tolist()))
        for row in points.tolist()
    ]
    assert scaled_squared_distances(points, n, sums).tolist() == expected


def test_rejects_mismatched_dimensions_and_out_of_range_values(frame):
    with pytest.raises(ValueError, match="differ in length"):
        fit_whitening(frame([(1, [1.0]), (2, [1.0, 2.0])], SCHEMA))
    with pytest.raises(ValueError, match="scaled entries"):
        fit_whitening(frame([(1, [1e30])], SCHEMA))
