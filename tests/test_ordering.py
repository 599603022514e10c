"""Test quantiles, running totals and ranks against pure Python references, and check their partitioning."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.operators.cumulative import cumulative_by_score, totals_at_cutoffs
from loanloom.operators.quantiles import (
    approximate_quantiles,
    column_quantiles,
    exact_quantiles,
    quantile_table,
)
from loanloom.operators.ranges import (
    RANGE_COLUMN,
    compute_range_boundaries,
    with_range_id,
)
from loanloom.operators.ranking import with_global_row_number
from tests.support import assert_same_rows, quantile

SCHEMA = "id bigint, team string, x double, w bigint"
QUANTILE_PROBABILITIES = {pct: pct / 100 for pct in (0, 1, 29, 50, 99, 100)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with many tied values, nulls, signed zeros, a null key, a single-row group and an all-null group."""
    rng = random.Random(1)
    values = [
        rng.choice([0.25, rng.gauss(0, 1), rng.choice([None, 0.0, -0.0, 1e300])])
        for _ in range(900)
    ]
    random_rows = [
        (n, rng.choice(["a", "a", "b", None]), x, rng.randint(0, 3))
        for n, x in enumerate(values)
    ]
    return [*random_rows, (900, "single", 7.0, 1), (901, "blank", None, 1)]


def group_by_team(rows) -> dict:
    teams = {}
    for _, team, x, w in rows:
        if x is not None:
            teams.setdefault(team, []).append((x, w))
    return teams


def expected_quantiles(rows) -> list[tuple]:
    return [
        (
            team,
            point,
            q,
            sum(x <= q for x, _ in pairs),
            sum(w for x, w in pairs if x >= q),
            len(pairs),
        )
        for team, pairs in group_by_team(rows).items()
        for point, p in QUANTILE_PROBABILITIES.items()
        for q in [quantile([x for x, _ in pairs], p)]
    ]


def actual_quantiles(df) -> list:
    quantiles_df = exact_quantiles(df, "x", QUANTILE_PROBABILITIES, ["w"], ["team"])
    return quantiles_df.select(
        "team", "point", "quantile", "upto_n", "from_w", "total_n"
    ).collect()


def test_exact_quantiles_and_totals_match_reference(frame, rows):
    assert_same_rows(actual_quantiles(frame(rows, SCHEMA)), expected_quantiles(rows))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.none() | st.integers(-5, 5)),
        max_size=40,
    )
)
def test_exact_quantiles_match_reference_on_generated_data(frame, samples):
    rows = [
        (n, team, None if x is None else x / 4, n % 3)
        for n, (team, x) in enumerate(samples)
    ]
    assert_same_rows(actual_quantiles(frame(rows, SCHEMA)), expected_quantiles(rows))


def test_quantile_at_integer_position_returns_exact_value(spark):
    quantiles_df = quantile_table(
        spark.range(101), "id", {f"p{pct}": pct / 100 for pct in (7, 29, 57, 58)}
    )
    assert list(quantiles_df.first()) == [7, 29, 57, 58]


def test_quantile_table_supports_per_group_probabilities(spark):
    df = spark.range(22).selectExpr(
        "id DIV 2 AS x", "IF(id % 2 = 0, 0.1D, 0.9D) AS rate"
    )
    assert sorted(quantile_table(df, "x", {"cut": "rate"}, ["rate"]).collect()) == [
        (0.1, 1),
        (0.9, 9),
    ]


def test_column_quantiles_include_column_with_only_null_or_nan(frame):
    df = frame([(1.0, None), (4.0, float("nan"))], "a double, b double")
    assert sorted(column_quantiles(df, ["a", "b"], {"median": 0.5}).collect()) == [
        ("a", 2, 2.5),
        ("b", 0, None),
    ]


def test_quantiles_reject_invalid_arguments(spark):
    with pytest.raises(ValueError, match="probability"):
        exact_quantiles(spark.range(3), "id", {"x": 1.5})
    with pytest.raises(ValueError, match="exact_quantiles"):
        approximate_quantiles(spark.range(3), "id", [0.5], 1e-6)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(frame, rows, descending):
    expected = []
    for team, pairs in group_by_team(rows).items():
        counts = Counter(x for x, _ in pairs)
        sorted_values = sorted(counts, reverse=descending)
        running_total = 0
        for step, (x, next_value) in enumerate(
            zip(sorted_values, [*sorted_values[1:], None]), 1
        ):
            running_total += sum(w for value, w in pairs if value == x)
            expected.append(
                (
                    team,
                    x,
                    counts[x],
                    step,
                    running_total,
                    len(pairs),
                    counts.get(next_value),
                )
            )
    df = cumulative_by_score(frame(rows, SCHEMA), "x", ["w"], ["team"], descending)
    assert_same_rows(
        df.select(
            "team", "value", "n", "cum_steps", "cum_w", "total_n", "next_n"
        ).collect(),
        expected,
    )


def test_running_totals_of_doubles_are_non_decreasing(spark):
    df = spark.range(20_000, numPartitions=7).selectExpr(
        "hash(id) AS x", "IF(id % 2 = 0, 0, 1e3 / (id + 3)) AS w"
    )
    sums = [
        row.cum_w
        for row in cumulative_by_score(df, "x", ["w"]).orderBy("value").collect()
    ]
    assert sums == sorted(sums)


def test_totals_at_cutoffs_include_equal_scores(frame, rows):
    cutoffs = {1: -9.0, 2: 0.0, 3: 0.25, 4: 0.25, 5: 1e300}
    totals_df = totals_at_cutoffs(frame(rows, SCHEMA), "x", cutoffs, ["w"])
    weights = {
        point: [w for _, _, x, w in rows if x is not None and x <= cutoff]
        for point, cutoff in cutoffs.items()
    }
    expected = [
        (point, cutoffs[point], len(rows), len(ws), sum(ws))
        for point, ws in weights.items()
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_ranges_stay_small_with_skew_and_extreme_outliers(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0.5D WHEN id < 9 THEN 1e300 ELSE 0.5 + (id - 4e4) * 1e-12 END AS x"
    )
    counts_df = (
        with_range_id(df, "x", compute_range_boundaries(df, "x"))
        .groupBy(RANGE_COLUMN)
        .agg(F.countDistinct("x"), F.count("x"))
    )
    sizes = [(row[1], row[2]) for row in counts_df.collect()]
    assert max(n_distinct for n_distinct, _ in sizes) < 1_000
    assert max(sizes, key=lambda size: size[1])[0] == 1


def test_ranks_match_python_sort(frame, rows):
    ranked_df = with_global_row_number(
        frame(rows, SCHEMA), [F.desc("w"), "id"], ["team"]
    )
    team_counts = Counter()
    expected = {}
    for row_id, team, _, _ in sorted(rows, key=lambda row: (-row[3], row[0])):
        team_counts[team] += 1
        expected[row_id] = team_counts[team]
    assert {row.id: row["rank"] for row in ranked_df.collect()} == expected


def test_ranking_distributes_identical_rows_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_row_number(
        spark.range(8_000, numPartitions=16).selectExpr("1 AS x"), ["x"]
    )
    ranked_rows = ranked_df.select("rank", F.spark_partition_id()).collect()
    assert sorted(rank for rank, _ in ranked_rows) == list(range(1, 8_001))
    assert (
        max(Counter(partition_id for _, partition_id in ranked_rows).values()) <= 2_000
    )
