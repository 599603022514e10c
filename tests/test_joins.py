"""Tests for skewed lookup joins and for joining decisions to applications."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.operators.joins import join_by_position, join_on_key
from loanloom.operators.lookup import (
    attach_thresholds,
    fits_broadcast,
    lookup_join,
    selective_join,
)
from loanloom.schema import MissingColumnError

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_broadcast_size_estimate_uses_row_count_and_string_length(spark, setting):
    setting(BROADCAST_THRESHOLD_KEY, "10kb")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 6000) AS note"))
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    assert not fits_broadcast(spark.range(1))


@pytest.mark.parametrize(
    "hot_key, hot_value, kind",
    [("7", 14, "bigint"), ("NULL", None, "bigint"), ("7", 14, "int")],
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, setting, hot_key, hot_value, kind
):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(120_000, numPartitions=32).selectExpr(
        "id", f"{kind}(IF(id % 2 = 0, {hot_key}, id)) AS key"
    )
    lookup_df = spark.range(100_000).selectExpr("id AS key", "2 * id AS value")
    joined = (
        lookup_join(df, lookup_df, ["key"])
        .select("id", "value", F.spark_partition_id().alias("task"))
        .toPandas()
    )
    actual = {
        int(n): None if value != value else int(value)
        for n, value in zip(joined.id, joined.value)
    }
    assert len(joined) == 120_000
    assert actual == {
        n: hot_value if n % 2 == 0 else 2 * n if n < 100_000 else None
        for n in range(120_000)
    }
    assert max(Counter(joined.task).values()) < 120_000 / 3


def test_temporary_columns_do_not_collide_with_input_columns(spark, setting):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    df = spark.range(30_000).selectExpr(
        "1 AS key", "'a' AS _key0", "'b' AS _salt", "'c' AS _word"
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "'d' AS _key0_", "'e' AS _salt_")
    assert selective_join(df, lookup_df, ["key"]).distinct().collect() == [
        (1, *"abcde")
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_selective_join_filters_most_unmatched_rows_before_shuffle(spark, setting, how):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    df = spark.range(20_000).selectExpr("id", "int(nullif(id, 7)) AS key")
    lookup_df = spark.range(0, 20_000, 50).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    shuffled_counts = []

    def record_row_count(candidates_df):
        shuffled_counts.append(candidates_df.count())
        return candidates_df

    joined_df = selective_join(
        df, lookup_df, ["key"], how, match_nulls=True, pin=record_row_count
    )
    assert sorted(joined_df.collect()) == sorted(
        lookup_join(df, lookup_df, ["key"], how, match_nulls=True).collect()
    )
    assert 400 <= shuffled_counts[0] < 700


def test_attaches_thresholds_to_every_row(frame):
    df = frame(
        [(1, "a", 0.0), (2, None, 0.0), (3, "c", 0.0)],
        "id int, team string, cut double",
    )
    thresholds_df = frame([("a", 0.1), (None, 0.2)], "team string, cut double")
    joined_df = attach_thresholds(df, thresholds_df, ["team"])
    assert sorted(joined_df.select("id", "cut").collect()) == [
        (1, 0.1),
        (2, 0.2),
        (3, None),
    ]
    assert {
        row.cut
        for row in attach_thresholds(df, thresholds_df.select("cut").limit(0)).collect()
    } == {None}
    with pytest.raises(ValueError, match="more than 1"):
        attach_thresholds(df, thresholds_df.select("cut"))


def test_join_on_key_uses_highest_priority_shared_key(frame):
    decisions_df = frame(
        [(1, "x", 5, 30), (2, None, 6, 40)],
        "row_id int, applicant_id string, id int, age int",
    )
    cohort_df = frame(
        [("x", 6, 31), (None, 5, 41)], "applicant_id string, id int, age int"
    )
    joined_df = (
        join_on_key(decisions_df, cohort_df)
        .orderBy("row_id")
        .select("age", "age_coh", "id_coh", "matched")
    )
    assert joined_df.collect() == [(30, 31, 6, True), (40, None, None, False)]
    with pytest.raises(MissingColumnError):
        join_on_key(decisions_df.select("age"), cohort_df)


def test_join_by_position_truncates_longer_side(frame):
    decisions_df = frame(
        [(9, "c"), (1, "a"), (1, "a"), (12, "d")], "entry int, note string"
    )
    cohort_df = frame([(30, "z"), (10, "z"), (20, "z")], "account int, note string")
    joined_df = join_by_position(
        decisions_df, cohort_df, ["entry"], ["account"]
    ).select("row_no", "note", "account")
    assert sorted(joined_df.collect()) == [(1, "a", 10), (2, "a", 20), (3, "c", 30)]
