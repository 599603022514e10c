"""Tests for k-d tree sharding: exact median splits, balance under data skew, and edge-case rows."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from loanloom.llm.queries import document_shards
from loanloom.llm.sharding import assign_shards, write_shards
from tests.support import run_sql


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_splits_at_weighted_median_of_widest_dimension(frame):
    # The two lowest x values have the same total weight as the other six. After that split, y is the wider dimension.
    rows = [
        (8 * x + y, x, 1e6 * y, 3 if x < 2 else 1) for x in range(8) for y in range(8)
    ]
    df = frame(rows, "id long, x int, y double, bytes int")
    sharded_df = assign_shards(df, ["x", "y"], "bytes", "id", target_bytes=24)
    for shard, shard_rows in group_by_shard(sharded_df.collect()).items():
        assert {2 * (row.x >= 2) + (row.y >= 4e6) for row in shard_rows} == {shard}


def test_max_group_share_splits_hot_key_but_not_small_groups(frame, without_broadcasts):
    rng = random.Random(1)
    rows = [(n, "hot", 10, "copy") for n in range(1_500)]
    rows += [
        (n, rng.choice(["hot", "a", "b", None]), rng.randint(1, 19), f"g{n // 3}")
        for n in range(1_500, 4_500)
    ]
    df = frame(rows, "id long, source string, weight long, node string")
    options = {"n_shards": 7, "group_col": "node", "max_group_share": 0.05}
    sharded_df = assign_shards(df, ["source", "weight"], "weight", "id", **options)
    shards = group_by_shard(sharded_df.collect())
    avg_size = sum(row[2] for row in rows) / 7
    assert [
        sum(row.weight for row in shards[shard]) for shard in range(7)
    ] == pytest.approx([avg_size] * 7, rel=0.01)
    shards_per_group = Counter(
        group
        for shard_rows in shards.values()
        for group in {row.node for row in shard_rows}
    )
    assert shards_per_group.pop("copy") > 1 and set(shards_per_group.values()) == {1}


def reference_tree_shards(
    points: list[tuple], first_shard: int, n_shards: int
) -> dict[tuple, int]:
    """Map each (x, y, weight) point in the unit square to a shard by sorting the points at every tree node."""
    if n_shards == 1 or not points:
        return dict.fromkeys(points, first_shard)
    widths = [max(values) - min(values) for values in list(zip(*points))[:2]]
    ordered = sorted(points, key=lambda point: point[widths.index(max(widths))])
    cumsum = [0, *accumulate(weight for _, _, weight in ordered)]
    n_left = n_shards // 2
    split = min(
        range(len(cumsum)),
        key=lambda size: (abs(cumsum[size] - cumsum[-1] * n_left // n_shards), -size),
    )
    return reference_tree_shards(
        ordered[:split], first_shard, n_left
    ) | reference_tree_shards(ordered[split:], first_shard + n_left, n_shards - n_left)


def test_grouped_sharding_matches_sort_based_reference(frame):
    rng = random.Random(2)
    sizes = [400, 60, 60, *rng.choices([1, 1, 2, 5], k=500)]
    points = [
        (0.0, 0.0, 1),
        (1.0, 1.0, 1),
        *[(rng.random(), rng.random() ** 3, size) for size in sizes],
    ]
    rows = [
        (x, y, 1, group)
        for group, (x, y, size) in enumerate(points)
        for _ in range(size)
    ]
    df = frame(
        [(n, *row) for n, row in enumerate(rows)],
        "id long, x double, y double, weight int, text int",
    )
    sharded_df = assign_shards(
        df, ["x", "y"], "weight", "id", n_shards=7, group_col="text"
    )
    assert {(points[row.text], row.shard) for row in sharded_df.collect()} == set(
        reference_tree_shards(points, 0, 7).items()
    )


def test_null_and_empty_texts_have_size_one(spark, tables):
    rows = [(1, None, None, None), (2, "", "en", "web"), (3, "é" * 500_000, "fr", None)]
    result_df = document_shards(
        spark,
        tables(
            documents=(rows, "doc_id long, text string, lang string, source string")
        ),
    )
    assert [(row.size, row.text_crc32 > 0) for row in sorted(result_df.collect())] == [
        (1, 0),
        (1, 0),
        (1_000_001, 1),
    ]


def test_rows_with_null_ids_are_balanced_across_shards(frame):
    df = frame(
        [(None, "hot", 1_000 + n) for n in range(400)],
        "id long, source string, weight long",
    )
    shards = group_by_shard(
        assign_shards(df, ["source"], "weight", "id", n_shards=4).collect()
    )
    sizes = [sum(row.weight for row in shards[shard]) for shard in range(4)]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.02)


def test_each_output_file_has_contiguous_slots(frame, tmp_path):
    rows = [
        (f"{shard}/{slot}", shard, slot)
        for shard, size in ((0, 95), (2, 7))
        for slot in range(size)
    ]
    shuffled = random.Random(0).sample(rows, len(rows))
    write_shards(
        frame(shuffled, "text string, shard int, slot long"),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    for shard, size in ((0, 95), (1, 0), (2, 7)):
        file_slots = [
            pq.read_table(file)["slot"].to_pylist()
            for file in tmp_path.glob(f"out/shard={shard}/*.parquet")
        ]
        assert sorted(file_slots) == [
            list(range(start, min(start + 10, size))) for start in range(0, size, 10)
        ]


def test_assigns_shard_to_every_edge_case_row(frame):
    schema = "id long, x double, bytes int, shard string"
    rows = [(1, math.nan, None), (1, math.nan, None), (None, None, -4)]
    rows += [(2, 1e308, 5), (3, -1e308, 10**9), (4, math.inf, 0)]
    sharded_df = assign_shards(
        frame([(*row, "old") for row in rows], schema), ["x"], "bytes", "id", n_shards=8
    )
    assert sharded_df.columns == ["id", "x", "bytes", "shard", "slot"]
    shards = group_by_shard(sharded_df.collect())
    assert set(shards) <= set(range(8)) and sum(map(len, shards.values())) == len(rows)
    assert (
        assign_shards(frame([], schema), ["x"], "bytes", "id", n_shards=8).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(sharded_df, ["x"], "bytes", "id")


def test_sample_document_manifest_is_complete_and_balanced(spark, medium_tables):
    texts = {
        n: text.encode()
        for n, text in run_sql("SELECT doc_id, text FROM documents", medium_tables)[1]
    }
    rows = document_shards(spark, medium_tables).collect()
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.05)
