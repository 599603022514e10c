"""Permutation importance: the drop in a model's AUC when one input is permuted across all rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.config import SEED
from loanloom.functions.sql import literal, named
from loanloom.models.scoring import DefaultRiskModel
from loanloom.operators.quantiles import restore_column_names
from loanloom.operators.ranges import (
    RANGE_COLUMN,
    SAMPLES_PER_RANGE,
    compute_range_boundaries,
)
from loanloom.operators.ranking import with_global_row_number
from loanloom.operators.splitting import seeded_hash
from loanloom.schema import FEATURES
from loanloom.session import checkpoint, get_shuffle_partitions
from loanloom.workers import configure_worker_pythonpath

RANGES_PER_TASK = 4
# A task holds one score range's moves in memory at a time, so the range count scales with the number of swaps.
SWAPS_PER_RANGE = 1 << 20
# Number of swaps sorted together on the map side before their moves are shuffled.
SWAPS_PER_CHUNK = 1 << 18

_MOVE_DTYPES = {"score": np.float64, "kind": np.int32, "n": np.int32}
_TRIAL_KEYS = ["slot", "repeat"]
_BASELINE_COLUMNS = ("all_bad", "all_good")
_BASELINE_COUNTS_SQL = [
    f"IF(slot IS NULL, {label}, 0) AS all_{label}" for label in ("bad", "good")
]
# Bad rows above a good row = total bad rows - those below it. The total cancels because a trial's moves sum to 0.
_CONCORDANCE_DELTA_SQL = "bad * double(moved_below) + IF(slot IS NULL, 0, bad * double(all_good_below) - good * double(all_bad_below))"


def permutation_importance(
    model: DefaultRiskModel, df: DataFrame, repeats: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the mean and population standard deviation of the exact AUC drop for each model input ``feature``.

    The result also includes ``importance_rank`` and the constant columns ``n`` and ``base_auc``.
    The metrics are null if either class is missing.

    All inputs and repeats are evaluated in one job over all rows. Only trees affected by a permuted value are
    rescored, and only scores that change are sorted.
    """
    row_count = df.count()
    swaps_df = model.score_swaps(
        _with_permuted_inputs(model, df, row_count, repeats, seed)
    )
    deltas_df = checkpoint(
        _compute_concordance_deltas(
            _pack_moves(
                swaps_df,
                repeats,
                _compute_score_boundaries(model, df, row_count, repeats),
            ),
            repeats,
        )
    )
    baseline = (
        deltas_df.filter("slot IS NULL").select("n_bad", "n_good", "gained").first()
    )
    n_bad, n_good, concordant = baseline or (0, 0, 0)
    n_rows = n_bad + n_good
    base_auc = concordant / (n_bad * n_good) if n_bad * n_good else None
    # A trial that changes no scores has no row and counts as a drop of 0.
    auc_drops_sql = (
        f"collect_list(try_divide(-gained, {literal(float(n_bad * n_good))}))"
    )
    drop_stats_df = (
        deltas_df.filter("slot IS NOT NULL")
        .groupBy(F.col("slot").alias("column_no"))
        .agg(
            *named(
                drops=f"concat({auc_drops_sql}, array_repeat(0D, {repeats} - int(count(1))))"
            )
        )
        .select("column_no", F.explode("drops").alias("lost"))
        .groupBy("column_no")
        .agg(*named(mean="avg(lost)", std="stddev_pop(lost)"))
    )
    # Round so that floating-point error from the summation order cannot reorder tied features.
    return (
        restore_column_names(drop_stats_df, model.input_names, "feature")
        .selectExpr("*", f"double({literal(base_auc)}) AS base_auc")
        .selectExpr(
            "feature",
            f"{n_rows}L AS n",
            "base_auc",
            "IF(base_auc IS NULL, NULL, nvl(round(mean, 12), 0)) AS importance_mean",
            "IF(base_auc IS NULL, NULL, nvl(round(std, 12), 0)) AS importance_std",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY importance_mean DESC, feature) AS importance_rank",
        )
    )


def top_features(importances_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` features in descending order of importance."""
    return importances_df.orderBy("importance_rank").limit(top_n)


def _compute_score_boundaries(
    model: DefaultRiskModel, df: DataFrame, n_rows: int, repeats: int
) -> list[float]:
    """Compute range partition boundaries from baseline scores, which approximate the permuted score distribution."""
    min_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    n_ranges = max(
        min_ranges, n_rows * repeats * len(model.input_names) // SWAPS_PER_RANGE
    )
    sample_df = df.select(*FEATURES).sample(
        min(n_ranges * SAMPLES_PER_RANGE / max(n_rows, 1), 1.0), seed=0
    )
    scores_df = model.score_swaps(
        model.encode(sample_df).selectExpr("inputs AS own", "inputs AS donor")
    )
    return compute_range_boundaries(
        checkpoint(scores_df.select("own_score")), "own_score", n_ranges
    )


def _pack_moves(
    swaps_df: DataFrame, repeats: int, boundaries: list[float]
) -> DataFrame:
    """Pack each score range's moves into binary arrays, so that one shuffle record holds hundreds of them.

    A move adds ``n`` rows of a ``kind`` at a ``score``, or removes them if ``n`` is negative. The kind is twice the
    trial number, plus 1 for bad rows. Trial 0 is the unpermuted baseline and contains only additions.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batch.drop_null() for batch in batches):
            kinds, original_scores, new_scores = (
                column.to_numpy() for column in chunk.columns
            )
            scores, ranks = np.unique(
                np.concatenate([new_scores, original_scores[kinds > 1]]),
                return_inverse=True,
            )
            move_codes = np.concatenate([2 * kinds, 2 * kinds[kinds > 1] + 1])
            keys, counts = np.unique(ranks << 32 | move_codes, return_counts=True)
            moves = {
                "score": scores[keys >> 32],
                "kind": keys.astype(np.int32) >> 1,
                "n": counts * (1 - keys % 2 * 2),
            }
            offsets = np.searchsorted(moves["score"], [-np.inf, *boundaries, np.inf])
            range_ids = np.flatnonzero(np.diff(offsets))
            range_arrays = {
                name: np.split(moves[name].astype(dtype), offsets[range_ids[1:]])
                for name, dtype in _MOVE_DTYPES.items()
            }
            yield pa.record_batch(
                {RANGE_COLUMN: range_ids}
                | {
                    name: [x.tobytes() for x in range_arrays[name]]
                    for name in _MOVE_DTYPES
                }
            )

    configure_worker_pythonpath(swaps_df.sparkSession)
    kind_sql = f"2 * nvl(slot * {repeats} + repeat, 0) + bad AS kind"
    score_changes_df = swaps_df.filter("slot IS NOT NULL OR repeat = 1").selectExpr(
        kind_sql, "own_score", "new_score"
    )
    return score_changes_df.mapInArrow(
        pack_batches, f"{RANGE_COLUMN} long, score binary, kind binary, n binary"
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= SWAPS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _compute_range_deltas(packed: pa.Table) -> pa.Table:
    """Compute each trial's net change in ``bad`` rows, ``good`` rows and concordant pairs ``inside`` one score range."""

    def count_below(counts: np.ndarray) -> np.ndarray:
        return counts.cumsum() - counts / 2

    scores, kinds, counts = (
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in _MOVE_DTYPES.items()
    )
    _, ranks = np.unique(scores, return_inverse=True)
    keys, group_ids = np.unique(
        (kinds >> 1).astype(np.int64) << 32 | ranks, return_inverse=True
    )
    trials, ranks = keys >> 32, keys & 0xFFFFFFFF
    bad, good = np.bincount(group_ids, counts * (kinds & 1)), np.bincount(
        group_ids, counts * (~kinds & 1)
    )
    baseline_bad_below, baseline_good_below = (
        count_below(np.bincount(ranks, values * (trials == 0)))[ranks]
        for values in (bad, good)
    )
    pair_deltas = bad * count_below(good) + (trials > 0) * (
        bad * baseline_good_below - good * baseline_bad_below
    )
    trial_starts = np.flatnonzero(np.diff(trials, prepend=-1))
    bad, good, pair_deltas = (
        np.add.reduceat(values, trial_starts) for values in (bad, good, pair_deltas)
    )
    # The cumulative count of good rows is not reset between trials, so subtract the carry-over.
    within_range_deltas = pair_deltas - bad * (good.cumsum() - good)
    totals = {
        "trial": trials[trial_starts],
        "bad": bad.astype(np.int64),
        "good": good.astype(np.int64),
        "inside": within_range_deltas,
    }
    return pa.table(
        {RANGE_COLUMN: pa.repeat(packed[RANGE_COLUMN][0], len(trial_starts))} | totals
    )


def _compute_concordance_deltas(moves_df: DataFrame, repeats: int) -> DataFrame:
    """Compute each trial's change in concordant pairs (bad row scored above good row), counting ties as half.

    The pair count is bilinear in the two classes' score distributions, so the delta is the term for moved bad rows
    against moved good rows, plus a term for each against the other class's baseline. The null slot holds the baseline
    count itself. Within-range pairs are counted after one shuffle, and cross-range pairs from the per-range totals.
    """
    totals_df = moves_df.groupBy(RANGE_COLUMN).applyInArrow(
        _compute_range_deltas,
        f"{RANGE_COLUMN} long, trial long, bad long, good long, inside double",
    )
    trial_exprs = (
        f"IF(trial > 0, int((trial - 1) div {repeats}), NULL) AS slot",
        f"(trial - 1) % {repeats} + 1 AS repeat",
    )
    ranges_df = checkpoint(
        totals_df.selectExpr(RANGE_COLUMN, *trial_exprs, "bad", "good", "inside")
    )
    baseline_df = (
        ranges_df.selectExpr(RANGE_COLUMN, *_BASELINE_COUNTS_SQL)
        .groupBy(RANGE_COLUMN)
        .agg(*named(**{x: f"sum({x})" for x in _BASELINE_COLUMNS}))
    )
    offsets_df = baseline_df.selectExpr(
        RANGE_COLUMN,
        *[
            f"sum({x}) OVER (ORDER BY {RANGE_COLUMN}) - {x} AS {x}_below"
            for x in _BASELINE_COLUMNS
        ],
    )
    moved_below_sql = f"sum(good) OVER (PARTITION BY slot, repeat ORDER BY {RANGE_COLUMN}) - good AS moved_below"
    cross_range_df = ranges_df.join(offsets_df, RANGE_COLUMN).selectExpr(
        "*", moved_below_sql
    )
    return cross_range_df.groupBy(*_TRIAL_KEYS).agg(
        *named(
            n_bad="sum(bad)",
            n_good="sum(good)",
            gained=f"sum(inside + {_CONCORDANCE_DELTA_SQL})",
        )
    )


def _with_permuted_inputs(
    model: DefaultRiskModel, df: DataFrame, n_rows: int, repeats: int, seed: int
) -> DataFrame:
    """Return each row once per 1-based ``repeat``, with its ``bad`` label, ``own`` inputs and ``donor`` inputs.

    Rows get one random ordering for the baseline and another for each repeat. Pairing them by
    position makes every repeat a uniform permutation of all rows.
    """
    replicated_df = df.selectExpr(
        "row_id", "target", *FEATURES, f"explode(sequence(0, {repeats})) AS repeat"
    )
    hashed_df = replicated_df.withColumn(
        "draw", seeded_hash("permutation", seed, "repeat", "row_id")
    )
    # Sorting is only fast with a high-cardinality first key, so combine the repeat with the hash's upper 32 bits.
    sort_prefix = F.expr("shiftleft(bigint(repeat), 32) + shiftright(draw, 32)")
    ranked_df = with_global_row_number(
        hashed_df, [sort_prefix, "draw", "row_id"], name="position"
    )
    indexed_df = ranked_df.withColumn(
        "position", F.expr(f"position - repeat * {n_rows}L")
    )
    # Each row is scored dozens of times, so set the partition count explicitly to stop AQE coalescing by size.
    repartitioned_df = indexed_df.repartition(
        get_shuffle_partitions(df.sparkSession), "position"
    )
    window_sql = "OVER (PARTITION BY position ORDER BY repeat)"
    # Sort for the window before encoding widens the rows.
    paired_df = model.encode(
        repartitioned_df.sortWithinPartitions("position", "repeat")
    ).selectExpr(
        "repeat",
        f"int(first(target) {window_sql} <=> 1) AS bad",
        f"first(inputs) {window_sql} AS own",
        "inputs AS donor",
    )
    return paired_df.filter("repeat > 0")
