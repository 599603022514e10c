"""Per-round evaluation and early stopping for boosted models.

MLlib starts boosting from log-odds of 0, so its first trees overestimate the risk of almost every row. To correct
this, each round gets the intercept that minimises training log loss, which makes the mean prediction equal the
training bad rate. Round 0 has no trees and simply predicts that rate.

All rounds are evaluated in a single pass: each task traverses the trees once per row and returns per-round aggregates.
Input DataFrames must have the columns that ``InputReader`` reads and a ``target`` of 0 or 1.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.config import Boosting
from loanloom.functions.sql import named
from loanloom.models.encoding import InputReader
from loanloom.models.forest import Forest
from loanloom.session import collect_bounded
from loanloom.workers import settle_worker, share

# Intercepts are fitted on a histogram of the log-odds, because integer counts make the result deterministic.
_BINS_PER_UNIT = 128
_MAX_LOG_ODDS = 16
_BIN_CENTRES = np.linspace(
    -_MAX_LOG_ODDS, _MAX_LOG_ODDS, 2 * _MAX_LOG_ODDS * _BINS_PER_UNIT + 1
)
_BISECTION_STEPS = 60


class StagedLosses(NamedTuple):
    """The row count, and the mean log loss and mean prediction per round. The means are None for empty input."""

    n: int
    loss: Sequence[float | None]
    mean_pd: Sequence[float | None]


def fit_intercepts(
    forest: Forest, df: DataFrame, bad_rate: float, reader: InputReader = InputReader()
) -> np.ndarray:
    """Fit one intercept per round, starting at round 0, so that the mean prediction on ``df`` equals ``bad_rate``."""
    shared_forest = share(df.sparkSession, forest)
    shape = (len(forest.roots) + 1, len(_BIN_CENTRES))

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        counts = np.zeros(shape, dtype=np.int64).ravel()
        for chunk in shared_forest.value.chunks(batches):
            margins = shared_forest.value.staged_margins(reader.matrix(chunk)).clip(
                -_MAX_LOG_ODDS, _MAX_LOG_ODDS
            )
            bins = np.rint((margins + _MAX_LOG_ODDS) * _BINS_PER_UNIT).astype(np.int64)
            np.add.at(counts, (np.arange(shape[0]) * shape[1] + bins).ravel("K"), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    hist_df = (
        reader.select(df)
        .mapInArrow(build_histogram, "cell long, n long")
        .groupBy("cell")
        .agg(*named(n="sum(n)"))
    )
    cells, counts = (
        column.to_numpy() for column in hist_df.toArrow().sort_by("cell").columns
    )
    rounds, bins = np.divmod(cells, shape[1])
    target_n_bad = bad_rate * counts[rounds == 0].sum()
    intercepts = np.zeros(shape[0])
    step = 2.0 * _MAX_LOG_ODDS
    for _ in range(_BISECTION_STEPS):
        predicted_n_bad = np.bincount(
            rounds, counts * _probability(_BIN_CENTRES[bins] + intercepts[rounds])
        )
        intercepts = intercepts + step * np.sign(target_n_bad - predicted_n_bad)
        step = step / 2
    return intercepts


def compute_staged_losses(
    forest: Forest,
    intercepts: np.ndarray,
    df: DataFrame,
    reader: InputReader = InputReader(),
) -> StagedLosses:
    """Compute exact losses over all of ``df`` for each round that has an intercept."""
    shared_forest = share(df.sparkSession, forest)
    n_rounds = len(intercepts)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        n = np.zeros(n_rounds, dtype=np.int64)
        loss_sum = np.zeros(n_rounds)
        pd_sum = np.zeros(n_rounds)
        for chunk in shared_forest.value.chunks(batches):
            margins = (
                shared_forest.value.staged_margins(reader.matrix(chunk))[:, :n_rounds]
                + intercepts
            )
            n += len(chunk)
            chunk_loss, chunk_pd = _sum_losses_and_predictions(
                margins, chunk["target"].to_numpy()
            )
            loss_sum = loss_sum + chunk_loss
            pd_sum = pd_sum + chunk_pd
        yield pa.record_batch(
            {"round_no": np.arange(n_rounds), "n": n, "loss": loss_sum, "pd": pd_sum}
        )

    sums_df = reader.select(df, "target").mapInArrow(
        sum_partition, "round_no long, n long, loss double, pd double"
    )
    # Round the means, since the last digits of a floating-point sum depend on task completion order.
    means = {
        name: f"round(try_divide(sum({name}), sum(n)), 12)" for name in ("loss", "pd")
    }
    totals = sorted(
        collect_bounded(
            sums_df.groupBy("round_no").agg(*named(n="sum(n)", **means)),
            n_rounds,
            "rounds",
        )
    )
    _, counts, loss, mean_pd = zip(*totals or [(0, 0, None, None)] * n_rounds)
    return StagedLosses(counts[0], loss, mean_pd)


def find_stopping_round(losses: Sequence[float], settings: Boosting) -> int | None:
    """Return the first round where the loss has not improved beyond the tolerance for ``patience`` rounds, or None."""
    for round_no in range(settings.patience, len(losses)):
        baseline_loss, *recent_losses = losses[
            round_no - settings.patience : round_no + 1
        ]
        if baseline_loss - min(recent_losses) <= settings.early_stopping_tolerance:
            return round_no
    return None


def _sum_losses_and_predictions(
    log_odds: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the log losses and predicted probabilities per round, reusing one exponential for both."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    loss = np.log1p(exp_neg_abs).sum(axis=0) + np.maximum(
        log_odds * (1.0 - 2 * targets[:, None]), 0
    ).sum(axis=0)
    return loss, (np.maximum(exp_neg_abs, log_odds > 0) / (1 + exp_neg_abs)).sum(axis=0)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
