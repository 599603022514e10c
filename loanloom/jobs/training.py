"""Jobs that train, evaluate and explain the default-risk model."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.config import Boosting
from loanloom.jobs.documents import build_model_metrics
from loanloom.models.boosted import BoostedModel, TrainingResult, train_boosted_model
from loanloom.models.importance import permutation_importance
from loanloom.models.scoring import DefaultRiskModel, load_model
from loanloom.operators.metrics import (
    evaluate_scores,
    precision_recall_points,
    roc_points,
)
from loanloom.operators.splitting import TEST, TRAIN, VALID, filter_by_split
from loanloom.session import owns_staging, run_concurrently
from loanloom.sources.files import exists, is_inside
from loanloom.sources.readers import scan_typed
from loanloom.sources.writers import (
    write_csv,
    write_json_report,
    write_parquet,
    write_rollup,
    write_splits,
)

MODEL_FOLDER = "model"
METRICS_FILE = "metrics.json"

_LEARNING_CURVE_SCHEMA = pa.schema(
    {"round_no": pa.int32(), "n_fit": pa.int64(), "n_stop": pa.int64()}
    | dict.fromkeys(("fit_loss", "stop_loss", "valid_loss", "mean_pd"), pa.float64())
)


@owns_staging
def train_model(
    spark: SparkSession,
    dataset: str,
    out_dir: str,
    settings: Boosting = Boosting(),
    diagnostics: bool = True,
) -> DataFrame:
    """Fit the default-risk model on the training split and evaluate it on the validation and test splits.

    Writes ``model``, ``metrics.json`` and ``held_out_scores.parquet``. If ``diagnostics`` is set, also writes
    ``roc.csv``, ``precision_recall.csv`` and ``feature_importance.csv``.
    """
    accounts_df = scan_typed(spark, dataset)
    model = BoostedModel.fit(filter_by_split(accounts_df, TRAIN), settings)
    scored_df = model.score(filter_by_split(accounts_df, VALID, TEST)).select(
        "row_id", "split", "target", "pd_month"
    )

    def evaluate() -> DataFrame:
        held_out_df = write_parquet(scored_df, f"{out_dir}/held_out_scores.parquet")
        write_evaluation(held_out_df, out_dir, curves=diagnostics)
        return held_out_df

    def save_and_explain() -> None:
        # Run these steps sequentially because MLlib stages are not thread-safe.
        model.save(spark, f"{out_dir}/{MODEL_FOLDER}")
        if diagnostics:
            write_feature_importance(model, accounts_df, out_dir)

    return run_concurrently(spark, evaluate, save_and_explain)[0]


@owns_staging
def trace_training(
    spark: SparkSession, accounts: str, out_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Train the default-risk model with early stopping and return the per-round learning curve.

    The curve contains the mean log loss on the fit, early-stopping and validation sets, and the mean prediction
    on the fit set. Round 0 has no trees. The curve is empty unless the fit set contains both classes.
    Writes ``splits.parquet``, ``schema.csv``, the final round's ``model`` and ``loss_curve.csv``.
    """
    splits_path = f"{out_dir}/splits.parquet"
    if is_inside(spark, accounts, splits_path):
        raise ValueError(
            f"the stored splits would replace the input at {accounts}; choose another out_dir"
        )
    splits_df = write_splits(
        scan_typed(spark, accounts), splits_path, f"{out_dir}/schema.csv"
    )
    # Read each split from its own partition path so that other rows cannot leak into training.
    train_df, valid_df = (
        scan_typed(spark, path) if exists(spark, path) else splits_df.limit(0)
        for path in (f"{splits_path}/split={TRAIN}", f"{splits_path}/split={VALID}")
    )
    curve_rows = []
    if not train_df.isEmpty():
        training_result = train_boosted_model(train_df, settings)
        curve_rows = _build_learning_curve_rows(training_result, valid_df)
        training_result.model.save(spark, f"{out_dir}/{MODEL_FOLDER}")
    curve_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_LEARNING_CURVE_SCHEMA.names, row)) for row in curve_rows],
            _LEARNING_CURVE_SCHEMA,
        )
    )
    write_rollup(curve_df, f"{out_dir}/loss_curve.csv", ["round_no"])
    return curve_df


def write_evaluation(held_out_df: DataFrame, out_dir: str, curves: bool = True) -> None:
    """Write ``metrics.json`` and, with ``curves``, ``roc.csv`` and ``precision_recall.csv`` for scores by split."""
    group_cols = ["split"]
    write_tasks = [
        lambda: write_json_report(
            build_model_metrics(evaluate_scores(held_out_df, by=group_cols)),
            f"{out_dir}/{METRICS_FILE}",
        )
    ]
    if curves:
        write_tasks += [
            lambda: write_curve(
                roc_points(held_out_df, by=group_cols), f"{out_dir}/roc.csv"
            ),
            lambda: write_curve(
                precision_recall_points(held_out_df, by=group_cols),
                f"{out_dir}/precision_recall.csv",
            ),
        ]
    run_concurrently(held_out_df.sparkSession, *write_tasks)


def explain_model(
    spark: SparkSession, dataset: str, model: str, out_dir: str
) -> DataFrame:
    """Write a saved model's validation permutation importances as ``feature_importance.csv``."""
    return write_feature_importance(
        load_model(spark, model), scan_typed(spark, dataset), out_dir
    )


def write_feature_importance(
    model: DefaultRiskModel, accounts: DataFrame, out_dir: str
) -> DataFrame:
    """Write an in-memory model's permutation importances on the validation split, most important feature first."""
    importances_df = permutation_importance(model, filter_by_split(accounts, VALID))
    write_rollup(
        importances_df, f"{out_dir}/feature_importance.csv", ["importance_rank"]
    )
    return importances_df


def write_curve(points_df: DataFrame, path: str) -> None:
    """Write curve points partitioned by split. A large curve spans multiple files, each sorted by ``point_no``."""
    write_csv(points_df.sortWithinPartitions("split", "point_no"), path, ["split"])


def _build_learning_curve_rows(
    training_result: TrainingResult, valid_df: DataFrame
) -> list[tuple]:
    if not len(training_result.intercepts):
        return []
    eval_sets = (
        training_result.rows.filter("NOT is_stop"),
        training_result.rows.filter("is_stop"),
        training_result.model.encode(valid_df),
    )
    fit_metrics, early_stop_metrics, valid_metrics = training_result.losses(*eval_sets)
    round_metrics = zip(
        fit_metrics.loss,
        early_stop_metrics.loss,
        valid_metrics.loss,
        fit_metrics.mean_pd,
    )
    return [
        (round_no, fit_metrics.n, early_stop_metrics.n, *metrics)
        for round_no, metrics in enumerate(round_metrics)
    ]
