"""Champion/challenger evaluation: retrain from the raw export and compare against the deployed model."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import Boosting
from loanloom.jobs.preparation import DATASET_FILE, prepare_accounts
from loanloom.jobs.training import MODEL_FOLDER, train_model, write_evaluation
from loanloom.models.scoring import load_model
from loanloom.operators.cleaning import canonicalize_columns, type_accounts
from loanloom.operators.lookup import attach_thresholds
from loanloom.operators.metrics import roc_auc
from loanloom.operators.splitting import TEST, VALID, filter_by_split
from loanloom.session import checkpoint, run_concurrently, with_small_methods
from loanloom.sources.files import is_inside
from loanloom.sources.readers import scan_table
from loanloom.sources.writers import write_parquet, write_rollup


@with_small_methods
def review_challenger(
    spark: SparkSession,
    export: str,
    model: str,
    out_dir: str,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train a challenger on the export and score every labelled account with it and with the deployed ``model``.

    The challenger uses clipped features, as in training, while the deployed model uses the unclipped values.
    Writes ``clean``, ``challenger`` with the new model and all its reports, ``deployed`` with the same metrics
    and curves, ``scores.parquet``, and each model's AUC per split as ``comparison.csv``.
    """
    clean_dir = f"{out_dir}/clean"
    challenger_dir = f"{out_dir}/challenger"
    if is_inside(spark, model, challenger_dir):
        raise ValueError(
            f"the challenger would replace the deployed model at {model}; choose another out_dir"
        )
    deployed_model = load_model(spark, model)
    dataset_df = prepare_accounts(spark, export, clean_dir, settings.seed)
    train_model(spark, f"{clean_dir}/{DATASET_FILE}", challenger_dir, settings)

    export_df = scan_table(
        spark, export, number_as="row_id", conform=canonicalize_columns
    )
    deployed_scores_df = deployed_model.score(type_accounts(export_df), "pd_deployed")
    challenger_scores_df = load_model(spark, f"{challenger_dir}/{MODEL_FOLDER}").score(
        dataset_df, "pd_challenger"
    )
    joined_df = challenger_scores_df.join(
        deployed_scores_df.select("row_id", "pd_deployed"), "row_id"
    )
    scores_df = write_parquet(
        joined_df.select("row_id", "target", "split", "pd_deployed", "pd_challenger"),
        f"{out_dir}/scores.parquet",
    )
    holdout_df = filter_by_split(scores_df, VALID, TEST).withColumnRenamed(
        "pd_deployed", "pd_month"
    )
    auc_df, _ = run_concurrently(
        spark,
        lambda: _compute_auc_by_split(scores_df),
        lambda: write_evaluation(holdout_df, f"{out_dir}/deployed"),
    )
    write_rollup(auc_df, f"{out_dir}/comparison.csv", ["split"])
    return attach_thresholds(scores_df, auc_df, ["split"])


def _compute_auc_by_split(scores_df: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'auc_deployed', pd_deployed, 'auc_challenger', pd_challenger) AS (figure, pd_month)"
    auc_df = roc_auc(
        scores_df.selectExpr("split", "target", unpivot_expr), by=["split", "figure"]
    )
    return checkpoint(
        auc_df.groupBy("split")
        .pivot("figure", ["auc_deployed", "auc_challenger"])
        .max("auc")
    )
