"""Queries that clean, profile and split account data."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.preparation import cut_trial_batch, prepare_accounts
from loanloom.operators import splitting
from loanloom.operators.behaviour import RATIO_COLUMNS, with_ratios
from loanloom.operators.cleaning import (
    compute_clip_bounds,
    coerce_types,
    type_accounts,
    winsorize,
)
from loanloom.operators.profiling import (
    audit_cells,
    class_balance,
    profile_quantiles,
    sketch_clip_bounds,
)
from loanloom.schema import FEATURES, NUMERIC_FEATURES
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table, table_path


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, winsorize and split the raw export to build the dataset for training."""
    return prepare_accounts(
        spark,
        table_path(data_dir, "raw_accounts"),
        new_staging_path(spark, "prepare_dataset"),
    )


def coerce_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw columns without clipping and mark each row as ``usable``, ``empty`` or ``bad_label``."""
    return type_accounts(read_table(spark, data_dir, "raw_accounts"))


def missingness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and invalid values per raw column to show what cleaning will discard."""
    raw_df = read_table(spark, data_dir, "raw_accounts")
    return audit_cells(
        raw_df, [name for name in raw_df.columns if name not in ("row_id", "id")]
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and clip bounds for every cardholder feature."""
    return profile_quantiles(read_table(spark, data_dir, "cardholders"), FEATURES)


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clip bounds and medians for every application feature in a single pass."""
    return sketch_clip_bounds(read_table(spark, data_dir, "applications"), FEATURES)


def winsorize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize numeric features, fitting the bounds on the train split only to avoid data leakage."""
    accounts_df = read_table(spark, data_dir, "cardholders").selectExpr(
        "row_id", "split", *NUMERIC_FEATURES
    )
    bounds = compute_clip_bounds(
        splitting.filter_by_split(accounts_df, splitting.TRAIN), NUMERIC_FEATURES
    )
    return winsorize(
        coerce_types(
            accounts_df, [name for name in NUMERIC_FEATURES if name not in bounds]
        ),
        bounds,
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cardholder's utilisation, repayment ratio, balance growth and number of overdue months."""
    return with_ratios(read_table(spark, data_dir, "cardholders")).select(
        "row_id", *RATIO_COLUMNS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cardholders to a new 60/20/20 stratified split with exact class proportions."""
    accounts_df = read_table(spark, data_dir, "cardholders").select("row_id", "target")
    return splitting.stratified_split(accounts_df, name="new_split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class balance of each cardholder split."""
    return class_balance(read_table(spark, data_dir, "cardholders"))


def demo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unlabelled demo batch of 1,000 test accounts for batch scoring."""
    return cut_trial_batch(
        spark,
        table_path(data_dir, "cardholders"),
        new_staging_path(spark, "demo_batch"),
    )
