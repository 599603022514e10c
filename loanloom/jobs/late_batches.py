"""Jobs that store batch decisions and recompute them when applications arrive after the batch closes.

Cutoffs are per-batch quantiles, so one late application can change any decision in its batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import BatchRule
from loanloom.models.scoring import load_model
from loanloom.operators.batches import (
    BATCH_KEYS,
    compute_batch_cutoffs,
    decide_by_cutoffs,
    mark_late,
)
from loanloom.operators.lookup import lookup_join
from loanloom.session import checkpoint, owns_staging
from loanloom.sources.readers import scan_applications, scan_table, scan_typed
from loanloom.sources.writers import overwrite_partitions, write_parquet

DECISIONS_FILE = "decisions.parquet"
CLOSING_CUTOFFS_FILE = "closing_cutoffs.parquet"

_SCORED_COLUMNS = ("row_id", "batch_id", "is_late", "pd_month")


@owns_staging
def decide_at_closing(
    spark: SparkSession,
    applications: str,
    batches: str,
    model: str,
    out_dir: str,
    rule: BatchRule = BatchRule(),
) -> DataFrame:
    """Compute and store decisions for on-time applications.

    Writes ``decisions.parquet``, partitioned by batch, and ``closing_cutoffs.parquet``.
    """
    flagged_df = mark_late(
        scan_applications(spark, applications), scan_typed(spark, batches)
    )
    scored_df = _score(spark, flagged_df.filter("NOT is_late"), model)
    cutoffs_df = write_parquet(
        compute_batch_cutoffs(scored_df, rule=rule), f"{out_dir}/{CLOSING_CUTOFFS_FILE}"
    )
    decisions_df = decide_by_cutoffs(scored_df, cutoffs_df).selectExpr(
        *_SCORED_COLUMNS, "decision AS first_decision", "decision"
    )
    return write_parquet(
        _repartition_by_batch(decisions_df), f"{out_dir}/{DECISIONS_FILE}", BATCH_KEYS
    )


@owns_staging
def redo_late_batches(
    spark: SparkSession,
    applications: str,
    batches: str,
    model: str,
    out_dir: str,
    rule: BatchRule = BatchRule(),
) -> DataFrame:
    """Recompute decisions for batches with late applications and overwrite only those partitions.

    New rows are computed from the inputs and the closing cutoffs, never from the rows being
    overwritten, so the job is idempotent and safe to rerun after an interruption.
    """
    closing_cutoffs_df = scan_table(spark, f"{out_dir}/{CLOSING_CUTOFFS_FILE}")
    flagged_df = mark_late(
        scan_applications(spark, applications), scan_typed(spark, batches)
    )
    late_batches_df = checkpoint(
        flagged_df.filter("is_late").select(*BATCH_KEYS).distinct()
    )
    scored_df = _score(
        spark, lookup_join(flagged_df, late_batches_df, BATCH_KEYS, "left_semi"), model
    )
    closing_decisions_df = decide_by_cutoffs(scored_df, closing_cutoffs_df)
    first_decisions_df = closing_decisions_df.withColumn(
        "first_decision", F.expr("IF(is_late, NULL, decision)")
    )
    decisions_df = decide_by_cutoffs(
        first_decisions_df, compute_batch_cutoffs(scored_df, rule=rule)
    )
    output_df = decisions_df.select(*_SCORED_COLUMNS, "first_decision", "decision")
    overwrite_partitions(
        _repartition_by_batch(output_df), f"{out_dir}/{DECISIONS_FILE}", "batch_id"
    )
    return (
        spark.read.schema(output_df.schema)
        .parquet(f"{out_dir}/{DECISIONS_FILE}")
        .select(*output_df.columns)
    )


def _repartition_by_batch(decisions_df: DataFrame) -> DataFrame:
    """Range-partition by batch and row ID, so a small batch gets one file and a large one spans many tasks."""
    return decisions_df.repartitionByRange(*BATCH_KEYS, "row_id")


def _score(spark: SparkSession, applications: DataFrame, model: str) -> DataFrame:
    return checkpoint(
        load_model(spark, model).score(applications).select(*_SCORED_COLUMNS)
    )
