"""Jobs that ingest raw files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.config import SEED
from loanloom.operators.cleaning import (
    USABLE,
    get_bad_label_rows,
    canonicalize_columns,
    compute_clip_bounds,
    type_accounts,
    winsorize,
)
from loanloom.operators.column_types import (
    MAX_STORED_COLUMNS,
    infer_file_types,
    stored_column_name,
    cast_file_lines,
)
from loanloom.operators.line_files import parse_application_lines
from loanloom.operators.profiling import class_balance
from loanloom.operators.splitting import sample_batch, stratified_split
from loanloom.schema import FEATURES
from loanloom.session import (
    collect_bounded,
    owns_staging,
    run_concurrently,
    with_small_methods,
)
from loanloom.sources.deliveries import Deliveries, run_with_deliveries
from loanloom.sources.files import is_inside
from loanloom.sources.readers import scan_lines, scan_table, scan_typed
from loanloom.sources.writers import (
    write_csv,
    write_parquet,
    write_rollup,
    write_splits,
)
from loanloom.staging import store

DATASET_FILE = "dataset.parquet"
TRIAL_BATCH_FILE = "trial_batch.csv"
TYPES_FILE = "column_types.parquet"
TYPED_LINES_FILE = "typed_lines.parquet"


@owns_staging
@with_small_methods
def prepare_accounts(
    spark: SparkSession,
    export: str,
    out_dir: str,
    seed: int = SEED,
    multiline: bool | None = None,
) -> DataFrame:
    """Clean, winsorize and split the labelled account export.

    Header matching ignores case and punctuation. Empty rows are dropped, and rows whose label
    is not 0 or 1 are written to ``quarantine.parquet``. Writes ``dataset.parquet``, partitioned by split,
    the ``schema.csv`` manifest and ``split_audit.csv``. For a CSV export, setting ``multiline``
    explicitly avoids an extra scan to detect line breaks within fields.
    """
    raw_df = scan_table(
        spark,
        export,
        number_as="row_id",
        multiline=multiline,
        conform=canonicalize_columns,
    )
    typed_df = store(type_accounts(raw_df), "typed")
    usable_df = typed_df.filter(F.col("row_status") == USABLE).drop(
        "n_missing", "row_status"
    )
    clip_bounds, split_df, _ = run_concurrently(
        spark,
        lambda: compute_clip_bounds(usable_df, FEATURES),
        lambda: stratified_split(usable_df, seed=seed),
        lambda: write_parquet(
            get_bad_label_rows(raw_df), f"{out_dir}/quarantine.parquet"
        ),
    )
    clipped_df = winsorize(split_df, clip_bounds).drop("n_clipped")
    dataset_df = write_splits(
        clipped_df, f"{out_dir}/{DATASET_FILE}", f"{out_dir}/schema.csv"
    )
    write_rollup(
        class_balance(dataset_df), f"{out_dir}/split_audit.csv", ["split", "target"]
    )
    return dataset_df


def cut_trial_batch(
    spark: SparkSession, dataset: str, out_dir: str, size: int = 1_000
) -> DataFrame:
    """Write the first test accounts, without their label, as ``trial_batch.csv`` for batch scoring."""
    batch_df = sample_batch(scan_typed(spark, dataset), size)
    write_rollup(batch_df, f"{out_dir}/{TRIAL_BATCH_FILE}", ["row_id"])
    return batch_df


@owns_staging
def ingest_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Parse each application file using its own header and write the typed rows to ``applications.parquet``."""
    return write_parquet(
        parse_application_lines(scan_lines(spark, files)),
        f"{out_dir}/applications.parquet",
    )


@owns_staging
def load_deliveries(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Load a directory of CSV and Parquet files, each with its own schema, into ``applications.parquet``.

    Files that cannot be read in full are skipped entirely and listed with a reason in ``rejected_files.csv``.
    If ``files`` points to a single unreadable file, the job fails instead.
    """
    if is_inside(spark, out_dir, files):
        raise ValueError(
            f"a rerun would load its own output from {files}; choose an out_dir outside it"
        )

    def write_outputs(deliveries: Deliveries) -> DataFrame:
        applications_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                deliveries.applications, f"{out_dir}/applications.parquet"
            ),
            lambda: write_csv(deliveries.rejected, f"{out_dir}/rejected_files.csv"),
        )
        return applications_df

    return run_with_deliveries(spark, files, write_outputs)


@owns_staging
def type_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Infer the schema of each CSV file and store its rows cast to the inferred types.

    Returns the manifest, which is written to ``column_types.parquet`` and ``column_types.csv``. Rows are written to
    ``typed_lines.parquet``; use ``read_typed_file`` to read a file back with its original headers.
    """
    lines_df = scan_lines(spark, files)
    manifest_df = write_parquet(infer_file_types(lines_df), f"{out_dir}/{TYPES_FILE}")
    run_concurrently(
        spark,
        lambda: write_parquet(
            cast_file_lines(lines_df, manifest_df), f"{out_dir}/{TYPED_LINES_FILE}"
        ),
        lambda: write_csv(
            manifest_df.orderBy("file_name", "column_no"), f"{out_dir}/column_types.csv"
        ),
    )
    return manifest_df


def read_typed_file(spark: SparkSession, out_dir: str, file_name: str) -> DataFrame:
    """Read one file stored by ``type_files``, returning ``line_id`` and then its typed columns in source order."""
    file_filter = F.col("file_name") == file_name
    manifest_df = scan_table(spark, f"{out_dir}/{TYPES_FILE}").filter(file_filter)
    column_specs = collect_bounded(
        manifest_df.select("column_no", "inferred_type", "header"),
        MAX_STORED_COLUMNS,
        "columns",
    )
    if not column_specs:
        raise FileNotFoundError(f"{out_dir} holds no typed file {file_name}")
    file_cols = [
        F.col(stored_column_name(column_no, inferred_type)).alias(header)
        for column_no, inferred_type, header in sorted(column_specs)
    ]
    return (
        scan_table(spark, f"{out_dir}/{TYPED_LINES_FILE}")
        .filter(file_filter)
        .select("line_id", *file_cols)
    )
