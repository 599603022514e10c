"""Ingestion, profiling and scoring queries for input CSV files with varying schemas."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.batches import score_files
from loanloom.jobs.preparation import ingest_files, type_files
from loanloom.operators.line_files import (
    audit_application_files,
    parse_score_lines,
    profile_score_files,
    infer_score_layouts,
)
from loanloom.operators.thresholds import pick_threshold
from loanloom.session import checkpoint, new_staging_path
from loanloom.sources.readers import read_table, table_path


def ingest_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all application files into one typed table, filling missing columns with defaults."""
    lines_path = table_path(data_dir, "application_lines")
    return ingest_files(
        spark, lines_path, new_staging_path(spark, "ingest_application_files")
    )


def file_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's source column and count of missing or invalid values per application file."""
    return audit_application_files(read_table(spark, data_dir, "application_lines"))


def score_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, decision and credit limit for each application row, treating each file as a batch."""
    lines_path = table_path(data_dir, "application_lines")
    model_path = table_path(data_dir, "saved_model")
    decisions = score_files(
        spark,
        lines_path,
        model_path,
        new_staging_path(spark, "score_application_files"),
    )
    return decisions.select(
        "line_id", "file_name", "pd_month", "pd_1y", "decision", "limit_final"
    )


def detect_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and profile the score and label columns of each score file."""
    return profile_score_files(read_table(spark, data_dir, "score_lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each score file's column types from the share of numeric values, and write the typed files."""
    column_types = type_files(
        spark,
        table_path(data_dir, "score_lines"),
        new_staging_path(spark, "infer_column_types"),
    )
    return column_types.drop("header_line")


def pick_thresholds_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an approval threshold per score file, handling varying schemas, score directions and missing labels."""
    lines = read_table(spark, data_dir, "score_lines")
    scores = checkpoint(parse_score_lines(lines, infer_score_layouts(lines)))
    return pick_threshold(scores, "score", "label", by=["file_name"]).drop(
        "review_edge"
    )
