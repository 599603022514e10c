"""Job that maintains the table of each application's current decision."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.history import (
    SCENARIOS,
    as_scenario_entries,
    current_decisions,
    filter_by_scenario,
)
from loanloom.schema import require_columns
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.readers import scan_typed

_ENTRY_SCHEMA = "struct<decided_at: timestamp_ntz, entry_id: bigint, batch_id: bigint, decision: string>"
_SCHEMA = (
    "row_id bigint, entry_id bigint, batch_id bigint, scenario string, decision string, "
    f"merge_action string, previous_decision string, baseline {_ENTRY_SCHEMA}, tuned {_ENTRY_SCHEMA}"
)


def merge_decisions(
    spark: SparkSession, decisions: str, out_dir: str, scenario: str | None = None
) -> DataFrame:
    """Upsert decision log entries into ``current_decisions``, optionally filtered to one scenario.

    The table stores the latest entry per scenario, so merges are idempotent and order-independent.
    Returns the updated table.
    """
    log_df = filter_by_scenario(scan_typed(spark, decisions), scenario)
    require_columns(
        log_df, "row_id", "scenario", "decided_at", "entry_id", "batch_id", "decision"
    )
    table = KeyedTable(f"{out_dir}/current_decisions", _SCHEMA, current_decisions)
    table.merge(as_scenario_entries(log_df, "batch_id", "decision"))
    return table.read(spark).drop(*SCENARIOS)
