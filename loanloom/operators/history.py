"""Resolution of each application's current decision from a log containing duplicates and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.decisions import normalize_decision
from loanloom.functions.numbers import finite_or_null
from loanloom.functions.sql import named
from loanloom.operators.portfolio import BASELINE, TUNED
from loanloom.schema import require_columns

SCENARIOS = (BASELINE, TUNED)


def filter_by_scenario(log_df: DataFrame, scenario: str | None = BASELINE) -> DataFrame:
    """Filter the log to one scenario. Return all entries if ``scenario`` is None or empty, or the column is missing."""
    return (
        log_df.filter(F.col("scenario") == scenario)
        if scenario and "scenario" in log_df.columns
        else log_df
    )


def get_latest_entries(log_df: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` of the latest entry per application and scenario, by ``decided_at`` and then ``entry_id``.

    The scenario, timestamp and entry ID columns are optional, since direct job output has none of them.
    """
    keys = [
        name
        for name in ("row_id", "scenario")
        if name in require_columns(log_df, "row_id").columns
    ]
    order_cols = [name for name in ("decided_at", "entry_id") if name in log_df.columns]
    entry = F.struct(
        *order_cols, *[name for name in fields if name not in (*keys, *order_cols)]
    )
    return (
        log_df.groupBy(*keys).agg(F.max(entry).alias("entry")).select(*keys, "entry.*")
    )


def as_scenario_entries(log_df: DataFrame, *fields: str) -> DataFrame:
    """Convert each log row to ``row_id`` and an entry struct in its scenario's column (baseline or tuned).

    The struct starts with ``decided_at`` and ``entry_id``, so ``max`` selects the latest entry.
    """
    entry_sql = f"struct(decided_at, entry_id, {', '.join(fields)})"
    return log_df.selectExpr(
        "row_id",
        *[
            f"IF(scenario = '{name}', {entry_sql}, NULL) AS {name}"
            for name in SCENARIOS
        ],
    )


def aggregate_latest_by_scenario(entries: DataFrame) -> DataFrame:
    """Return one row per application with the latest entry for each scenario.

    Using an aggregate instead of a window lets each task reduce a heavily revised application to one
    row before the shuffle. Duplicates and input order do not affect the result.
    """
    return entries.groupBy("row_id").agg(
        *named(**{name: f"max({name})" for name in SCENARIOS})
    )


def current_decisions(entries: DataFrame) -> DataFrame:
    """Add the current decision to ``aggregate_latest_by_scenario`` output. Tuned overrides baseline, even if older."""
    return aggregate_latest_by_scenario(entries).selectExpr(
        "row_id",
        "nvl(tuned, baseline).entry_id AS entry_id",
        "nvl(tuned, baseline).batch_id AS batch_id",
        f"IF(tuned IS NULL, '{BASELINE}', '{TUNED}') AS scenario",
        "nvl(tuned, baseline).decision AS decision",
        "CASE WHEN tuned IS NULL THEN 'kept' WHEN baseline IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action",
        "IF(tuned IS NULL, NULL, baseline.decision) AS previous_decision",
        *SCENARIOS,
    )


def migration_matrix(log_df: DataFrame) -> DataFrame:
    """Compute the application count, share and mean baseline score for each baseline-to-tuned decision transition."""
    normalized_df = log_df.withColumns(
        {
            "decision": normalize_decision("decision"),
            "pd_month": finite_or_null("pd_month"),
        }
    )
    transitions_df = aggregate_latest_by_scenario(
        as_scenario_entries(normalized_df, "decision", "pd_month")
    ).selectExpr(
        "nvl(baseline.decision, 'Absent') AS baseline_class",
        "nvl(tuned.decision, 'Absent') AS tuned_class",
        "baseline.pd_month",
    )
    return transitions_df.groupBy("baseline_class", "tuned_class").agg(
        *named(
            n="count(1)",
            share="count(1) / sum(count(1)) OVER ()",
            avg_pd="avg(pd_month)",
        )
    )
