"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from loanloom.jobs.batches import apply_policy
from loanloom.models.stumps import StumpModel
from loanloom.operators.metrics import roc_auc
from loanloom.operators.quantiles import approximate_quantiles
from loanloom.operators.requests import process_requests
from loanloom.plans import decisions, evaluation, fairness, policy, portfolio, requests
from loanloom.sources.readers import read_table, table_path
from tests.conftest import CODEGEN_SETTINGS


@pytest.fixture
def plan(setting, capsys):
    """Provide a function that returns a DataFrame's untruncated physical plan as text."""
    for key, value in CODEGEN_SETTINGS.items():
        setting(key, value)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxPlanStringLength", "10000000")
    setting("spark.sql.maxMetadataStringLength", "10000")
    setting("spark.sql.debug.maxToStringFields", "10000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def model(spark, small_tables) -> StumpModel:
    return StumpModel.from_table(read_table(spark, small_tables, "saved_model"))


def parse_read_schema_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


@pytest.mark.parametrize(
    "query",
    [
        policy.cumulative_by_score,
        policy.policy_sweep_target_share,
        evaluation.evaluate_splits,
        portfolio.scenario_slices,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_joins_python_udfs_or_unaggregated_single_partition_shuffles(
    spark, small_tables, plan, query
):
    plan_text = plan(query(spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_text)
    operators = re.findall(r"- (?:\*\(\d+\) )?(\w+(?: SinglePartition)?)", plan_text)
    nodes = [name for name in operators if name not in ("Filter", "Project")]
    assert all(
        "Aggregate" in child
        for parent, child in zip(nodes, nodes[1:])
        if "SinglePartition" in parent
    )


def test_running_totals_prune_columns_and_scan_once(spark, small_tables, plan):
    assert parse_read_schema_columns(
        plan(evaluation.evaluate_splits(spark, small_tables))
    ) == [{"split", "pd_month", "target"}]
    assert parse_read_schema_columns(
        plan(policy.cumulative_by_score(spark, small_tables))
    ) == [{"limit_bal", "pd_month", "target"}]


def test_scenario_filter_is_pushed_down(spark, small_tables, plan):
    plan_text = plan(fairness.fairness_overall(spark, small_tables))
    assert "EqualTo(scenario,baseline)" in plan_text
    assert parse_read_schema_columns(plan_text) == [
        {"batch_id", "scenario", "pd_month", "decision"}
    ]


def test_shuffle_join_prunes_unused_columns(spark, small_tables, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan(portfolio.portfolio_summary(spark, small_tables))
    assert "Broadcast" not in plan_text
    assert parse_read_schema_columns(plan_text) == [
        {"row_id", "scenario", "pd_month", "decision"},
        {"row_id", "limit_bal"},
    ]


def test_latest_entries_use_partial_aggregation_before_shuffle(
    spark, small_tables, plan
):
    assert "partial_max(baseline" in plan(
        decisions.decision_migration(spark, small_tables)
    )


def test_request_processing_avoids_shuffle_and_repeated_json_parsing(
    spark, small_tables, plan, model
):
    parse_pattern = (
        r"from_json\(StructField\(body,[^ ]*StructField\(limit_bal,DoubleType"
    )
    plan_text = plan(
        process_requests(
            read_table(spark, small_tables, "scoring_requests"), model.score
        )
    )
    assert "Exchange" not in plan_text
    assert len(re.findall(parse_pattern, plan_text)) == 1
    assert (
        len(
            re.findall(
                parse_pattern, plan(requests.flatten_requests(spark, small_tables))
            )
        )
        == 1
    )


def test_model_evaluation_scores_each_row_once(spark, small_tables, plan, model):
    plan_text = plan(
        roc_auc(model.score(read_table(spark, small_tables, "cardholders")))
    )
    assert plan_text.count("EXP(") == 1


def test_apply_policy_returns_stored_decisions_without_rescoring(
    spark, small_tables, plan, tmp_path
):
    input_paths = (
        table_path(small_tables, name) for name in ("applications", "saved_model")
    )
    plan_text = plan(
        apply_policy(spark, *input_paths, str(tmp_path)).select("row_id", "decision")
    )
    assert "EXP(" not in plan_text
    assert parse_read_schema_columns(plan_text) == [{"row_id", "decision"}]


def test_quantile_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, plan
):
    plan_text = plan(
        approximate_quantiles(
            spark.range(10_000, numPartitions=5_000), "id", [0.5], 0.01
        )
    )
    assert "Coalesce" not in plan_text
    assert re.findall(r"Exchange (\w+)", plan_text) == [
        "SinglePartition",
        "hashpartitioning",
    ]
