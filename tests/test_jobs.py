"""Tests for batch job outputs, error handling, and reruns."""

import math
from collections import Counter
from pathlib import Path

import pytest

from loanloom import cli
from loanloom.config import Boosting, LimitPolicy, Share, SweepGrid
from loanloom.jobs import (
    batches,
    end_to_end,
    late_batches,
    limits,
    policy,
    preparation,
    readout,
    reports,
)
from loanloom.jobs.calibration import calibrate_model, decide_calibrated
from loanloom.jobs.challenger import review_challenger
from loanloom.jobs.current_decisions import merge_decisions
from loanloom.plans.common_sql import scored
from loanloom.plans.decisions_sql import UPSERT_CURRENT_DECISIONS_SQL
from loanloom.plans.modeling import decide_with_calibrated_model
from loanloom.plans.policy import raw_to_policy_run
from loanloom.plans.preparation_sql import COERCE_RAW_ACCOUNTS_SQL
from loanloom.schema import MissingColumnError
from loanloom.sources.policy_pack import load_request_thresholds
from loanloom.sources.readers import table_path
from loanloom.sources.versions import in_force
from tests.support import (
    assert_same_rows,
    decide,
    pairwise_auc,
    quantile,
    read_csv,
    read_json,
    run_sql,
)


@pytest.fixture
def table(small_tables):
    return lambda name: table_path(small_tables, name)


@pytest.fixture
def csv_file(tmp_path):
    """Return a helper that writes lines to a temporary CSV file and returns its path."""

    def write_csv(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("\n".join(lines) + "\n", "utf-8")
        return str(tmp_path / name)

    return write_csv


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_readout_reports_match_scored_cohort(spark, table, out):
    cohort = readout.read_out_cohort(
        spark, table("cardholders"), table("saved_model"), str(out)
    ).collect()
    (summary,) = read_json(out / "readout_summary.json")
    assert summary["threshold_star_month"] == 0.5
    assert summary["AUC_month"] == pytest.approx(
        pairwise_auc((row.pd_month, row.target) for row in cohort)
    )
    assert summary["confusion_at_star"][1][1] == sum(
        row.target and row.pd_month >= 0.5 for row in cohort
    )
    assert (
        summary["report_at_star"]["macro avg"]["support"]
        == len(read_csv(out / "scored_cohort.csv"))
        == len(cohort)
    )
    assert sum(int(line["n"]) for line in read_csv(out / "tier_rollup.csv")) == len(
        cohort
    )
    for name, keys in {
        "sex": ["sex_label"],
        "age": ["age_band"],
        "sex_age": ["sex_label", "age_band"],
    }.items():
        sizes = {
            tuple(line[key] for key in keys): int(line["n"])
            for line in read_csv(out / f"slice_by_{name}.csv")
        }
        assert sizes == Counter(
            group
            for row in cohort
            if None not in (group := tuple(row[key] for key in keys))
        )


@pytest.mark.parametrize(
    "text, expected",
    [('{"valid": {"threshold_star": 0.2}}', 0.2), ('{"valid": null}', 0.5), ("{", 0.5)],
)
def test_load_threshold_returns_saved_value_or_default(spark, tmp_path, text, expected):
    (tmp_path / "metrics.json").write_text(text)
    assert readout.load_threshold(spark, str(tmp_path / "metrics.json")) == expected


def test_threshold_search_detects_columns_and_preserves_input(spark, csv_file, out):
    lines = [f"0{n},{n},{int(n <= 40)}" for n in range(1, 101)]
    policy.search_threshold(
        spark,
        csv_file("scores.csv", "ref,Bureau.Score,is_bad", *lines, "0,NA,x"),
        str(out),
    )
    (summary,) = read_json(out / "threshold_summary.json")
    assert (summary["score_col"], summary["label_col"]) == ("Bureau.Score", "is_bad")
    assert summary["higher_is_riskier"] is False
    assert [
        summary[name]
        for name in ("n_approve", "n_review", "n_undecided", "approved_bad_rate")
    ] == [45, 10, 1, 0]
    last_row = read_csv(out / "threshold_decisions.csv")[-1]
    assert (
        last_row["Bureau.Score"],
        last_row["decision"],
        last_row["score_direction"],
    ) == ("NA", "", "higher_is_safer")
    with pytest.raises(MissingColumnError, match="score"):
        policy.search_threshold(spark, csv_file("none.csv", "ref,bad", "1,0"), str(out))


def test_sweep_and_frontier_reports(spark, csv_file, out):
    cohort_path = csv_file(
        "cohort.csv",
        "pd_month,target",
        *[f"{n / 1000},{int(n > 60)}" for n in range(1, 101)],
    )
    policy.run_sweep(spark, cohort_path, str(out))
    policy.run_frontier(spark, cohort_path, str(out))
    assert len(read_csv(out / "policy_sweep.csv")) == 32
    assert [line["pick_no"] for line in read_csv(out / "best_policies.csv")] == [
        str(n) for n in range(1, 11)
    ]
    assert [
        int(line["approval_pct"]) for line in read_csv(out / "policy_frontier.csv")
    ] == list(range(5, 81))
    assert [line["approval_pct"] for line in read_csv(out / "best_points.csv")] == [
        "59"
    ]


def test_frozen_policy_pack_applies_to_trial_batch(spark, table, csv_file, out):
    cohort_path = csv_file(
        "cohort.csv", "pd_month", *[str(n / 1000) for n in range(1, 101)]
    )
    policy.freeze_policy(spark, cohort_path, str(out / "pack"), el_cap_pct=0)
    assert (
        read_json(out / "pack" / "copy-a" / "policy_threshold.json")[0]["cap_met"]
        is False
    )
    policy.freeze_policy(spark, cohort_path, str(out / "pack"))
    pack_dir = Path(in_force(spark, str(out / "pack")))
    (frozen_policy,), (portfolio,) = (
        read_json(pack_dir / f"policy_{name}.json")
        for name in ("threshold", "portfolio")
    )
    assert frozen_policy["approval_rate"] == portfolio["approval_rate"] == 0.75
    final_limits = [
        float(line["limit_final"])
        for line in read_csv(pack_dir / "policy_decisions.csv")
    ]
    assert portfolio["sum_limit"] == sum(final_limits)

    preparation.cut_trial_batch(spark, table("cardholders"), str(out), size=41)
    assert "target" not in read_csv(out / "trial_batch.csv")[0]
    job_args = (
        str(out / "trial_batch.csv"),
        table("saved_model"),
        str(out),
        str(out / "pack"),
    )
    batches.apply_policy(spark, *job_args)
    assert [
        summary["approval_rate"] for summary in read_json(out / "batch_summary.json")
    ] == [31 / 41]
    batches.apply_policy(spark, *job_args, use_frozen=True)
    (summary,) = read_json(out / "batch_summary.json")
    assert summary["thr_pd_month"] == pytest.approx(
        1 - (1 - frozen_policy["pd_threshold_1y"]) ** (1 / 12)
    )


def test_apply_policy_fills_missing_columns_and_preserves_extra_columns(
    spark, table, csv_file, out
):
    lines = ['May,Monday,-1,,"a, ""b""\n c ",007', "May,Friday,3,50,,08"]
    applications = csv_file(
        "new.CSV", "batch_id,received_at,PAY_0,age,notes,zip", *lines
    )
    batches.apply_policy(spark, applications, table("saved_model"), str(out))
    first, second = read_csv(out / "batch_decisions.csv")
    assert [first[name] for name in ("notes", "zip", "age", "limit_bal")] == [
        'a, "b"\n c ',
        "007",
        "",
        "50000.0",
    ]
    assert (first["batch_id"], first["received_at"]) == ("May", "Monday")
    assert (first["decision"], second["decision"], second["limit_final"]) == (
        "Approve",
        "Decline",
        "0.0",
    )
    with pytest.raises(FileNotFoundError, match="model"):
        batches.apply_policy(spark, applications, str(out / "model"), str(out))
    with pytest.raises(FileNotFoundError, match="mistyped"):
        batches.apply_policy(
            spark,
            applications,
            table("saved_model"),
            str(out),
            policy_pack=str(out / "mistyped"),
        )
    with pytest.raises(ValueError, match="policy_files"):
        batches.apply_policy(
            spark,
            applications,
            table("saved_model"),
            str(out),
            batches=table("batches"),
        )


def test_score_files_writes_summary_per_file(spark, table, out):
    rows = batches.score_files(
        spark, table("application_lines"), table("saved_model"), str(out)
    ).collect()
    row_counts = {
        summary["file_name"]: summary["n_applications"]
        for summary in read_json(out / "file_summary.json")
    }
    assert row_counts == Counter(row.file_name for row in rows)
    assert len(read_csv(out / "file_decisions.csv")) == len(rows)


def test_compares_retuned_batch_with_baseline(spark, csv_file, out):
    lines = [
        f"{n},{1 + n % 2},{n / 1000},{'Approve' if n <= 5 else 'Decline'}"
        for n in range(1, 101)
    ]
    baseline = csv_file("baseline.csv", "id,sex,pd_month,decision", *lines)
    applications = csv_file(
        "applications.csv",
        "id,age,limit_bal",
        *[f"{n},30,1000000" for n in range(1, 101)],
    )
    batches.retune_batches(spark, baseline, str(out))
    assert read_json(out / "tuned_summary.json")[0]["approval_rate"] == 0.08
    limits.compare_portfolios(
        spark, baseline, applications, str(out), tuned=str(out / "tuned_decisions.csv")
    )
    (comparison,) = read_json(out / "scenario_comparison.json")
    assert comparison["baseline"]["approval_rate_by_sex"] == {"1": 0.04, "2": 0.06}
    assert comparison["tuned"]["approval_rate_by_age_band"] == {"[25, 35)": 0.08}
    assert (
        comparison["delta"]["sum_limit_approved"],
        comparison["delta"]["avg_limit_approved"],
    ) == (600_000, 0)
    for scenario in ("baseline", "tuned"):
        assert read_json(out / "scenario_summary.json" / f"scenario={scenario}") == [
            comparison[scenario]
        ]
        assert (
            len(read_csv(out / "scenario_limits.csv" / f"scenario={scenario}")) == 100
        )


def test_set_limits_joins_by_position_without_shared_join_key(spark, csv_file, out):
    decisions = csv_file(
        "decisions.csv",
        "score,decision",
        "0,Approve",
        "0,Review",
        "0,decline",
        "0,Approve",
    )
    applications = csv_file(
        "a.csv", "limit_bal,x", "10000,", "20000,", "30000,", ",", "5,"
    )
    limits.set_limits(spark, decisions, applications, str(out))
    limit_counts = Counter(
        line["limit_final"] for line in read_csv(out / "decisions_with_limits.csv")
    )
    assert limit_counts == {"12000.0": 1, "24000.0": 1, "0.0": 1, "": 1}
    assert [line["apps"] for line in read_csv(out / "portfolio_by_risk_band.csv")] == [
        "2"
    ]

    with pytest.raises(ValueError, match="too short for 2"):
        limits.set_limits(
            spark,
            decisions,
            csv_file("short.csv", "limit_bal", "10000", "20000"),
            str(out),
        )

    no_limits_path = csv_file("b.csv", "x", "1")
    limits.set_limits(spark, decisions, no_limits_path, str(out))
    assert [
        summary["sum_limit"] for summary in read_json(out / "portfolio_summary.json")
    ] == [180_000]
    with pytest.raises(MissingColumnError, match="score"):
        limits.set_limits(
            spark, csv_file("c.csv", "decision", "Approve"), no_limits_path, str(out)
        )


def test_reports_omit_metrics_for_missing_columns(spark, csv_file, out):
    lines = [
        "1,1,0.1,Approve,500",
        "1,2,NaN,Decline,0",
        "1,2,,decline,0",
        "2,,0.5,Review,0",
    ]
    decisions = csv_file(
        "decisions.csv", "batch_id,sex,pd_month,decision,limit_final", *lines
    )
    reports.report_fairness(spark, decisions, str(out))
    first, second = sorted(
        read_json(out / "fairness_summary.json"),
        key=lambda summary: summary["batch_id"],
    )
    assert first["overall"]["expected_loss_rate_proxy"] == pytest.approx(0.034 / 3)
    assert (
        list(first["group_reports"]) == ["sex"]
        and first["group_reports"]["sex"]["reference_group"] == "2"
    )
    groups = first["group_reports"]["sex"]["table"]
    assert [(group["avg_pd"], group["avg_limit_approved"]) for group in groups] == [
        (0.1, 500),
        (None, None),
    ]
    assert second["group_reports"]["sex"] == {"reference_group": None, "table": []}

    unscored_path = csv_file("bare.csv", "age,decision", "30,Approve", "31,approve")
    reports.report_batches(spark, decisions, str(out))
    reports.report_batches(spark, unscored_path, str(out))
    assert read_json(out / "batch_overview.json") == [
        {"n_applications": 2, "approval_rate": 0.5, "review_rate": 0, "decline_rate": 0}
    ]
    partition_dirs = {
        str(path.relative_to(out)) for path in out.glob("*.csv/dimension=*")
    }
    assert partition_dirs == {
        "fairness_groups.csv/dimension=sex",
        "batch_slices.csv/dimension=age_band",
    }
    for job in (reports.report_fairness, batches.retune_batches):
        with pytest.raises(MissingColumnError, match="pd_month"):
            job(spark, unscored_path, str(out))


def test_overwrites_only_late_batch_partitions(spark, awkward_tables, out, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_paths = [
        table_path(awkward_tables, name)
        for name in ("applications", "batches", "saved_model")
    ]
    late_batches.decide_at_closing(spark, *input_paths, str(out))
    files_before = set((out / "decisions.parquet").rglob("part-*"))
    rows = late_batches.redo_late_batches(spark, *input_paths, str(out)).collect()
    changed_partitions = {
        file.parent.name
        for file in set((out / "decisions.parquet").rglob("part-*")) ^ files_before
    }
    assert changed_partitions == {
        f"batch_id={row.batch_id}" for row in rows if row.is_late
    }
    assert len(list((out / "decisions.parquet" / "batch_id=7001").glob("part-*"))) > 1
    assert sorted(
        late_batches.redo_late_batches(spark, *input_paths, str(out)).collect()
    ) == sorted(rows)


def test_merge_decisions_is_order_independent_and_idempotent(
    spark, table, small_tables, out
):
    merge_decisions(spark, table("decision_log"), str(out), "tuned")
    expected = run_sql(UPSERT_CURRENT_DECISIONS_SQL, small_tables)[1]
    for scenario in ("baseline", None):
        assert_same_rows(
            merge_decisions(spark, table("decision_log"), str(out), scenario).collect(),
            expected,
        )


def test_end_to_end_run_trains_model_and_freezes_policy_from_its_scores(
    spark, medium_tables
):
    rows = raw_to_policy_run(spark, medium_tables).collect()
    query = f"SELECT row_id, coalesce(pay_1, 0) FROM ({COERCE_RAW_ACCOUNTS_SQL}) WHERE row_status = 'usable'"
    pay_status = dict(run_sql(query, medium_tables)[1])
    assert sorted(row.row_id for row in rows) == sorted(pay_status)
    holdout_rows = [row for row in rows if row.split != "train"]
    model_auc = pairwise_auc((row.pd_month, row.target) for row in holdout_rows)
    assert model_auc > pairwise_auc(
        (pay_status[row.row_id], row.target) for row in holdout_rows
    )

    annual_pds = sorted(row.pd_1y for row in rows)
    approval_counts = {pct: round(pct * len(annual_pds) / 100) for pct in range(3, 81)}
    max_pct = max(
        (
            pct
            for pct, n in approval_counts.items()
            if 0.34 * sum(annual_pds[:n]) / n <= 0.12
        ),
        default=3,
    )
    for row in rows:
        assert row.pd_threshold_1y == rows[0].pd_threshold_1y
        assert row.decision == (
            "Approve" if row.pd_1y <= row.pd_threshold_1y else "Decline"
        )
    assert rows[0].pd_threshold_1y == pytest.approx(quantile(annual_pds, max_pct / 100))


def test_restart_reruns_only_incomplete_stages(spark, table, out, monkeypatch):
    def run_pipeline(**overrides) -> list:
        fast_params = Boosting(max_trees=2, max_depth=2)
        result_df = end_to_end.raw_to_policy(
            spark, table("raw_accounts"), str(out), settings=fast_params, **overrides
        )
        return sorted(result_df.collect())

    def fail_after_partial_write(spark, accounts, model, out_dir, *_):
        spark.range(3).write.parquet(f"{out_dir}/scored_cohort.parquet")
        raise InterruptedError

    def get_written_stages(action) -> set[str]:
        files_before = set(out.rglob("part-*"))
        action()
        return {
            file.relative_to(out).parts[0]
            for file in set(out.rglob("part-*")) - files_before
        }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "read_out_cohort", fail_after_partial_write)
        run_pipeline()
    assert all(
        read_csv(out / "training" / f"{name}.csv")
        for name in ("roc", "precision_recall", "feature_importance")
    )
    results = []
    assert get_written_stages(lambda: results.append(run_pipeline())) == {
        "readout",
        "policy",
    }
    assert get_written_stages(lambda: results.append(run_pipeline())) == set()
    assert (
        results[0] == results[1]
        and len({row.row_id for row in results[0]}) == len(results[0]) > 3
    )
    assert get_written_stages(lambda: run_pipeline(el_cap_pct=30)) == {"policy"}


def test_youden_policy_never_approves_scores_at_or_above_threshold(
    spark, csv_file, out
):
    validation_lines = [
        "valid,0.1,0",
        "valid,0.2,1",
        "valid,0.25,0",
        "valid,0.2,1",
        "valid,0.4,1",
    ]
    cohort_path = csv_file(
        "cohort.csv",
        "split,pd_month,target",
        *validation_lines,
        "test,0.15,1",
        "test,NaN,0",
    )
    rows = policy.decide_at_youden(spark, cohort_path, str(out)).collect()
    assert [row.decision for row in rows] == [
        "Approve",
        "Review",
        "Review",
        "Review",
        "Decline",
        "Approve",
        None,
    ]
    (saved,) = read_json(out / "youden_thresholds.json")
    assert (
        saved["threshold_star"],
        saved["review_upper"],
        saved["youden_j"],
    ) == pytest.approx((0.2, 0.29, 0.5))
    assert (
        0.1999
        < load_request_thresholds(
            spark, str(out / "youden_thresholds.json"), False
        ).approve
        < 0.2
    )
    rates = [
        (line["approval_rate"], line["approved_bad_rate"])
        for line in read_csv(out / "youden_splits.csv")
    ]
    assert (
        rates == [("0.5", "1.0"), ("0.2", "0.0")]
        and len(read_csv(out / "youden_decisions.csv")) == 7
    )
    with pytest.raises(MissingColumnError, match="target"):
        policy.decide_at_youden(
            spark, csv_file("bare.csv", "split,pd_month", "valid,0.1"), str(out)
        )


def test_calibrated_decisions_use_maximum_likelihood_fit(spark, small_tables):
    rows = decide_with_calibrated_model(spark, small_tables).collect()

    def calibrate(raw_pd: float) -> float:
        return 1 / (
            1
            + math.exp(
                -rows[0].intercept - rows[0].slope * math.log(raw_pd / (1 - raw_pd))
            )
        )

    val_rows = run_sql(
        f"SELECT pd_month, target FROM {scored('cardholders')} WHERE split = 'valid'",
        small_tables,
    )[1]
    gradient = [
        sum((calibrate(p) - y) * math.log(p / (1 - p)) ** power for p, y in val_rows)
        for power in (0, 1)
    ]
    assert gradient == pytest.approx([0, 0], abs=1e-7)
    raw_scores = dict(
        run_sql(f"SELECT row_id, pd_month FROM {scored('applications')}", small_tables)[
            1
        ]
    )
    assert {row.row_id: row.pd_raw for row in rows} == pytest.approx(raw_scores)
    for row in rows:
        assert row.pd_month == pytest.approx(calibrate(row.pd_raw))
        assert [row.decision_raw, row.decision] == [
            decide(p, 0.05, 0.0725) for p in (row.pd_raw, row.pd_month)
        ]
        assert row.decision == "Approve" or row.limit_final == 0


def test_calibrated_model_is_reusable_and_required_by_decide_calibrated(
    spark, table, csv_file, out
):
    single_class_path = str(out / "one_class.parquet")
    spark.read.parquet(table("cardholders")).filter("target = 0").write.parquet(
        single_class_path
    )
    calibration = calibrate_model(
        spark, single_class_path, table("saved_model"), str(out)
    ).calibration
    assert (calibration.intercept, calibration.slope) == (0, 1)
    calibrate_model(
        spark, table("cardholders"), str(out / "calibrated_model"), str(out)
    )
    job_args = (table("applications"), str(out / "calibrated_model"), str(out))
    calibrated_df, policy_df = (
        job(spark, *job_args).select("row_id", "pd_month")
        for job in (decide_calibrated, batches.apply_policy)
    )
    assert sorted(calibrated_df.collect()) == sorted(policy_df.collect())
    assert len(read_csv(out / "calibrated_decisions.csv")) == calibrated_df.count()
    with pytest.raises(FileNotFoundError, match="calibration"):
        decide_calibrated(spark, table("applications"), table("saved_model"), str(out))


def test_challenger_and_deployed_models_are_evaluated_on_same_accounts(
    spark, table, small_tables, out
):
    fast_params = Boosting(max_trees=2, max_depth=2)
    rows = review_challenger(
        spark, table("raw_accounts"), table("saved_model"), str(out), fast_params
    ).collect()
    usable_sql = (
        f"(SELECT * FROM ({COERCE_RAW_ACCOUNTS_SQL}) WHERE row_status = 'usable')"
    )
    unclipped = dict(
        run_sql(f"SELECT row_id, pd_month FROM {scored(usable_sql)}", small_tables)[1]
    )
    assert {row.row_id: row.pd_deployed for row in rows} == pytest.approx(
        unclipped
    ) and len(rows) == len(unclipped)
    for name in ("deployed", "challenger"):
        (metrics,) = read_json(out / name / "metrics.json")
        for split in ("valid", "test"):
            split_rows = [row for row in rows if row.split == split]
            auc = pairwise_auc((row[f"pd_{name}"], row.target) for row in split_rows)
            assert [
                metrics[split]["AUC"],
                *{row[f"auc_{name}"] for row in split_rows},
            ] == pytest.approx([auc, auc])
        assert read_csv(out / name / "roc.csv") and read_csv(
            out / name / "precision_recall.csv"
        )
    assert (
        read_csv(out / "challenger" / "feature_importance.csv")
        and len(read_csv(out / "comparison.csv")) == 3
    )
    with pytest.raises(ValueError, match="would replace"):
        review_challenger(
            spark,
            table("raw_accounts"),
            str(out / "challenger" / "model"),
            str(out),
            fast_params,
        )


def test_cli_runs_job(spark, table, out, capsys):
    paths = [
        "--decisions",
        table("decision_log"),
        "--applications",
        table("applications"),
        "--out-dir",
        str(out),
    ]
    cli.main(["set-limits", *paths, "--policy.floor", "7", "--policy.ceiling", "7"])
    assert read_json(out / "portfolio_summary.json")[0]["avg_limit"] == 7
    assert str(out) in capsys.readouterr().out


def test_cli_runs_named_query(spark, small_tables, out):
    options = [
        "--data-dir",
        small_tables,
        "--out-dir",
        str(out),
        "--file-format",
        "csv",
    ]
    cli.main(["run-query", "--name", "split_audit", *options])
    assert {line["split"] for line in read_csv(out / "split_audit.csv")} == {
        "train",
        "valid",
        "test",
    }
    with pytest.raises(ValueError, match="split_audit"):
        cli.main(["run-query", "--name", "mistyped", *options])


def test_cli_parses_options_into_settings():
    options = "--cohort a.csv --out-dir b --el-cap-pct 7 --grid.target-pcts 40 50 --grid.share target"
    job, arguments = cli.parse_command(["run-sweep", *options.split()])
    grid = SweepGrid(target_pcts=(40, 50), share=Share.TARGET)
    assert job is policy.run_sweep
    assert arguments == {
        "cohort": "a.csv",
        "out_dir": "b",
        "el_cap_pct": 7,
        "grid": grid,
        "policy": LimitPolicy(),
    }


@pytest.mark.parametrize("job", cli.COMMANDS, ids=lambda job: job.__name__)
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_command([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--out-dir" in capsys.readouterr().out
