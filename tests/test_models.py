"""Tests for model training, persistence, feature importance, and calibration."""

import math
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from loanloom.config import SEED, Boosting
from loanloom.jobs.readout import load_threshold
from loanloom.jobs.training import train_model
from loanloom.models import encoding
from loanloom.models.boosted import BoostedModel
from loanloom.models.calibration import (
    Calibration,
    evaluate_calibration,
    fit_calibration,
)
from loanloom.models.importance import permutation_importance
from loanloom.models.scoring import load_model
from loanloom.models.stumps import Stump, StumpModel
from loanloom.operators.cleaning import fill_missing_columns
from loanloom.operators.splitting import TRAIN, VALID, filter_by_split, seeded_hash
from loanloom.plans import modeling
from loanloom.plans.common_sql import scored
from loanloom.schema import FEATURES
from loanloom.sources.readers import read_table, table_path
from loanloom.sources.versions import in_force
from tests.conftest import CODEGEN_SETTINGS
from tests.support import decide, pairwise_auc, quantile, read_csv, read_json, run_sql

FAST_BOOSTING_PARAMS = Boosting(max_trees=2, max_depth=3, min_leaf_rows=5)
TREE_SCHEMA = "feature string, cut double, low_value double, high_value double, missing_value double"


@pytest.fixture(scope="module")
def trained(spark, medium_tables, tmp_path_factory):
    """Run the training job with default settings and return its output directory and holdout scores."""
    out_dir = tmp_path_factory.mktemp("training")
    return (
        out_dir,
        train_model(
            spark, table_path(medium_tables, "cardholders"), str(out_dir)
        ).collect(),
    )


def test_model_outperforms_baselines_on_holdout(trained, medium_tables):
    _, rows = trained
    holdout_sql = (
        "SELECT row_id, coalesce(pay_1, 0) FROM cardholders WHERE split <> 'train'"
    )
    pay_status = dict(run_sql(holdout_sql, medium_tables)[1])
    [(prior,)] = run_sql(
        "SELECT avg(target) FROM cardholders WHERE split = 'train'", medium_tables
    )[1]
    assert sorted(row.row_id for row in rows) == sorted(pay_status)
    assert all(0 <= row.pd_month <= 1 for row in rows)
    model_auc = pairwise_auc((row.pd_month, row.target) for row in rows)
    assert model_auc > max(
        0.72, pairwise_auc((pay_status[row.row_id], row.target) for row in rows)
    )
    assert sum((row.pd_month - row.target) ** 2 for row in rows) < sum(
        (prior - row.target) ** 2 for row in rows
    )


def test_default_fit_is_unweighted_with_early_stopping_and_min_leaf_size(
    spark, trained
):
    trees = load_model(spark, str(trained[0] / "model")).trees
    assert (
        trees.isSet("weightCol"),
        trees.getMinInstancesPerNode(),
        trees.getStepSize(),
    ) == (False, 25, 0.05)
    assert 10 < trees.getNumTrees < 100


def test_default_fit_matches_base_rate_and_yields_approvals_at_fixed_threshold(trained):
    scores, labels = np.array([(row.pd_month, row.target) for row in trained[1]]).T
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert (scores <= 0.05).mean() > 0.02 and labels[
        scores <= 0.05
    ].mean() < labels.mean() / 2


def test_base_rate_initialization_gives_unbiased_scores_and_yields_approvals(
    spark, medium_tables
):
    accounts_df = read_table(spark, medium_tables, "cardholders")
    model = BoostedModel.fit(
        filter_by_split(accounts_df, TRAIN), Boosting(start_at_base_rate=True)
    )
    holdout_df = model.pipeline.transform(
        model.score(accounts_df.filter(f"split != '{TRAIN}'"), "own")
    )
    pipeline_scores, direct_scores, labels = np.array(
        holdout_df.select("pd_month", "own", "target").collect()
    ).T
    assert pipeline_scores.tolist() == direct_scores.tolist()
    assert pipeline_scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert (pipeline_scores <= 0.05).mean() > 0.05
    assert labels[pipeline_scores <= 0.05].mean() < 0.10


def test_training_writes_reports(spark, trained):
    out_dir, rows = trained
    (metrics,) = read_json(out_dir / "metrics.json")
    for split in ("valid", "test"):
        pairs, split_metrics = [
            (row.pd_month, row.target) for row in rows if row.split == split
        ], metrics[split]
        assert split_metrics["AUC"] == pytest.approx(pairwise_auc(pairs))
        for rule, threshold in {
            "0.50": 0.5,
            "star": split_metrics["threshold_star"],
        }.items():
            matrix = [
                [
                    sum(y == label and (p >= threshold) == pred for p, y in pairs)
                    for pred in (0, 1)
                ]
                for label in (0, 1)
            ]
            assert split_metrics[f"confusion_at_{rule}"] == matrix
            assert split_metrics[f"report_at_{rule}"]["1"]["recall"] == pytest.approx(
                matrix[1][1] / sum(matrix[1])
            )
        origin = read_csv(out_dir / "roc.csv" / f"split={split}")[0]
        assert origin == {"point_no": "0", "thr": "", "fpr": "0.0", "tpr": "0.0"}
        assert (
            len(read_csv(out_dir / "precision_recall.csv" / f"split={split}"))
            == len({p for p, _ in pairs}) + 1
        )
    assert (
        load_threshold(spark, str(out_dir / "metrics.json"))
        == metrics["valid"]["threshold_star"]
    )

    importances = read_csv(out_dir / "feature_importance.csv")
    means = [float(line["importance_mean"]) for line in importances]
    assert sorted(line["feature"] for line in importances) == sorted(
        load_model(spark, str(out_dir / "model")).input_names
    )
    assert means == sorted(means, reverse=True) and means[0] > 0
    assert float(importances[0]["base_auc"]) == pytest.approx(metrics["valid"]["AUC"])


def test_saved_model_scores_match_when_loaded_with_mllib(spark, trained, medium_tables):
    out_dir, rows = trained
    val_df = filter_by_split(read_table(spark, medium_tables, "cardholders"), VALID)
    scores_df = (
        PipelineModel.load(in_force(spark, str(out_dir / "model")))
        .transform(val_df)
        .select("row_id", "pd_month")
    )
    assert dict(scores_df.collect()) == {
        row.row_id: row.pd_month for row in rows if row.split == VALID
    }


def test_generated_expressions_match_mllib_scores(
    spark, trained, medium_tables, setting, capsys
):
    setting("spark.sql.codegen.wholeStage", "true")
    setting("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    setting("spark.sql.codegen.fallback", "false")
    setting("spark.sql.maxPlanStringLength", "10000000")
    model = load_model(spark, str(trained[0] / "model"))
    applications = read_table(spark, medium_tables, "applications")
    scored_df = model.score(applications, "generated")
    scored_df.explain()
    assert not re.search("UDF|Python|Exchange", capsys.readouterr().out)
    comparison_df = model.pipeline.transform(scored_df).select(
        "generated", vector_to_array("_probability")[1]
    )
    scores, raw_pds = np.array(comparison_df.collect()).T
    assert scores == pytest.approx(
        raw_pds / (raw_pds + (1 - raw_pds) * model.trees.getThresholds()[1]), abs=1e-12
    )


def test_feature_encoding_is_excluded_from_whole_stage_codegen(
    spark, trained, medium_tables, setting, capsys
):
    for key, value in (
        CODEGEN_SETTINGS | {"spark.sql.maxPlanStringLength": "10000000"}
    ).items():
        setting(key, value)
    load_model(spark, str(trained[0] / "model")).encode(
        read_table(spark, medium_tables, "cardholders")
    ).explain()
    assert capsys.readouterr().out.splitlines()[1].startswith("Project")


def test_save_refuses_to_overwrite_directory_with_unrelated_files(spark, trained):
    with pytest.raises(FileExistsError):
        load_model(spark, str(trained[0] / "model")).save(spark, str(trained[0]))


def test_skips_tree_evaluation_when_score_is_unused(spark, trained, setting):
    for key, value in CODEGEN_SETTINGS.items():
        setting(key, value)
    model = load_model(spark, str(trained[0] / "model"))
    # The second row has an empty feature vector, so evaluating the trees on it would fail.
    df = spark.range(2).selectExpr(
        "id", f"array_repeat(0D, IF(id = 0, {len(model.input_names)}, 0)) AS inputs"
    )
    scores_df = model.score_inputs(df, "score").selectExpr(
        "IF(id = 0, score > 0, false)"
    )
    assert scores_df.collect() == [(True,), (False,)]


def test_missing_and_unseen_values_are_scored(spark, frame, trained):
    edge_cases = [(None, None), (math.nan, None), (-math.inf, None), (1e300, 99)]
    applicants_df = fill_missing_columns(
        frame(edge_cases, "limit_bal double, pay_1 int")
    )
    scores = [
        row.pd_month
        for row in load_model(spark, str(trained[0] / "model"))
        .score(applicants_df)
        .collect()
    ]
    assert scores[0] == scores[1] == scores[2]
    assert all(0 < score < 1 for score in scores)


def test_fit_is_independent_of_holdout_labels_and_partitioning(
    spark, awkward_tables, tmp_path
):
    accounts_df = read_table(spark, awkward_tables, "cardholders")
    flipped_df = accounts_df.selectExpr(
        "* EXCEPT (target)", "IF(split = 'train', target, 1 - target) AS target"
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "flipped.parquet"))
    original_scores, flipped_scores = (
        sorted(
            train_model(
                spark, path, str(tmp_path), FAST_BOOSTING_PARAMS, diagnostics=False
            )
            .select("row_id", "pd_month")
            .collect()
        )
        for path in (
            table_path(awkward_tables, "cardholders"),
            str(tmp_path / "flipped.parquet"),
        )
    )
    assert original_scores == flipped_scores


def test_fit_and_load_reject_missing_or_invalid_input(
    spark, frame, small_tables, tmp_path
):
    with pytest.raises(ValueError, match="no rows"):
        BoostedModel.fit(read_table(spark, small_tables, "cardholders").limit(0))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "model"))
    with pytest.raises(ValueError, match="no trees"):
        StumpModel.from_table(frame([], TREE_SCHEMA))
    with pytest.raises(ValueError, match="income"):
        StumpModel.from_table(frame([("income", 0.0, 0.0, 0.0, 0.0)], TREE_SCHEMA))


def test_feature_names_match_vector_order(frame):
    train_df = frame(
        [(6.001, 1.0), (-2.0, 1.0), (None, 1.0), (math.nan, 9.0)],
        "pay_3 double, age double",
    )
    encoders = [
        *encoding.fit_indicators(train_df, ["pay_3"]),
        *encoding.fit_scalers(train_df, ["age"]),
    ]
    assembled_df = encoding.assemble_features(
        frame([(7.0, None), (None, 5.0)], "pay_3 double, age double"), encoders
    )
    assert assembled_df.schema["features"].metadata["names"] == [
        "pay_3_-2",
        "pay_3_6.001",
        "pay_3_nan",
        "age",
    ]
    assert [row.features for row in assembled_df.collect()] == [
        [0, 0, 0, None],
        [0, 0, 1, 2],
    ]


def test_reloaded_model_decisions_use_per_batch_quantiles(spark, small_tables):
    rows = modeling.score_with_reloaded_model(spark, small_tables).collect()
    assert [(len(rows),)] == run_sql("SELECT count(*) FROM applications", small_tables)[
        1
    ]
    scores_by_batch = defaultdict(list)
    for row in rows:
        scores_by_batch[row.batch_id].append(row.pd_month)
    for row in rows:
        approve_threshold, review_threshold = (
            quantile(scores_by_batch[row.batch_id], p) for p in (0.05, 0.15)
        )
        assert row.pd_before_save == row.pd_month
        assert row.decision == decide(row.pd_month, approve_threshold, review_threshold)


def test_top_features_returns_ten_sorted_by_importance(spark, small_tables):
    rows = modeling.top_features(spark, small_tables).collect()
    assert [row.importance_rank for row in rows] == list(range(1, 11))
    assert rows == sorted(rows, key=lambda row: (-row.importance_mean, row.feature))


def test_importance_approximates_expected_auc_drop(spark, awkward_tables):
    query = f"SELECT target, pd_month, {', '.join(FEATURES)} FROM {scored('cardholders')} WHERE split = 'valid'"
    target, probability, *columns = np.array(
        run_sql(query, awkward_tables)[1], dtype=float
    ).T
    contribs = dict.fromkeys(FEATURES, np.zeros(len(target)))
    for _, feature, threshold, low, high, missing in run_sql(
        "FROM saved_model", awkward_tables
    )[1]:
        values = columns[FEATURES.index(feature)]
        contribs[feature] = contribs[feature] + np.where(
            np.isfinite(values), np.where(values <= threshold, low, high), missing
        )
    margin = sum(contribs.values())
    rng = np.random.default_rng(0)
    base_auc = pairwise_auc(zip(probability, target))

    rows = modeling.saved_model_importance(spark, awkward_tables).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        contrib = contribs[row.feature]
        permuted_margins = [
            margin - contrib + rng.permutation(contrib) for _ in range(150)
        ]
        auc_drops = [
            base_auc - pairwise_auc(zip(permuted.tolist(), target))
            for permuted in permuted_margins
        ]
        assert (row.n, row.base_auc) == (len(target), pytest.approx(base_auc))
        assert (
            abs(row.importance_mean - np.mean(auc_drops))
            <= 4 * np.std(auc_drops) / math.sqrt(5) + 1e-12
        )


def test_importance_matches_manual_permutation(frame):
    rng = np.random.default_rng(4)
    statuses = rng.choice([None, -1, 0, 2], 300).tolist()
    limits = rng.choice([math.nan, 1e4, 5e4, 2e5], 300).tolist()
    target = [
        int(rng.random() < 0.1 + 0.5 * (status == 2) + 0.3 * (limit == 1e4))
        for status, limit in zip(statuses, limits)
    ]
    rows = list(zip(range(300), statuses, limits, target))
    df = fill_missing_columns(
        frame(rows, "row_id bigint, pay_1 int, limit_bal double, target int")
    )
    model = BoostedModel.fit(df, FAST_BOOSTING_PARAMS)

    features = np.array(
        [row.inputs for row in model.encode(df).orderBy("row_id").collect()]
    )
    repeated_df = df.selectExpr("row_id", "explode(array(0, 1, 2)) AS repeat")
    permuted_rows = repeated_df.orderBy(
        "repeat", seeded_hash("permutation", SEED, "repeat", "row_id")
    ).collect()
    base_order, *permutations = np.array([row.row_id for row in permuted_rows]).reshape(
        3, 300
    )
    trials = [features]
    for feature_idx, permutation in product(
        range(len(model.input_names)), permutations
    ):
        trials.append(features.copy())
        trials[-1][base_order, feature_idx] = features[permutation, feature_idx]
    stacked_df = frame(
        list(enumerate(np.concatenate(trials).tolist())),
        "place int, inputs array<double>",
    )
    scores = np.array(
        sorted(
            model.score_inputs(stacked_df, "score").select("place", "score").collect()
        )
    )[:, 1]
    base_auc, *aucs = (
        pairwise_auc(zip(trial, target)) for trial in scores.reshape(-1, 300).tolist()
    )
    auc_drops = dict(zip(model.input_names, base_auc - np.reshape(aucs, (-1, 2))))

    actual = permutation_importance(model, df, repeats=2).collect()
    assert {row.feature for row in actual} == set(auc_drops) and auc_drops[
        "pay_1_2"
    ].mean() > 0.1
    for row in actual:
        expected = (
            base_auc,
            auc_drops[row.feature].mean(),
            auc_drops[row.feature].std(),
        )
        assert (row.base_auc, row.importance_mean, row.importance_std) == pytest.approx(
            expected, abs=1e-9
        )


def test_importance_is_deterministic_and_null_for_single_class(spark):
    model = StumpModel(
        [Stump("age", 50.0, -1.0, 1.0, 0.0), Stump("sex", 1.5, 0.5, -0.5, 0.0)]
    )
    df = fill_missing_columns(
        spark.range(400).selectExpr(
            "id AS row_id", "id / 4 AS age", "int(id > 200) AS target"
        )
    )
    rows = permutation_importance(model, df).orderBy("importance_rank").collect()
    assert (rows[0].feature, rows[0].base_auc, rows[0].importance_mean) == (
        "age",
        1,
        pytest.approx(0.5, abs=0.05),
    )
    assert {(row.importance_mean, row.importance_std) for row in rows[1:]} == {(0, 0)}
    assert (
        permutation_importance(model, df.repartition(3))
        .orderBy("importance_rank")
        .collect()
        == rows
    )
    single_class = permutation_importance(model, df.filter("target = 0")).collect()
    assert {
        (row.base_auc, row.importance_mean, row.importance_std) for row in single_class
    } == {(None, None, None)}


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_calibration_solves_likelihood_equations(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_split = {
        row.split: row for row in modeling.calibrate_scores(spark, data_dir).collect()
    }
    assert set(rows_by_split) == {"train", "valid", "test"}
    for split, row in rows_by_split.items():
        predicate = f"split = '{split}' AND pd_month > 0 AND pd_month < 1"
        query = f"SELECT pd_month, target FROM scored_cohort WHERE {predicate}"
        raw, target = np.array(run_sql(query, data_dir)[1]).T
        log_odds = np.log(raw / (1 - raw))
        calibrated = 1 / (1 + np.exp(-(row.intercept + row.slope * log_odds)))
        briers = [np.mean((scores - target) ** 2) for scores in (raw, calibrated)]
        assert (row.n, *row[4:]) == pytest.approx(
            (len(target), target.mean(), raw.mean(), calibrated.mean(), *briers)
        )
        if split == VALID:
            assert [
                np.mean(calibrated - target),
                np.mean((calibrated - target) * log_odds),
            ] == pytest.approx([0, 0], abs=1e-10)


def test_calibration_handles_heavily_tied_scores(spark):
    scores_df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0.2D, (id % 997 + 1) / 999) AS pd_month"
    )
    fit = fit_calibration(
        scores_df.selectExpr(
            "pd_month", "int(pmod(hash(id), 1000) / 1000 < pd_month) AS target"
        )
    )
    assert (fit.intercept, fit.slope) == pytest.approx((0, 1), abs=0.02)


def test_calibration_handles_extreme_scores(frame):
    cases = [(1e-300, 1), (1e-200, 0), (1 - 1e-16, 0)]
    cases += [(n / 50, int(n % 3 == 0 or n > 35)) for n in range(1, 50)]
    cases += [(n / 5000, int(n > 2500)) for n in range(1, 5000)]
    fit = fit_calibration(frame(cases, "pd_month double, target int"))
    raw, target = np.array(cases).T
    log_odds = np.log(raw / (1 - raw))
    residuals = (
        np.exp(-np.logaddexp(0, -(fit.intercept + fit.slope * log_odds))) - target
    )
    assert [residuals.mean(), (residuals * log_odds).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )


@pytest.mark.parametrize(
    "scores", [[(0.2, 0), (0.4, 0), (0.4, 1), (0.6, 1)], [(0.2, 0), (0.6, 0), (1.0, 1)]]
)
def test_calibration_is_undefined_for_separable_scores(frame, scores):
    df = frame(
        [(TRAIN, *row) for row in scores], "split string, pd_month double, target int"
    )
    assert fit_calibration(df) == Calibration(None, None)
    summary = evaluate_calibration(df, Calibration(None, None)).first()
    assert (summary.slope, summary.mean_pd_after, summary.mean_pd_before) == (
        None,
        None,
        pytest.approx(0.4),
    )
