"""Tests for model validation and explainability."""

import numpy as np
import pandas as pd
import pytest

from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.forest import ForestSettings, TrainingSet, balanced_class_weights
from courtcast.models.validation import permute_each_feature
from courtcast.plans import baselines, explanation, forecasts, validation
from courtcast.plans.shared_sql import CURRENT_PLAYOFF_TEAMS
from tests.building import write_landed_tables, make_league_history
from tests.comparing import pairwise_auc, collect_sorted_rows, run_sql_to_pandas

FAST_FOREST_SETTINGS = ForestSettings(num_trees=20, max_depth=4)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    return write_landed_tables(
        tmp_path_factory.mktemp("history"), team_season_stats=make_league_history(1)
    )


def compute_auc_by_season(
    scores: pd.DataFrame, column: str = "predicted_probability"
) -> list[float]:
    return [
        pairwise_auc(group[column], group["actual"])
        for _, group in scores.groupby("season")
    ]


def test_balanced_weights_give_each_class_the_same_total():
    assert balanced_class_weights({0: 138, 1: 36}) == pytest.approx(
        {0: 87 / 138, 1: 87 / 36}
    )


def test_class_counts_include_only_training_folds(spark):
    rows = [("a", 1), ("a", 0), ("b", 1), ("b", 1), (None, 0), ("b", None)]
    df = spark.createDataFrame([(*row, 0.0) for row in rows], ["fold", "actual", "x"])
    training_set = TrainingSet(df, fold="fold", features=["x"])
    assert training_set.folds == ["a", "b"]
    assert training_set.class_counts(["b"]) == {0: 1, 1: 2}
    assert not training_set.has_contrast()


def test_leave_one_season_out_metrics_match_stored_scores(spark, tmp_path):
    single_class_rows = [
        {**row, "season": "2011-12", "w": 0} for row in make_league_history(1)[:10]
    ]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=make_league_history(1) + single_class_rows
    )
    folds = validation.leave_one_season_out(
        spark, data_dir, tmp_path, FAST_FOREST_SETTINGS
    )
    folds = folds.orderBy("season").toPandas()
    scores = pd.read_parquet(tmp_path / "results/held_out_season_scores")
    aucs = compute_auc_by_season(scores[scores["season"] != "2011-12"])

    assert folds["n_test"].tolist() == [5, 40, 40, 40, 40]
    assert folds["n_train"].tolist() == [200, 165, 165, 165, 165]
    assert folds["auc"].tolist() == pytest.approx([np.nan, *aucs], nan_ok=True)
    assert np.allclose(folds["mean_auc"], np.mean(aucs)) and set(folds["n_folds"]) == {
        4
    }
    assert min(aucs) > 0.9


def test_cross_validation_does_not_leak_held_out_labels(spark, tmp_path):
    rng = np.random.default_rng(0)
    noise_rows = [{**row, "plus_minus": rng.normal()} for row in make_league_history(1)]
    overfit_settings = ForestSettings(num_trees=20, max_depth=10)
    data_dir = write_landed_tables(tmp_path, team_season_stats=noise_rows)
    folds_df = validation.leave_one_season_out(
        spark, data_dir, settings=overfit_settings
    )
    assert folds_df.first().mean_auc < 0.7


def test_walk_forward_trains_on_earlier_seasons_only(spark, tmp_path):
    history = [
        {**row, "w": 0} if row["season"] == "2021-22" else row
        for row in make_league_history(1)
    ]
    data_dir = write_landed_tables(tmp_path, team_season_stats=history)
    season_results = collect_sorted_rows(
        validation.walk_forward_backtest(
            spark, data_dir, tmp_path, FAST_FOREST_SETTINGS
        )
    )
    scores = pd.read_parquet(tmp_path / "results/walk_forward_scores").dropna()
    aucs = compute_auc_by_season(scores)
    baseline_aucs = compute_auc_by_season(scores, "net_rating_proxy")

    assert season_results == [
        ("2022-23", 40, 40, 10, None, None),
        pytest.approx(("2023-24", 80, 40, 10, aucs[0], baseline_aucs[0])),
        pytest.approx(("2024-25", 120, 40, 10, aucs[1], baseline_aucs[1])),
    ]
    assert min(aucs) > 0.85


def test_tuning_selects_highest_auc_and_breaks_ties_by_simplest_model(
    spark, history_dir
):
    grid_results = validation.tune_forest(
        spark, history_dir, (2, 3), (1, 500), settings=FAST_FOREST_SETTINGS
    ).collect()
    best = max(
        grid_results, key=lambda row: (row.mean_auc, -row.max_depth, row.min_leaf_rows)
    )
    assert [row for row in grid_results if row.is_best] == [
        best
    ] and best.mean_auc > 0.9
    assert {(row.n_rows, row.n_folds) for row in grid_results} == {(120, 3)}
    assert [row.mean_auc for row in grid_results if row.min_leaf_rows == 500] == [
        0.5,
        0.5,
    ]


@pytest.fixture(scope="module")
def forecast(spark, history_dir) -> pd.DataFrame:
    return forecasts.forecast_latest_season(
        spark, history_dir, settings=FAST_FOREST_SETTINGS
    ).toPandas()


def test_calibration_bins_match_forecast(spark, history_dir, forecast):
    bins = validation.forecast_calibration(
        spark, history_dir, settings=FAST_FOREST_SETTINGS
    )
    bins = bins.orderBy("bin_no").toPandas()
    by_bin = forecast.groupby(
        np.minimum(9, forecast["predicted_probability"] * 10).astype(int)
    )
    expected = by_bin[["predicted_probability", "actual"]].mean().reindex(range(10))
    assert (
        bins["n_rows"].tolist()
        == by_bin.size().reindex(range(10), fill_value=0).tolist()
    )
    assert np.allclose(
        bins[["mean_probability", "observed_rate"]], expected, equal_nan=True
    )
    assert set(zip(bins["total_rows"], bins["total_positive"])) == {(40, 10)}


def test_gini_importances_identify_informative_feature(spark, history_dir):
    result_df = explanation.feature_importances(spark, history_dir)
    importances = dict(collect_sorted_rows(result_df, "feature", "importance"))
    assert sum(importances.values()) == pytest.approx(1, abs=1e-9)
    assert max(importances, key=importances.get) == "net_rating_proxy"
    assert importances["offensive_rebound_rate"] == 0
    assert result_df.first().n_train == 160


def test_permutes_one_feature_at_a_time(spark):
    values = [(min(n, 60.0), -min(n, 60.0)) for n in map(float, range(100))]
    df = spark.createDataFrame(values, "a double, b double")
    permutations = permute_each_feature(
        df, 3000, repeats=2, features=["a", "b"]
    ).toPandas()
    assert len(permutations) == 400
    for _, permuted in permutations.groupby(["feature", "repeat"]):
        assert sorted(permuted["a"]) == sorted(-permuted["b"]) == [a for a, _ in values]
        assert abs(permuted["a"].corr(permuted["b"])) < 0.35


def test_permutation_importances_identify_informative_feature(
    spark, history_dir, forecast
):
    result = explanation.permutation_importances(
        spark, history_dir, settings=FAST_FOREST_SETTINGS
    ).toPandas()
    importances = result.set_index("feature")["importance"]
    assert np.allclose(result["auc"], compute_auc_by_season(forecast)) and set(
        result["n_test"]
    ) == {40}
    assert importances.idxmax() == "net_rating_proxy" and importances.max() > 0.3
    assert importances["offensive_rebound_rate"] == pytest.approx(0, abs=1e-12)


def test_exported_nodes_reproduce_forecast_and_feature_contributions(
    spark, history_dir, forecast
):
    node_rows = explanation.train_and_save_forest(
        spark, history_dir, settings=FAST_FOREST_SETTINGS
    ).collect()
    nodes = {(node.tree_no, node.node_no): node for node in node_rows}
    explanations = explanation.explain_forecast(
        spark, history_dir, settings=FAST_FOREST_SETTINGS
    ).toPandas()
    assert len(explanations) == len(forecast) * len(MODEL_FEATURES)

    for team_id, probability in zip(
        forecast["team_id"], forecast["predicted_probability"]
    ):
        team_explanation = explanations[explanations["team_id"] == team_id].set_index(
            "feature"
        )
        expected_contributions = dict.fromkeys(MODEL_FEATURES, 0.0)
        for tree_no in range(FAST_FOREST_SETTINGS.num_trees):
            node = nodes[tree_no, 0]
            while not node.is_leaf:
                goes_left = (
                    team_explanation["feature_value"][node.feature] <= node.threshold
                )
                child = nodes[tree_no, node.left_no if goes_left else node.right_no]
                assert (child.parent_no, child.depth) == (node.node_no, node.depth + 1)
                expected_contributions[node.feature] += (
                    child.probability - node.probability
                ) / FAST_FOREST_SETTINGS.num_trees
                node = child
        assert team_explanation["contribution"].to_dict() == pytest.approx(
            expected_contributions
        )
        assert np.allclose(
            team_explanation["base_probability"]
            + team_explanation["contribution"].sum(),
            probability,
        )
        assert np.allclose(team_explanation["predicted_probability"], probability)


def test_odds_ratios_match_newtons_method_solution(spark, small_dir):
    features = list(MODEL_FEATURES)
    teams = run_sql_to_pandas(f"FROM {CURRENT_PLAYOFF_TEAMS}", small_dir)
    teams = teams.dropna(subset=["playoff_stage", *features])
    train = teams[teams["season"] < teams["season"].max()]
    scaled = (train[features] - train[features].mean()) / train[features].std()
    x = scaled.assign(intercept=1.0).to_numpy()
    y = (train["w"] >= 8).to_numpy()
    weights = 0.5 / np.where(y, y.sum(), (~y).sum())
    ridge = np.diag([0.01] * 6 + [0])
    coefficients = np.zeros(7)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + ridge, gradient
        )

    result_df = baselines.logistic_baseline(spark, small_dir)
    expected = dict(zip([*features, "intercept"], np.exp(coefficients)))
    assert dict(collect_sorted_rows(result_df, "term", "odds_ratio")) == pytest.approx(
        expected, rel=1e-4
    )
    assert result_df.first().n_train == len(train)
