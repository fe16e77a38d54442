"""Tests for random forest forecasts: held-out accuracy, label leakage and score invariance."""

import numpy as np
import pandas as pd
import pytest

from courtcast.functions.stages import DEEP_STAGES
from courtcast.models.forest import ForestSettings
from courtcast.plans import end_to_end, forecasts, validation
from courtcast.plans.shared_sql import FORECAST_EXAMPLES
from courtcast.sources.workspace import Workspace
from tests.building import (
    write_landed_tables,
    read_landed_rows,
    make_league_history,
    make_team_season,
    uncoalesced,
)
from tests.comparing import (
    assert_same_rows,
    pairwise_auc,
    read_report,
    collect_sorted_rows,
    run_sql_to_pandas,
)

FAST_FOREST_SETTINGS = ForestSettings(num_trees=10, max_depth=3)
LATEST_SEASON = "2024-25"


def compute_auc(scores: pd.DataFrame, column: str = "predicted_probability") -> float:
    return pairwise_auc(scores[column], scores["actual"])


def get_team_labels(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(zip(pdf["team_id"], pdf["season"], pdf["actual"]))


def test_latest_season_forecast_and_reports(spark, medium_dir, tmp_path):
    held_out = run_sql_to_pandas(
        f"FROM {FORECAST_EXAMPLES} WHERE season = '{LATEST_SEASON}'", medium_dir
    )
    scores = forecasts.forecast_latest_season(spark, medium_dir, tmp_path).toPandas()

    assert get_team_labels(scores) == get_team_labels(held_out)
    assert scores["predicted_probability"].between(0, 1).all()
    assert scores["predicted_probability"].is_monotonic_decreasing
    assert compute_auc(scores) >= compute_auc(held_out, "plus_minus") - 0.06

    ranking = scores[["team_name", "predicted_probability", "actual"]]
    expected_reports = {
        "latest_season_predictions": ranking,
        "top_contenders": ranking.head(4),
        "actual_deep_runs": ranking[ranking["actual"] == 1].reset_index(drop=True),
    }
    for name, expected in expected_reports.items():
        pd.testing.assert_frame_equal(
            read_report(tmp_path, name), expected, check_dtype=False
        )
    assert read_report(tmp_path, "roc_auc")["auc"].item() == pytest.approx(
        compute_auc(scores)
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    relabelled_rows = [
        (
            {**row, "w": 16 - row["w"]}
            if row["season"] == LATEST_SEASON and row["w"] in range(17)
            else row
        )
        for row in reversed(read_landed_rows(small_dir, "team_season_stats"))
    ]
    original_scores, relabelled_scores = (
        collect_sorted_rows(
            forecasts.forecast_latest_season(
                spark, data_dir, settings=FAST_FOREST_SETTINGS
            ).drop("actual")
        )
        for data_dir in (
            small_dir,
            write_landed_tables(tmp_path, team_season_stats=relabelled_rows),
        )
    )
    assert original_scores == relabelled_scores


def test_training_without_positive_labels_raises(spark, tmp_path):
    rows = [make_team_season(1, season="a", w=0), make_team_season(1, season="b", w=16)]
    with pytest.raises(ValueError, match="with and without a deep run"):
        forecasts.forecast_latest_season(
            spark, write_landed_tables(tmp_path, team_season_stats=rows)
        )


def test_regular_season_forecast_scores_leagues_without_playoff_data(spark, tmp_path):
    regular_season_rows = [
        row for row in make_league_history(2) if row["season_type"] != "Playoffs"
    ]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=make_league_history(1) + regular_season_rows
    )
    scores = forecasts.forecast_from_regular_season(spark, data_dir).toPandas()
    labelled, unlabelled = (
        scores[scores["league_id"] == league_id] for league_id in (1, 2)
    )

    assert len(labelled) == len(unlabelled) == 40 and set(scores["season"]) == {
        LATEST_SEASON
    }
    assert (
        unlabelled["actual"].isna().all()
        and unlabelled["predicted_probability"].between(0, 1).all()
    )
    assert compute_auc(labelled) > 0.9


def test_stage_probabilities_sum_to_one_and_are_zero_for_unseen_stages(spark, tmp_path):
    history = [{**row, "w": min(row["w"], 12)} for row in make_league_history(1)]
    data_dir = write_landed_tables(tmp_path, team_season_stats=history)
    predictions = forecasts.predict_playoff_stage(spark, data_dir).toPandas()
    by_team = predictions.groupby("team_id")
    assert set(by_team.size()) == {5} and set(by_team["is_actual"].sum()) == {1}
    assert np.allclose(by_team["predicted_probability"].sum(), 1)
    assert (
        predictions.loc[
            predictions["playoff_stage"] == "Champion", "predicted_probability"
        ].max()
        == 0
    )
    deep_run_scores = (
        predictions[predictions["playoff_stage"].isin(DEEP_STAGES)]
        .groupby("team_id")
        .sum()
    )
    assert (
        pairwise_auc(
            deep_run_scores["predicted_probability"], deep_run_scores["is_actual"]
        )
        > 0.9
    )


def test_league_forests_are_accurate_on_landed_data(spark, medium_dir):
    scores = forecasts.league_forecasts(spark, medium_dir).toPandas()
    held_out = run_sql_to_pandas(
        f"""FROM {FORECAST_EXAMPLES} WHERE NOT auxiliary
        QUALIFY season = max(season) OVER (PARTITION BY league_id)""",
        medium_dir,
    )
    assert get_team_labels(scores) == get_team_labels(held_out)
    assert compute_auc(scores) >= compute_auc(held_out, "plus_minus") - 0.1


def test_league_models_are_trained_independently(spark, tmp_path):
    inverted_rows = [
        {**row, "plus_minus": -row["plus_minus"]} for row in make_league_history(2)
    ]
    single_class_rows = [
        make_team_season(1, league_id=3, season=season) for season in "ab"
    ]
    single_league_df = forecasts.league_forecasts(
        spark, write_landed_tables(tmp_path / "alone", team_season_stats=inverted_rows)
    )
    all_rows = make_league_history(1) + inverted_rows[::-1] + single_class_rows
    all_leagues_dir = write_landed_tables(tmp_path / "all", team_season_stats=all_rows)
    with uncoalesced(spark):
        all_leagues_df = forecasts.league_forecasts(spark, all_leagues_dir)
    by_league = all_leagues_df.toPandas().groupby("league_id")
    assert (
        compute_auc(by_league.get_group(1)) > 0.9
        and compute_auc(by_league.get_group(2)) > 0.9
    )
    assert by_league["n_train"].max().to_dict() == {1: 160, 2: 160, 3: 1}
    assert collect_sorted_rows(
        all_leagues_df.where("league_id = 3"), "predicted_probability"
    ) == [(None,)]
    assert_same_rows(all_leagues_df.where("league_id = 2"), single_league_df)


def test_restart_resumes_from_failed_stage(spark, tmp_path):
    def fail(workspace):
        raise OSError("stopped on purpose")

    workspace = Workspace(spark, tmp_path)
    stages = dict.fromkeys(["first", "second", "third"], lambda workspace: None)
    with pytest.raises(OSError):
        end_to_end.run_stages(stages | {"second": fail}, workspace)
    assert end_to_end.run_stages(stages, workspace, stop_after="second") == ["second"]
    assert end_to_end.run_stages(stages, workspace) == ["third"]


def test_forecast_from_raw_files(spark, medium_dir, tmp_path):
    scores_df = end_to_end.raw_files_to_forecast(spark, medium_dir, tmp_path)
    dataset = pd.read_parquet(
        tmp_path / "features/playoff_team_modeling_dataset"
    ).dropna()
    held_out = dataset[dataset["season"] == dataset["season"].max()]
    held_out = held_out.assign(actual=held_out["playoff_stage"].isin(DEEP_STAGES))

    assert get_team_labels(scores_df.toPandas()) == get_team_labels(held_out)
    assert (
        compute_auc(scores_df.toPandas())
        >= compute_auc(held_out, "net_rating_proxy") - 0.15
    )
    assert_same_rows(
        end_to_end.raw_files_to_forecast(spark, "no tables needed", tmp_path), scores_df
    )


def test_csv_round_trip_preserves_scores(spark, tmp_path):
    season_overrides = {"2021-22": "2011-12", LATEST_SEASON: "2031-32"}
    history = [
        row | {"season": season_overrides.get(row["season"], row["season"])}
        for row in make_league_history(1)
    ]
    data_dir = write_landed_tables(tmp_path, team_season_stats=history)
    assert_same_rows(
        end_to_end.landed_tables_to_forecast(
            spark, data_dir, settings=FAST_FOREST_SETTINGS
        ),
        forecasts.forecast_latest_season(
            spark, data_dir, settings=FAST_FOREST_SETTINGS
        ),
    )


def test_fully_grown_trees_overfit_noise(spark, tmp_path):
    rng = np.random.default_rng(0)
    noise_rows = [{**row, "plus_minus": rng.normal()} for row in make_league_history(1)]
    data_dir = write_landed_tables(tmp_path, team_season_stats=noise_rows)
    scores = validation.fully_grown_forest(spark, data_dir, tmp_path / "out").toPandas()

    split_summary = scores.groupby(["split", "season_type"])["season"].agg(
        ["size", "max"]
    )
    assert split_summary.values.tolist() == [
        [40, LATEST_SEASON],
        [120, "2023-24"],
        [40, LATEST_SEASON],
    ]
    aucs = {split: compute_auc(group) for split, group in scores.groupby("split")}
    assert aucs["train"] > 0.99 and aucs["test"] < 0.8
    report = read_report(tmp_path / "out", "fully_grown_auc")
    assert dict(zip(report["split"], report["auc"])) == pytest.approx(aucs)
