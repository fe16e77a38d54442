import numpy as np
import pytest

from courtcast.models.forest import ForestSettings
from courtcast.plans.enrichment import feature_set_comparison, pre_playoff_features
from tests.building import (
    write_landed_tables,
    make_league_history,
    make_team_game,
    make_team_season,
)
from tests.comparing import collect_sorted_rows

REGULAR_SEASON = {"season_type": "Regular Season"}


def test_features_use_only_regular_season_data(spark, tmp_path):
    seasons = [
        make_team_season(1, w=16),
        make_team_season(1, **REGULAR_SEASON),
        make_team_season(3, **REGULAR_SEASON),
    ]
    games = [
        make_team_game(1, 1, pts=100, plus_minus=10, **REGULAR_SEASON),
        make_team_game(1, 2, pts=90, plus_minus=-10, **REGULAR_SEASON),
        make_team_game(2, 1, pts=50, plus_minus=-70),
        make_team_game(2, 2, pts=120, plus_minus=70),
    ]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=seasons, team_game_logs=games
    )
    features_df = pre_playoff_features(spark, data_dir)
    assert collect_sorted_rows(
        features_df, "team_id", "actual", "def_rating", "late_margin", "elo_rating"
    ) == [
        pytest.approx((1, 1, 9000 / 90.8, 10.0, 1510.0)),
        (3, 0, None, None, None),
    ]


def test_comparison_attributes_gain_to_predictive_features(spark, tmp_path):
    rng = np.random.default_rng(0)
    history = [{**row, "plus_minus": rng.normal()} for row in make_league_history(1)]
    games = []
    for game_id, team in enumerate(
        row for row in history if row["season_type"] == "Playoffs"
    ):
        # Every game is a tie, so points allowed is the only predictor of a deep playoff run.
        game_fields = {
            "season": team["season"],
            "pts": 80 if team["w"] >= 8 else 110,
            **REGULAR_SEASON,
        }
        games += [
            make_team_game(game_id, team["team_id"], **game_fields),
            make_team_game(game_id, 0, **game_fields),
        ]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=history, team_game_logs=games
    )
    comparison_df = feature_set_comparison(
        spark, data_dir, settings=ForestSettings(num_trees=30)
    )

    gains = dict(collect_sorted_rows(comparison_df, "added", "gain"))
    assert gains["none"] == 0 and min(gains["defense"], gains["all"]) > 0.3
    assert max(gains["momentum"], gains["elo"]) < 0.15
    assert set(collect_sorted_rows(comparison_df, "n_positive", "n_negative")) == {
        (30, 90)
    }


def test_team_with_games_in_two_leagues_yields_one_row(spark, tmp_path):
    games = [
        make_team_game(
            league_id,
            team_id,
            league_id=league_id,
            pts=100 + (team_id == league_id),
            **REGULAR_SEASON
        )
        for league_id in (1, 2)
        for team_id in (1, 2)
    ]
    data_dir = write_landed_tables(
        tmp_path,
        team_season_stats=[make_team_season(1, **REGULAR_SEASON)],
        team_game_logs=games,
    )
    assert collect_sorted_rows(
        pre_playoff_features(spark, data_dir), "team_id", "elo_rating"
    ) == [(1, 1510.0)]
