"""Test report jobs on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from courtcast.cli import discover_jobs
from tests.building import (
    write_landed_tables,
    line,
    make_timestamp,
    make_player_season,
    make_team_game,
    make_team_season,
)
from tests.comparing import collect_sorted_rows

JOBS = discover_jobs()
REGULAR_SEASON = {"season_type": "Regular Season"}
LATER_FETCH = {"fetched_at": make_timestamp(1)}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_landed_tables(tmp_path, **tables)
    )


def close(*rows):
    return [pytest.approx(row) for row in rows]


EXAMPLE_TEAM_SEASONS = [
    *(make_team_season(1, season="a", w=wins) for wins in (8, 7, 7, 21)),
    make_team_season(2, season="a", w=16, team_name=None),
    make_team_season(3, season="b", w=0),
    make_team_season(4, season="c", w=16, min=0.0),
    *(make_team_season(5, season=season, w=60, **REGULAR_SEASON) for season in "ab"),
]


def test_holdout_training_frame(run):
    training_df = run("holdout_training_frame", team_season_stats=EXAMPLE_TEAM_SEASONS)
    assert collect_sorted_rows(
        training_df, "season", "playoff_stage", "split", "class_weight"
    ) == close(
        ("a", "Conference Finals", "train", 2),
        ("a", "Second Round", "train", 2 / 3),
        ("a", "Second Round", "train", 2 / 3),
        ("b", "First Round", "test", None),
        ("b-reg", "Unknown", "train", 2 / 3),
    )


def test_fold_class_weights_with_single_class_fold(run):
    weights_df = run("fold_class_weights", team_season_stats=EXAMPLE_TEAM_SEASONS)
    assert collect_sorted_rows(weights_df) == close(
        ("a", 0, 2, 1), ("b", 0, 3, 2 / 3), ("b", 1, 1, 2)
    )


TIED_TEAMS = [
    make_team_season(1, plus_minus=1, team_name=None, w=16),
    make_team_season(2, plus_minus=1, team_name="a"),
    make_team_season(3, plus_minus=1, team_name="a", w=8),
    make_team_season(4, plus_minus=1, team_name="Z"),
    make_team_season(5, plus_minus=-9),
    make_team_season(5, plus_minus=9, w=12, **LATER_FETCH),
    make_team_season(6, plus_minus=float("inf")),
    make_team_season(7, plus_minus=50, w=-1),
]


def test_top_contenders_with_tie_at_fourth_place(run):
    contenders_df = run("top_contenders", team_season_stats=TIED_TEAMS)
    expected = [(1, 5, 1), (2, 4, 0), (3, 2, 0), (4, 3, 1)]
    assert collect_sorted_rows(contenders_df, "place", "team_id", "actual") == expected


def test_actual_deep_run_ranks_sorts_null_names_last(run):
    other_season_rows = [
        make_team_season(8, season=season, w=16)
        for season in ("2019-20", "2020-21-reg")
    ]
    ranks_df = run(
        "actual_deep_run_ranks", team_season_stats=TIED_TEAMS + other_season_rows
    )
    assert collect_sorted_rows(ranks_df, "place", "team_id", "n_ranked") == [
        (1, 5, 5),
        (4, 3, 5),
        (5, 1, 5),
    ]


def test_top_four_hit_rate(run):
    teams = [(1, team, 8, 5) for team in range(4)] + [
        (1, 4, 9, 5),
        (2, 5, 16, 0),
        (2, 6, 0, 1),
    ]
    rows = [make_team_season(7, plus_minus=99, **REGULAR_SEASON)]
    for league, team, wins, margin in teams:
        rows.append(make_team_season(team, league_id=league, w=wins))
        rows.append(make_team_season(team, plus_minus=margin, **REGULAR_SEASON))
    hit_rate_df = run("top_four_hit_rate", team_season_stats=rows)
    assert collect_sorted_rows(hit_rate_df) == close(("2020-21", 2, 6, 6, 5, 5 / 6, 1))


def test_metric_auc_screen(run):
    rows = []
    for team, (wins, margin, turnovers) in enumerate(
        [(8, 2, 0.0), (0, 2, 9.0), (7, 5, 9.0)]
    ):
        rows.append(make_team_season(team, w=wins, plus_minus=-margin))
        rows.append(
            make_team_season(team, plus_minus=margin, tov=turnovers, **REGULAR_SEASON)
        )
    auc_by_metric = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run("metric_auc_screen", team_season_stats=rows))
    }
    assert auc_by_metric["Playoffs", "net_rating_proxy"] == (1, 2, 0.75)
    assert auc_by_metric["Playoffs", "rebound_rate"] == (1, 2, 0.5)
    assert auc_by_metric["Regular Season", "net_rating_proxy"] == (1, 2, 0.25)
    assert auc_by_metric["Regular Season", "assist_turnover_ratio"] == (0, 2, None)


def test_feature_drift(run):
    rows = [make_team_season(n, season="a", plus_minus=n) for n in (1, 2, 3, 4)]
    rows += [make_team_season(n, season="b", plus_minus=n, tov=0.0) for n in (3, 9)]
    drift_by_feature = {
        row[0]: row[1:]
        for row in collect_sorted_rows(run("feature_drift", team_season_stats=rows))
    }
    assert drift_by_feature["net_rating_proxy"] == (2, 4, 6.0, 2.5, 0.5)
    assert drift_by_feature["free_throw_rate"] == (2, 4, 0.25, 0.25, 0.0)
    assert drift_by_feature["assist_turnover_ratio"] == (0, 4, None, 2.0, None)


def test_incomplete_row_report(run):
    rows = [
        make_team_season(1, team_name=""),
        *[make_team_season(2, team_name=None, min=0.0)] * 2,
        make_team_season(3, w=21, fta=float("nan")),
    ]
    report_df = run("incomplete_row_report", team_season_stats=rows)
    assert collect_sorted_rows(
        report_df, "team_id", "missing_columns", "model_could_use"
    ) == [
        (2, "team_name,rebound_rate", True),
        (2, "team_name,rebound_rate", True),
        (3, "playoff_stage,turnover_ratio,free_throw_rate", False),
    ]


def test_player_merge_audit(run):
    base_rows = [
        make_player_season(1, None),
        make_player_season(2, 1),
        *[make_player_season(4, None)] * 2,
    ]
    advanced_rows = [
        make_player_season(1, None),
        make_player_season(3, 1),
        *[make_player_season(4, None)] * 3,
    ]
    advanced_rows.append(make_player_season(2, 1, per_mode="Totals"))
    audit_df = run(
        "player_merge_audit",
        player_base_stats=base_rows,
        player_advanced_stats=advanced_rows,
    )
    assert collect_sorted_rows(audit_df.drop("season")) == [
        (2, 1, 1, 0, 0, "base_only"),
        (3, 1, 0, 1, 0, "advanced_only"),
        (4, None, 2, 3, 6, "multiplied"),
    ]


def test_reconcile_player_and_team_logs(run):
    null_stats = dict.fromkeys(["pts", "fga", "reb", "ast", "tov"])
    player_logs = [
        line(1, 1, 1, pts=1),
        line(1, 1, 1, reb=39, **LATER_FETCH),
        line(1, 1, 2, **null_stats),
    ]
    player_logs.append(line(2, 1, 1, **null_stats))
    team_logs = [make_team_game(1, 1, ast=None), make_team_game(3, 1)]
    mismatches_df = run(
        "reconcile_player_and_team_logs",
        player_game_logs=player_logs,
        team_game_logs=team_logs,
    )
    assert collect_sorted_rows(mismatches_df.drop("team_id")) == [
        ("00001", "ast", 2, 24, None),
        ("00001", "reb", 2, 39, 40),
        *(("00002", stat, 1, 0, None) for stat in ("ast", "fga", "pts", "reb", "tov")),
    ]


def test_reconcile_season_stats_with_logs(run):
    team_logs = [make_team_game(1, team, pts=100) for team in (1, 2, 3)]
    team_logs += [
        make_team_game(2, 1),
        make_team_game(2, 1, pts=101, wl="w", **LATER_FETCH),
    ]
    season_stats = [
        make_team_season(1, gp=2, w=1, pts=100.55),
        make_team_season(2, gp=1, w=1, pts=100.06),
    ]
    tables = {"team_game_logs": team_logs, "team_season_stats": season_stats}
    report_df = run("reconcile_season_stats_with_logs", **tables)
    assert collect_sorted_rows(report_df.drop("season", "season_type")) == [
        (1, 2, 1, 100.5, 2, 1, 100.55, True),
        (2, 1, 1, 100.0, 1, 1, 100.06, False),
        (3, 1, 1, 100.0, None, None, None, False),
    ]


def test_bracket_label_check(run):
    wins = [0, 1, 2, 3] * 2 + [4, 5, 6, 7, 8, 11, 15, 16]
    rows = [
        make_team_season(team, season=season, w=w)
        for team, w in enumerate(wins)
        for season in "ab"
    ]
    rows.append(make_team_season(15, season="b", w=None, **LATER_FETCH))
    assert collect_sorted_rows(run("bracket_label_check", team_season_stats=rows)) == [
        (1, "a", 8, 4, 2, 1, 1, 0, True),
        (1, "b", 8, 4, 2, 1, 0, 1, False),
    ]


def test_team_features_from_player_logs(run):
    player_logs = [
        line(game, 1, 1, min=200, plus_minus=10, tov=None) for game in range(4)
    ]
    player_logs.append(line(3, 1, 2, wl="L", min=200, plus_minus=20, tov=None))
    features_df = run(
        "team_features_from_player_logs", player_game_logs=player_logs + player_logs[:1]
    )
    selected_cols = [
        "playoff_stage",
        "rebound_rate",
        "net_rating_proxy",
        "turnover_ratio",
    ]
    assert collect_sorted_rows(features_df, *selected_cols) == close(
        ("First Round", 1, 3, None)
    )


def test_player_career_efficiency(run):
    player_logs = [
        line(1, 1, 1, player_name="Old", ast=2, tov=1, fetched_at=make_timestamp(-1)),
        line(2, 1, 1, player_name="b", ast=4, tov=None),
        line(3, 2, 1, player_name="Z", ast=6, tov=None, season="next"),
        line(4, 2, 1, player_name=None, ast=8, tov=3, **LATER_FETCH),
        line(5, 3, 1, player_name="Regular", ast=99, **REGULAR_SEASON, **LATER_FETCH),
    ]
    career_df = run("player_career_efficiency", player_game_logs=player_logs)
    selected_cols = [
        "player_name",
        "n_lines",
        "n_seasons",
        "n_teams",
        "assist_turnover_ratio",
    ]
    assert collect_sorted_rows(career_df, *selected_cols) == [("Z", 4, 2, 2, 2.5)]


def test_prior_playoff_experience_with_even_roster_size(run):
    player_logs = [line(game, 1, 1, season="a") for game in range(5)]
    player_logs += [line(game, 2, 2, season="a") for game in range(3)]
    player_logs += [line(8, 1, 3, season="a", **REGULAR_SEASON)]
    player_logs += [line(9, 1, player, season="b") for player in (1, 2, 3, 4)]
    assert collect_sorted_rows(
        run("prior_playoff_experience", player_game_logs=player_logs)
    ) == [
        (1, "a", 1, 0, 0, 0.0),
        (1, "b", 4, 2, 1, 1.5),
        (2, "a", 1, 0, 0, 0.0),
    ]


def test_roster_weighted_ratings(run):
    roster = [
        (40.0, 20, 10.0),
        (30.0, 30, None),
        (20.0, 30, 1.0),
        (10.0, 40, 0.0),
        (0.0, 99, 9.0),
    ]
    rows = [
        make_player_season(player, 1, min=minutes, age=age, net_rating=rating)
        for player, (minutes, age, rating) in enumerate(roster)
    ]
    tables = {
        "player_base_stats": [*rows, make_player_season(9, 1)],
        "player_advanced_stats": rows,
    }
    assert collect_sorted_rows(run("roster_weighted_ratings", **tables)) == close(
        (1, "2020-21", 4, 27, 6, None, 0.9)
    )


def test_playoff_series_results(run):
    team_logs = [make_team_game(game, 2, wl="WL"[game == 0]) for game in range(5)]
    team_logs += [make_team_game(game, 1, wl="LW"[game == 0]) for game in range(6)]
    team_logs += [
        make_team_game(game, team, game_date=None)
        for game in range(10, 14)
        for team in (3, 4)
    ]
    series_df = run("playoff_series_results", team_game_logs=team_logs)
    assert collect_sorted_rows(series_df.drop("league_id", "season")) == [
        (1, 2, 5, 1, 4, 2, date(2021, 4, 1), date(2021, 4, 5)),
        (3, 4, 4, 4, 4, None, None, None),
    ]


def test_bracket_odds_with_one_strong_team(run):
    rows = [
        make_team_season(team, w=2 * (team == 9), l=0, **REGULAR_SEASON)
        for team in range(17)
    ]
    rows += [
        make_team_season(team, season="too few", w=team - 1, **REGULAR_SEASON)
        for team in range(16)
    ]
    odds = collect_sorted_rows(run("playoff_bracket_odds", team_season_stats=rows))
    odds_by_team = {row[2]: row[3:] for row in odds}
    # Probability of winning a best-of-seven series given a per-game win probability of 0.75.
    p_series = 3807 / 4096
    assert len(odds) == 16 and odds_by_team.keys() == set(range(16))
    assert odds_by_team[9] == pytest.approx(
        (1, p_series, p_series**2, p_series**3, p_series**4)
    )
    assert odds_by_team[15][:3] == pytest.approx((16, 1 - p_series, (1 - p_series) / 2))
    assert odds_by_team[0][:4] == pytest.approx((2, 1 / 2, 1 / 4, 1 / 8))


def test_playoff_history_uses_only_prior_seasons(run):
    wins_by_season = {"a": 16, "b": 2, "c": 21, "d": 9}
    rows = [
        make_team_season(1, season=season, w=w, league_id=7)
        for season, w in wins_by_season.items()
    ]
    rows += [make_team_season(1, season="b", w=3, **LATER_FETCH)]
    rows += [
        make_team_season(1, season=season, w=10, **REGULAR_SEASON) for season in "acd"
    ]
    assert collect_sorted_rows(run("team_playoff_history", team_season_stats=rows)) == [
        (1, 1, "a", 0, 0, 0, None, None),
        (1, 1, "c", 2, 19, 1, "b", 3),
        (1, 1, "d", 2, 19, 1, "b", 3),
    ]
