from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from courtcast.plans.shared_sql import CURRENT_TEAM_GAMES
from courtcast.plans.teams import elo_ratings, opponent_adjusted_ratings
from tests.building import write_landed_tables, make_timestamp, make_team_game
from tests.comparing import collect_sorted_rows, run_sql_to_pandas


@pytest.fixture(scope="module")
def games_dir(tmp_path_factory):
    """Write game logs that cover rating edge cases.

    Includes a league with two connected components (one a chain of teams), a small league,
    and invalid games that must be excluded.
    """
    rng = np.random.default_rng(1)
    matchups = [(1, *rng.choice(6, 2, replace=False).tolist()) for _ in range(60)]
    matchups += [
        (1, 2**40 + team_id, 2**40 + team_id + 1) for team_id in range(4)
    ] * 2 + [(2, 0, 1)] * 2
    rows = []
    for game_id, matchup_index in enumerate(rng.permutation(len(matchups)).tolist()):
        league_id, *team_ids = matchups[matchup_index]
        game_fields = dict(
            league_id=league_id,
            season=["2019-20", "2020-21"][game_id // 36],
            season_type=["Regular Season", "Playoffs"][game_id % 5 == 0],
            game_date=date(2020, 1 + game_id // 12, 28 - game_id % 3),
        )
        points = rng.integers(95, 101, 2).tolist()
        rows += [
            make_team_game(game_id, team_id, pts=pts, **game_fields)
            for team_id, pts in zip(team_ids, points)
        ]
    rows += [rows[0], {**rows[2], "pts": 150, "fetched_at": make_timestamp(9)}]
    rows += [
        make_team_game(900, 0),
        *(make_team_game(901, team_id) for team_id in range(3)),
    ]
    rows += [make_team_game(902, 0, pts=None), make_team_game(902, 1)]
    rows += [
        make_team_game(903, team_id, game_date=None, pts=team_id)
        for team_id in range(2)
    ]
    return write_landed_tables(tmp_path_factory.mktemp("games"), team_game_logs=rows)


def iter_games(data_dir: str, key_columns: list[str]):
    for _, sides in run_sql_to_pandas(f"FROM {CURRENT_TEAM_GAMES}", data_dir).groupby(
        key_columns
    ):
        if len(sides) == 2 and sides["pts"].notna().all():
            yield tuple(sides.itertuples())


def compute_expected_elo(data_dir: str) -> list[tuple]:
    ratings = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    for sides in iter_games(
        data_dir, ["league_id", "game_date", "game_id", "season", "season_type"]
    ):
        pregame_ratings = [ratings[side.league_id, side.team_id] for side in sides]
        for team_index, opponent_index in ((0, 1), (1, 0)):
            side = sides[team_index]
            actual_score = (np.sign(side.pts - sides[opponent_index].pts) + 1) / 2
            expected_score = 1 / (
                1
                + 10
                ** (
                    (pregame_ratings[opponent_index] - pregame_ratings[team_index])
                    / 400
                )
            )
            team_key = side.league_id, side.team_id
            ratings[team_key] = pregame_ratings[team_index] + 20 * (
                actual_score - expected_score
            )
            history[*team_key, side.season, side.season_type] += [
                pregame_ratings[team_index],
                ratings[team_key],
            ]
    return sorted(
        (*key, len(values) // 2, values[0], values[-1])
        for key, values in history.items()
    )


def compute_expected_ratings(data_dir: str) -> list[tuple]:
    games = list(iter_games(data_dir, ["league_id", "season", "game_id"]))
    teams = sorted(
        {(side.league_id, side.season, side.team_id) for game in games for side in game}
    )
    matchup_counts = np.zeros((len(teams), len(teams)))
    margins = np.zeros(len(teams))
    for sides in games:
        a, b = (
            teams.index((side.league_id, side.season, side.team_id)) for side in sides
        )
        matchup_counts[[a, b], [b, a]] += 1
        margins[[a, b]] += np.array([1, -1]) * (sides[0].pts - sides[1].pts)
    games_played = matchup_counts.sum(axis=1)
    ratings = 100 + np.linalg.solve(np.diag(games_played + 1) - matchup_counts, margins)
    schedule_strengths = matchup_counts @ ratings / games_played
    return [
        (*team, *metrics)
        for team, *metrics in zip(teams, games_played, ratings, schedule_strengths)
    ]


def assert_rows_close(actual_df, expected: list[tuple]) -> None:
    assert expected
    assert collect_sorted_rows(actual_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_elo_on_landed_games(spark, small_dir):
    assert_rows_close(elo_ratings(spark, small_dir), compute_expected_elo(small_dir))


@pytest.mark.parametrize(
    "max_games", [1000, 25], ids=["whole leagues", "pools in stretches"]
)
def test_elo_on_edge_cases(spark, many_partitions, games_dir, max_games):
    assert_rows_close(
        elo_ratings(spark, games_dir, max_games), compute_expected_elo(games_dir)
    )


def test_adjusted_ratings_on_landed_games(spark, small_dir):
    assert_rows_close(
        opponent_adjusted_ratings(spark, small_dir), compute_expected_ratings(small_dir)
    )


@pytest.mark.parametrize("max_matchups", [1000, 10], ids=["in tasks", "across tasks"])
def test_adjusted_ratings_on_edge_cases(spark, games_dir, max_matchups):
    ratings_df = opponent_adjusted_ratings(spark, games_dir, max_matchups)
    assert_rows_close(ratings_df, compute_expected_ratings(games_dir))
