"""Test that partition sizes stay bounded as game logs grow, regardless of the shuffle partition setting."""

import re

import pytest
from pyspark.sql import functions as F

from courtcast.operators import ranking
from courtcast.plans.players import team_features_from_player_logs
from courtcast.sources.tables import SourceTables
from tests.building import write_landed_tables, line, make_timestamp
from tests.comparing import collect_sorted_rows

ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranking, "_MAX_ROWS_PER_TASK", ROWS_PER_TASK)


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "view", [SourceTables.current_lines, SourceTables.current_team_games]
)
@pytest.mark.parametrize("teams, games", [(100, 3), (400, 3), (1, 1200)])
def test_partition_size_stays_bounded_as_logs_grow(spark, tmp_path, view, teams, games):
    logs = [line(game, team, 1) for team in range(teams) for game in range(games)]
    current_df = view(
        SourceTables(
            spark,
            write_landed_tables(tmp_path, player_game_logs=logs, team_game_logs=logs),
        )
    )
    assert current_df.count() == len(logs)
    assert get_max_partition_size(current_df) <= 2 * ROWS_PER_TASK


def test_team_features_require_single_shuffle(spark, tmp_path, capsys):
    player_logs = [
        line(game, team, 1, plus_minus=5 * team)
        for team in range(60)
        for game in range(4)
    ]
    player_logs.append(
        line(0, 0, 1, season="next", plus_minus=35, fetched_at=make_timestamp(1))
    )
    features_df = team_features_from_player_logs(
        spark, write_landed_tables(tmp_path, player_game_logs=player_logs)
    )
    features_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(
        features_df, "team_id", "season", "playoff_stage", "net_rating_proxy"
    ) == [
        (0, "2020-21", "First Round", 0),
        (0, "next", "First Round", 7),
        *((team, "2020-21", "Second Round", team) for team in range(1, 60)),
    ]


def test_deduplication_keeps_latest_row_for_every_key_under_skew(
    spark, tmp_path, capsys
):
    keys = [(team, 1) for team in (None, *range(1, 100))]
    keys += [(0, player) for player in (None, *range(400))]
    latest_rows = [line(1, *key, pts=7, fetched_at=make_timestamp(500)) for key in keys]
    stale_rows = [line(1, 0, 1, fetched_at=make_timestamp(day)) for day in range(300)]
    stale_rows += [line(1, *key) for key in keys[::2]]
    data_dir = write_landed_tables(
        tmp_path, player_game_logs=stale_rows + latest_rows + latest_rows[::5]
    )
    current_df = SourceTables(spark, data_dir).current_lines()
    current_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    actual_rows = collect_sorted_rows(current_df, "team_id", "player_id", "pts")
    assert len(actual_rows) == len(keys) and set(actual_rows) == {
        (*key, 7) for key in keys
    }
    assert get_max_partition_size(current_df) <= 2 * ROWS_PER_TASK
