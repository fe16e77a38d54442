"""Tests for the streaming writers. Each micro-batch runs in a new query, so each exercises a restart."""

from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from courtcast.models.forest import load_forest
from courtcast.schemas import PLAYER_SEASON_KEY, TABLE_SCHEMAS
from courtcast.sources.batch_tables import BatchTable, KeyedTable
from courtcast.sources.folders import Folder
from courtcast.sources.raw_files import REJECTS_SCHEMA
from courtcast.sources.tables import SourceTables
from courtcast.streaming import feeds, landing, scoring, standings
from courtcast.streaming.replay import run_available_now
from tests.building import (
    write_landed_tables,
    make_league_history,
    line,
    make_timestamp,
    make_player_season,
    make_raw_file,
    make_team_game,
)
from tests.comparing import assert_same_rows, pairwise_auc, collect_sorted_rows


class StreamInbox:
    """File-based streaming source that adds one Parquet file at a time to each landing table."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = path
        self.numbers = count()
        self.folder = Folder(spark, str(path))

    def stream(self, table):
        (self.path / table).mkdir(exist_ok=True)
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            str(self.path / table)
        )

    def deliver(self, writer, **tables):
        batch_no = next(self.numbers)
        write_landed_tables(self.path / str(batch_no), **tables)
        for name in tables:
            (self.path / f"{batch_no}/{name}.parquet").rename(
                self.path / name / f"{batch_no}.parquet"
            )
        run_available_now(writer, self.folder / "checkpoint")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInbox(spark, tmp_path)


def inject_failure_after_write(monkeypatch, table: BatchTable):
    """Let the table's next write succeed, then fail the micro-batch before Spark commits it."""
    original_write = table.write

    def write_then_fail(df, batch):
        original_write(df, batch)
        monkeypatch.undo()
        raise OSError("stopped on purpose")

    monkeypatch.setattr(table, "write", write_then_fail)
    return pytest.raises(StreamingQueryException, match="on purpose")


def test_game_logs_are_written_exactly_once_despite_late_duplicates_and_failure(
    inbox, monkeypatch
):
    table = landing.landed_game_logs_table(inbox.folder / "table")
    writer = landing.landed_lines_writer(inbox.stream("player_game_logs"), table)
    run_batch = partial(inbox.deliver, writer)
    original_row = line(1, 1, 1, pts=1)
    refetched_row = line(1, 1, 1, pts=2, fetched_at=make_timestamp(900))
    run_batch(player_game_logs=[original_row, original_row])
    with inject_failure_after_write(monkeypatch, table):
        run_batch(player_game_logs=[refetched_row])
    run_batch(
        player_game_logs=[
            original_row,
            line(2, 1, 1, pts=3, fetched_at=make_timestamp(-900)),
        ]
    )
    assert collect_sorted_rows(table.read(), "pts") == [(1,), (2,), (3,)]


def test_streamed_files_are_appended_or_quarantined(inbox):
    table = landing.file_features_table(inbox.folder / "table")
    quarantine = BatchTable(inbox.folder / "quarantine", REJECTS_SCHEMA)
    writer = landing.file_features_writer(inbox.stream("raw_files"), table, quarantine)
    name = "regular_team_stats_2015_2025.csv"
    # Intentionally malformed input.
    inbox.deliver(
        writer,
        raw_files=[
            make_raw_file(1, name, 'TEAM_ID\n7\n"8'),
            make_raw_file(2, name, "A,a"),
        ],
    )
    inbox.deliver(
        writer,
        raw_files=[
            make_raw_file(3, name, "Team Id\n7"),
            make_raw_file(4, "x.csv", "A\n1"),
        ],
    )
    assert collect_sorted_rows(table.read(), "file_id", "team_id") == [(1, 7), (3, 7)]
    assert collect_sorted_rows(quarantine.read(), "reason") == [
        ("badly_quoted_record",),
        ("colliding_names",),
    ]


def test_team_features_are_updated_by_corrections(inbox, monkeypatch):
    table = standings.team_features_table(inbox.folder / "table")
    stream_df = inbox.stream("team_game_logs")
    writer = standings.team_features_writer(stream_df, table, inbox.folder / "ledger")

    def read_standings():
        return collect_sorted_rows(
            table.read(), "team_id", "season", "playoff_stage", "net_rating_proxy"
        )

    wins = [make_team_game(game, 1, plus_minus=4) for game in range(4)]
    inbox.deliver(
        writer, team_game_logs=[*wins, wins[0], make_team_game(0, 2, season="misfiled")]
    )
    assert read_standings() == [
        (1, "2020-21", "Second Round", 4.0),
        (2, "misfiled", "First Round", 0.0),
    ]

    corrected_game = make_team_game(
        0, 1, wl="L", plus_minus=-4, fetched_at=make_timestamp(2)
    )
    with inject_failure_after_write(monkeypatch, table.changes):
        inbox.deliver(
            writer,
            team_game_logs=[
                corrected_game,
                make_team_game(0, 2, fetched_at=make_timestamp(1)),
            ],
        )
    inbox.deliver(
        writer,
        team_game_logs=[corrected_game, {**wins[0], "fetched_at": make_timestamp(1)}],
    )
    assert read_standings() == [
        (1, "2020-21", "First Round", 2.0),
        (2, "2020-21", "First Round", 0.0),
    ]


def test_stage_alerts_are_emitted_updated_and_retracted(inbox):
    table = standings.stage_alerts_table(inbox.folder / "table")
    stream_df = inbox.stream("team_game_logs")
    writer = standings.stage_alerts_writer(stream_df, table, inbox.folder / "ledger")
    corrected_games = [
        make_team_game(game, 1, wl="L", fetched_at=make_timestamp(1))
        for game in (1, 2, 3)
    ]
    batches = [
        (
            [make_team_game(game, 1) for game in (1, 2, 3, 9)],
            [("Second Round", "00009")],
        ),
        ([make_team_game(4, 1)], [("Second Round", "00004")]),
        ([make_team_game(10, 1)], [("Second Round", "00004")]),
        (corrected_games, []),
    ]
    for games, expected_alerts in batches:
        inbox.deliver(writer, team_game_logs=games)
        assert (
            collect_sorted_rows(table.read(), "playoff_stage", "game_id")
            == expected_alerts
        )
    changelog = collect_sorted_rows(
        table.changes.read(), BatchTable.BATCH, KeyedTable.WITHDRAWN
    )
    assert changelog == [(0, False), (1, False), (3, True)]


def test_weekly_health_includes_late_arriving_rows(inbox, monkeypatch):
    stream_df = inbox.stream("player_game_logs")
    table = KeyedTable(
        inbox.folder / "table",
        feeds.aggregate_weekly_health(stream_df).schema,
        feeds.WEEK_KEY,
    )
    run_batch = partial(inbox.deliver, feeds.weekly_health_writer(stream_df, table))
    sunday = date(2021, 5, 2)
    monday = date(2021, 5, 3)
    on_time_rows = [
        line(1, 1, 1, game_date=day, fetched_at=make_timestamp(2))
        for day in (sunday, monday, None)
    ]
    with inject_failure_after_write(monkeypatch, table.changes):
        run_batch(player_game_logs=on_time_rows)
    run_batch(
        player_game_logs=[
            line(1, 1, 1, game_date=sunday, fetched_at=make_timestamp(401), tov=None)
        ]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, date(2021, 4, 26), 2, 1, 400, 1),
        (1, monday, 1, 0, 0, 0),
    ]


def test_player_stats_are_merged_after_both_streams_arrive(inbox):
    streams = [inbox.stream("player_base_stats"), inbox.stream("player_advanced_stats")]
    schema = feeds.merge_latest_player_stats(*streams).schema
    table = KeyedTable(inbox.folder / "table", schema, PLAYER_SEASON_KEY)
    run_batch = partial(inbox.deliver, feeds.merged_players_writer(*streams, table))

    run_batch(player_advanced_stats=[make_player_season(1, None, min=99.0)])
    assert collect_sorted_rows(table.read()) == []
    run_batch(player_base_stats=[make_player_season(1, None, min=None)])
    assert collect_sorted_rows(table.read(), "min", "net_rating") == [(None, 1.0)]
    run_batch(
        player_base_stats=[
            make_player_season(1, None, min=5.0, fetched_at=make_timestamp(-1))
        ],
        player_advanced_stats=[
            make_player_season(1, None, net_rating=2.0, fetched_at=make_timestamp(1))
        ],
    )
    assert collect_sorted_rows(table.read(), "min", "net_rating", "fetched_at") == [
        (None, 2.0, make_timestamp(0))
    ]


def test_streaming_scores_match_batch_scores_and_replay_is_idempotent(spark, tmp_path):
    history = make_league_history(1)
    playoffs = [row for row in history if row["season_type"] == "Playoffs"]
    latest = [row for row in playoffs if row["season"] == "2024-25"]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=[*history, latest[0], {**latest[0], "fga": 0.0}]
    )
    scores = scoring.stream_score_teams(spark, data_dir, tmp_path / "out").toArrow()

    forest = load_forest(Folder(spark, str(tmp_path / "out/models/live_forest")))
    input_df = (
        SourceTables(spark, data_dir)
        .team_seasons("Playoffs")
        .where("season = '2024-25'")
    )
    assert_same_rows(scores, scoring.score_team_stats(forest, input_df))
    scored_pdf = scores.to_pandas().dropna()
    assert (len(scores), len(scored_pdf), scored_pdf["is_scored"].all()) == (
        42,
        41,
        True,
    )
    deep_run_labels = scored_pdf["team_id"].map(
        {row["team_id"]: row["w"] >= 8 for row in latest}
    )
    assert pairwise_auc(scored_pdf["predicted_probability"], deep_run_labels) > 0.9

    assert_same_rows(
        scoring.stream_score_teams(spark, data_dir, tmp_path / "out"), scores
    )
    assert (
        len(list(tmp_path.glob("out/streams/live_scores/checkpoint/commits/[0-9]")))
        == 3
    )
