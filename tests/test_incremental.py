"""A small incremental batch must scan only a fraction of a large table with unsorted game ids.

The fraction scanned is measured with Spark's per-stage input records metric.
"""

from contextlib import contextmanager

import numpy as np
import pytest

from courtcast.plans import maintenance
from courtcast.sources.folders import Folder
from courtcast.sources.tables import SourceTables
from courtcast.streaming import landing, standings
from tests.building import (
    write_landed_tables,
    line,
    make_timestamp,
    make_team_game,
    make_team_season,
)
from tests.comparing import collect_sorted_rows
from tests.test_streaming import StreamInbox

N_STORED_ROWS = 10_000
SHUFFLED_GAME_IDS = np.random.default_rng(0).permutation(N_STORED_ROWS).tolist()
# Use the min and max ids so that range filters on id or timestamp cannot prune any data.
BOUNDARY_GAME_IDS = (0, N_STORED_ROWS - 1)


def get_records_read_by_stage(spark) -> dict[int, int]:
    """Return the input record count of each recent stage in the session, keyed by stage id."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        scala_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(100)
    )
    recent_stages = (stages.apply(i) for i in range(stages.size()))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


@contextmanager
def reading_a_small_share(spark):
    last_stage_id = max(get_records_read_by_stage(spark))
    yield
    records_read = sum(
        count
        for stage_id, count in get_records_read_by_stage(spark).items()
        if stage_id > last_stage_id
    )
    assert 0 < records_read < N_STORED_ROWS / 4


def test_upsert_avoids_full_scan(spark, tmp_path):
    def upsert(batch_name, game_logs):
        data_dir = write_landed_tables(
            tmp_path / batch_name, player_game_logs=game_logs
        )
        return maintenance.upsert_player_game_logs(
            spark, data_dir, tmp_path / "out", [(1, 31)]
        )

    upsert("all", [line(game_id, 1, 1) for game_id in SHUFFLED_GAME_IDS])
    with reading_a_small_share(spark):
        upserted_df = upsert(
            "few",
            [
                line(game_id, 1, 1, pts=0, fetched_at=make_timestamp(1))
                for game_id in BOUNDARY_GAME_IDS
            ],
        )
    assert collect_sorted_rows(upserted_df.groupBy("pts").count()) == [
        (0, 2),
        (105, N_STORED_ROWS - 2),
    ]


def test_feature_refresh_avoids_full_scan(spark, tmp_path):
    def make_batch(batch_name, team_ids, **overrides):
        rows = [
            make_team_season(team_id, season=f"s{team_id % 20}", **overrides)
            for team_id in team_ids
        ]
        return SourceTables(
            spark, write_landed_tables(tmp_path / batch_name, team_season_stats=rows)
        ).team_seasons()

    table = Folder(spark, str(tmp_path / "table"))
    maintenance.build_team_features(make_batch("all", SHUFFLED_GAME_IDS), table)
    with reading_a_small_share(spark):
        maintenance.refresh_team_features(
            make_batch("few", BOUNDARY_GAME_IDS, fetched_at=make_timestamp(1)), table
        )


def test_landing_late_duplicates_avoids_full_scan(spark, tmp_path):
    def make_game_logs(game_ids):
        return [
            line(game_id, 1, 1, fetched_at=make_timestamp(game_id // 50))
            for game_id in game_ids
        ]

    inbox = StreamInbox(spark, tmp_path)
    table = landing.landed_game_logs_table(inbox.folder / "table")
    writer = landing.landed_lines_writer(inbox.stream("player_game_logs"), table)
    inbox.deliver(writer, player_game_logs=make_game_logs(SHUFFLED_GAME_IDS))
    with reading_a_small_share(spark):
        inbox.deliver(writer, player_game_logs=make_game_logs(BOUNDARY_GAME_IDS))
    assert table.read().count() == N_STORED_ROWS


@pytest.mark.parametrize(
    "table_at, writer_of",
    [
        (standings.team_features_table, standings.team_features_writer),
        (standings.stage_alerts_table, standings.stage_alerts_writer),
    ],
)
def test_standings_update_avoids_full_scan(spark, tmp_path, table_at, writer_of):
    inbox = StreamInbox(spark, tmp_path)
    table = table_at(inbox.folder / "table")
    writer = writer_of(inbox.stream("team_game_logs"), table, inbox.folder / "ledger")
    inbox.deliver(
        writer,
        team_game_logs=[
            make_team_game(game_id, game_id % 500) for game_id in SHUFFLED_GAME_IDS
        ],
    )
    corrections = [
        make_team_game(game_id, game_id % 500, wl="L", fetched_at=make_timestamp(1))
        for game_id in BOUNDARY_GAME_IDS
    ]
    with reading_a_small_share(spark):
        inbox.deliver(writer, team_game_logs=corrections)
    assert not table.changes.read_batches([1]).isEmpty()
