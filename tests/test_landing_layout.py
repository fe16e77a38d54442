"""Landing shuffles full game log rows once; only the narrow index rows are shuffled again."""

from courtcast.streaming.landing import stream_land_game_logs
from tests.building import write_landed_tables, line
from tests.comparing import collect_sorted_rows
from tests.test_merge_layout import spy_on_rebalanced_columns


def test_game_logs_are_written_without_second_shuffle(spark, tmp_path, monkeypatch):
    rebalanced_columns = spy_on_rebalanced_columns(monkeypatch)
    data_dir = write_landed_tables(
        tmp_path, player_game_logs=[line(game_id, 1, 1) for game_id in range(5)] * 2
    )
    assert collect_sorted_rows(
        stream_land_game_logs(spark, data_dir, deliveries=2), "n_rows"
    ) == [(5,)]
    assert "pts" not in rebalanced_columns
