"""A merge shuffles its rows once and writes them without repartitioning."""

import pytest

from courtcast.operators import ranking
from courtcast.operators.ranking import (
    latest_of_few_repeats,
    get_new_or_updated_rows_clustered,
)
from courtcast.plans.maintenance import upsert_player_game_logs
from courtcast.sources import batch_tables
from courtcast.sources.parquet import write_parquet
from tests.building import write_landed_tables, line
from tests.comparing import collect_sorted_rows


def spy_on_rebalanced_columns(monkeypatch) -> set[str]:
    """Patch `write_parquet` and return a set that collects the columns of each rebalanced batch."""
    rebalanced_columns = set()

    def write_spy(df, table, partition_by, rebalance=True, *options):
        if rebalance or "Rebalance" in df._jdf.queryExecution().analyzed().toString():
            rebalanced_columns.update(df.columns)
        return write_parquet(df, table, partition_by, rebalance, *options)

    monkeypatch.setattr(batch_tables, "write_parquet", write_spy)
    return rebalanced_columns


def test_upsert_writes_one_file_per_bucket_without_second_shuffle(
    spark, tmp_path, monkeypatch
):
    rebalanced_columns = spy_on_rebalanced_columns(monkeypatch)
    data_dir = write_landed_tables(
        tmp_path, player_game_logs=[line(n // 10, 1, n) for n in range(21_000)]
    )
    assert (
        upsert_player_game_logs(spark, data_dir, tmp_path / "out", [(1, 31)]).count()
        == 21_000
    )
    assert len(list(tmp_path.glob("out/**/part-*.parquet"))) == batch_tables.NUM_BUCKETS
    assert not rebalanced_columns


def test_deduplication_keeps_latest_row_per_key_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "_FILTER_WORDS", 1)
    latest_rows = [(key, 2) for key in [None, *range(200)]]
    older_rows = [(key, 1) for key, _ in latest_rows[:30]]
    df = spark.createDataFrame(
        older_rows + latest_rows + latest_rows[-1:], "key int, version int"
    )
    assert (
        collect_sorted_rows(latest_of_few_repeats(df, ["key"], "version"))
        == latest_rows
    )


@pytest.mark.parametrize("max_group_rows", [3, 100])
def test_new_or_updated_rows_are_unaffected_by_key_skew(spark, max_group_rows):
    schema = "game int, player int, version int"
    stored_df = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (None, 1, 5)], schema)
    rows = [(1, 1, 5), (1, 2, 6), (1, 3, 1), (1, 3, 1), (None, 1, 4), (2, None, 1)]
    incoming_df = spark.createDataFrame(rows, schema)
    key_columns = ["player", "game"]
    changes_df = get_new_or_updated_rows_clustered(
        incoming_df, stored_df, key_columns, "game", "version", 4, max_group_rows
    )
    assert collect_sorted_rows(changes_df) == [(1, 2, 6), (1, 3, 1), (2, None, 1)]
