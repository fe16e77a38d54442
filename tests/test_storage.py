"""Tests for the state of stored output after reruns, interruptions and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.execution import CHECKPOINT_DIR_KEY, get_checkpoint_root
from courtcast.plans import collection, features, maintenance, quality
from courtcast.sources.batch_tables import HashBuckets, KeyedTable
from courtcast.sources.extracts import ExtractStore
from courtcast.sources.folders import Folder, create_scratch_folder
from courtcast.sources.parquet import (
    read_parquet,
    checkpoint_step,
    temporary_steps,
    write_parquet,
)
from courtcast.sources.tables import SourceTables
from tests.building import write_landed_tables, line, make_timestamp, make_team_season
from tests.comparing import assert_same_rows, collect_sorted_rows

VERSIONED_SCHEMA = (
    StructType()
    .add("key", "integer")
    .add("fetched_at", "integer")
    .add("value", "string")
)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def snapshot_files(path: Path) -> dict[Path, int]:
    mtimes = {file: file.stat().st_mtime_ns for file in path.rglob("part-*")}
    assert mtimes
    return mtimes


def with_failing_column(df):
    return df.withColumn(
        "value", F.raise_error(F.lit("stopped on purpose")).cast("string")
    )


def test_scratch_folder_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    original_root = get_checkpoint_root(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    try:
        assert create_scratch_folder(spark, "test").path.startswith(str(tmp_path))
    finally:
        spark.conf.set(CHECKPOINT_DIR_KEY, original_root)


def test_temporary_steps_deletes_only_temporary_checkpoints_in_scope(spark):
    outer_df = checkpoint_step(spark.range(3))
    with temporary_steps():
        temporary_df = checkpoint_step(outer_df)
        result_df = checkpoint_step(temporary_df, lasting=True)
    assert not any(Folder(spark, file).exists() for file in temporary_df.inputFiles())
    assert outer_df.count() == result_df.count() == 3


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_folder_rejects_path_traversal(folder, name):
    with pytest.raises(ValueError):
        folder / name


def test_existing_output_survives_failed_write_and_is_backed_up_on_overwrite(
    spark, folder, tmp_path
):
    old_df, new_df = (
        spark.createDataFrame([(1, 1, value)], VERSIONED_SCHEMA)
        for value in ("old", "new")
    )
    table = folder / "table"
    write_parquet(old_df, table)
    with pytest.raises(Exception, match="on purpose"):
        write_parquet(with_failing_column(new_df), table)
    assert_same_rows(read_parquet(table, VERSIONED_SCHEMA), old_df)

    assert_same_rows(write_parquet(new_df, table), new_df)
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert_same_rows(spark.read.parquet(str(backup_path)), old_df)


def test_string_partition_values_round_trip(spark, folder):
    seasons = ["2011-12", "007", "", " a/b=c ", "100%", "É"]
    df = spark.createDataFrame(
        [(season, 1) for season in seasons], "season string, n int"
    )
    assert_same_rows(write_parquet(df, folder / "table", ["season"]), df)


@pytest.mark.parametrize(
    "job", [collection.collect_raw_datasets, features.build_feature_layer]
)
def test_job_is_idempotent(spark, small_dir, tmp_path, job):
    first_result = job(spark, small_dir, tmp_path).toArrow()
    assert_same_rows(job(spark, small_dir, tmp_path), first_result)


@pytest.mark.parametrize("buckets", [None, HashBuckets("key", 3)])
def test_keyed_table_upsert_keeps_latest_record_across_failures_and_snapshots(
    spark, folder, buckets
):
    table = KeyedTable(
        folder / "table", VERSIONED_SCHEMA, ["key"], buckets, snapshot_every=2
    )

    def make_batch(*rows):
        return spark.createDataFrame(rows, VERSIONED_SCHEMA)

    table.merge_newer(make_batch((1, 5, "first"), (2, 5, "first")))
    table.merge_newer(
        make_batch((1, 4, "outdated"), (2, 6, None), (3, 1, "new"), (3, 1, "new"))
    )
    expected = [(1, 5, "first"), (2, 6, None), (3, 1, "new")]
    with pytest.raises(Exception, match="on purpose"):
        table.merge_newer(with_failing_column(make_batch((1, 9, "lost"))))
    assert collect_sorted_rows(table.read()) == expected

    table.merge_newer(make_batch((2, 6, None), (4, 1, "last")))
    assert collect_sorted_rows(table.read()) == [*expected, (4, 1, "last")]
    assert collect_sorted_rows(table.changes.read_batches([2]), "key") == [(4,)]
    assert not any("batch_no=0" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(table.read(before=1), "value") == [
        ("first",),
        ("first",),
    ]


def test_keyed_table_rejects_mismatched_bucketing(folder):
    for _ in range(2):
        KeyedTable(folder / "table", VERSIONED_SCHEMA, ["key"], HashBuckets("key", 3))
    with pytest.raises(ValueError, match="not written with"):
        KeyedTable(folder / "table", VERSIONED_SCHEMA, ["key"], HashBuckets("key", 4))


def test_uncommitted_batch_files_are_ignored(spark, folder):
    table = KeyedTable(folder / "table", VERSIONED_SCHEMA, ["key"])
    uncommitted_df = spark.createDataFrame(
        [(1, 1, "partial", False)], table.changes.schema
    )
    uncommitted_df.write.parquet(f"{table.changes.folder.path}/batch_no=0")
    assert collect_sorted_rows(table.read()) == []
    table.merge_newer(spark.createDataFrame([(2, 1, "whole")], VERSIONED_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(2, 1, "whole")]


def test_resumed_collection_reprocesses_only_incomplete_seasons(
    spark, folder, tmp_path
):
    seasons = ["a", "b", "c", "none"]
    game_logs = [
        line(game, 1, 1, season=season) for season in seasons[:3] for game in (1, 1, 2)
    ]
    source_df = SourceTables(
        spark, write_landed_tables(tmp_path / "in", player_game_logs=game_logs)
    ).read("player_game_logs")
    table = folder / "table"
    progress = folder / "progress"

    collection.SeasonCollection(source_df, table, progress).collect(["a"])
    collection.SeasonCollection(
        source_df.filter("game_id = '00001'"), table, progress
    ).store(["b"])
    completed_files = snapshot_files(tmp_path / "table/season=a")
    resumed = collection.SeasonCollection(source_df, table, progress)
    resumed.collect(seasons)

    assert resumed.progress.finished_by_run == {"a": 1, "b": 2, "c": 2, "none": 2}
    assert snapshot_files(tmp_path / "table/season=a") == completed_files
    assert_same_rows(read_parquet(table, source_df.schema, ["season"]), source_df)


def test_refresh_rewrites_only_partitions_with_new_rows(spark, folder, tmp_path):
    def load_team_seasons(name, *rows):
        return SourceTables(
            spark, write_landed_tables(tmp_path / name, team_season_stats=rows)
        ).team_seasons()

    table = folder / "table"
    initial_rows = [
        make_team_season(1, season="a"),
        make_team_season(1, season="b"),
        make_team_season(2, season="b"),
    ]
    maintenance.build_team_features(load_team_seasons("first", *initial_rows), table)
    unchanged_files = snapshot_files(tmp_path / "table/season=a")
    corrected_row = make_team_season(
        1, season="b", plus_minus=3, fetched_at=make_timestamp(1)
    )
    stale_row = make_team_season(
        2, season="b", plus_minus=9, fetched_at=make_timestamp(-1)
    )
    refreshed_df = maintenance.refresh_team_features(
        load_team_seasons("later", corrected_row, stale_row), table
    )

    assert snapshot_files(tmp_path / "table/season=a") == unchanged_files
    assert collect_sorted_rows(
        refreshed_df, "season", "team_id", "net_rating_proxy", "rewritten"
    ) == [
        ("a", 1, 0.0, False),
        ("b", 1, 3.0, True),
        ("b", 2, 0.0, True),
    ]


def test_extract_store_overwrites_only_the_matching_request(spark, folder, tmp_path):
    store = ExtractStore(folder / "extracts")
    initial_rows = [make_team_season(1, season="a"), make_team_season(1, season="b")]
    for run, rows in enumerate([initial_rows, [make_team_season(2, season="b")]]):
        data_dir = write_landed_tables(tmp_path / str(run), team_season_stats=rows)
        store.store_team_stats(SourceTables(spark, data_dir).read("team_season_stats"))
    assert collect_sorted_rows(
        store.team_stats(["a", "b", "c"]), "season", "team_id"
    ) == [("a", 1), ("b", 2)]


def test_every_game_log_row_is_either_valid_or_quarantined(spark, small_dir, tmp_path):
    quality.validate_player_game_logs(spark, small_dir, tmp_path)
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / layer / "player_game_logs"))
        for layer in ("processed", "quarantine")
    )
    source_df = SourceTables(spark, small_dir).read("player_game_logs")
    assert_same_rows(valid_df.union(quarantine_df.drop("reasons")), source_df)
