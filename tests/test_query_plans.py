"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from courtcast.cli import discover_jobs
from courtcast.operators.correlation import compute_pearson_matrix
from courtcast.operators.features import build_playoff_features
from courtcast.plans import processing
from courtcast.sources import responses
from courtcast.sources.parquet import store_for_reuse
from courtcast.sources.raw_files import find_rejects, split_into_blocks
from courtcast.sources.tables import SourceTables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_avoid_shuffle_and_prune_columns(spark, small_dir, capsys):
    build_playoff_features(
        SourceTables(spark, small_dir).team_seasons("Playoffs")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "EqualTo(season_type,Playoffs)" in plan and "EqualTo(per_mode,PerGame)" in plan
    )
    assert "blka" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    plan = get_executed_plan(SourceTables(spark, small_dir).current_lines())
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_load_team_stats_prunes_partitions(spark, small_dir, capsys):
    discover_jobs()["load_team_stats"](spark, small_dir).explain("formatted")
    (partition_filters,) = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
    assert all(
        value in partition_filters for value in ("PerGame", "Regular Season", "2011-12")
    )


def test_column_profile_aggregates_once_before_exploding(spark, small_dir):
    plan = get_executed_plan(
        discover_jobs()["numeric_column_profile"](spark, small_dir)
    )
    operators = re.findall("Generate|Exchange|Join|FileScan", plan)
    assert operators == ["Generate", "Exchange", "FileScan"]


def test_correlation_matrix_avoids_python_udfs_and_windows(spark, small_dir):
    features_df = build_playoff_features(
        SourceTables(spark, small_dir).team_seasons("Playoffs")
    )
    assert not re.search(
        "Python|Arrow|Window", get_executed_plan(compute_pearson_matrix(features_df))
    )


def test_headers_are_read_without_splitting_file_text(spark, small_dir):
    assert "split(file_text" not in get_executed_plan(
        discover_jobs()["clean_csv_headers"](spark, small_dir)
    )


def test_rejects_are_found_without_splitting_records(spark, small_dir):
    plan = get_executed_plan(
        find_rejects(
            split_into_blocks(SourceTables(spark, small_dir).read("raw_files"))
        )
    )
    assert "split(file_text" in plan and "split(record" not in plan


@pytest.mark.parametrize(
    "name, reader",
    [
        ("ingest_stat_responses", responses),
        ("scan_team_stats_csv", processing),
        ("scan_game_log_csv", processing),
    ],
)
def test_text_is_parsed_once(spark, small_dir, tmp_path, monkeypatch, name, reader):
    """Unlink the input once the first pass is materialized, so that any rescan fails."""
    (tmp_path / "in").symlink_to(small_dir)

    def materialize_and_unlink_input(df):
        materialized_df = store_for_reuse(df)
        (tmp_path / "in").unlink()
        return materialized_df

    monkeypatch.setattr(reader, "store_for_reuse", materialize_and_unlink_input)
    assert discover_jobs()[name](spark, str(tmp_path / "in")).count() > 0
    assert not (tmp_path / "in").exists()


@pytest.mark.parametrize(
    "name",
    [
        "defensive_rating_splits",
        "fold_class_weights",
        "roc_curve",
        "similar_team_seasons",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, medium_dir, name):
    plan = get_executed_plan(discover_jobs()[name](spark, medium_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
