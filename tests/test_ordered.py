"""Windows split across range partitions must match unsplit windows for any partition boundaries."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtcast.functions.metrics import METRIC_INPUTS
from courtcast.operators.history import build_version_history
from courtcast.operators.ordered import (
    with_trailing_aggregates,
    with_running_totals,
    with_row_numbers,
)
from courtcast.plans import maintenance_sql, players, players_sql, teams, teams_sql
from courtcast.schemas import TEAM_PHASE_KEY
from courtcast.sources.tables import SourceTables
from tests.building import write_landed_tables, make_timestamp, make_team_season
from tests.comparing import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_frame(n_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(n_rows)
    return pd.DataFrame(
        {
            "group": rng.choice(
                ["a", "hot", "z", None], n_rows, p=[0.05, 0.55, 0.1, 0.3]
            ),
            "time": np.arange(n_rows),
            "amount": rng.integers(-9, 9, n_rows),
        }
    )


def collect_sorted_by_time(df) -> pd.DataFrame:
    return df.toPandas().sort_values("time", ignore_index=True)


@pytest.mark.parametrize("sliced", [True, False])
def test_running_totals(spark, sliced):
    pdf = make_skewed_frame(500)
    df = spark.createDataFrame(pdf)
    totals = collect_sorted_by_time(
        with_running_totals(df, ["group"], ["time"], ["amount"], sliced)
    )
    grouped_amounts = pdf.groupby("group", dropna=False)["amount"]
    assert totals["amount_so_far"].tolist() == grouped_amounts.cumsum().tolist()
    assert totals["amount_total"].tolist() == grouped_amounts.transform("sum").tolist()


def test_row_numbers_without_partition_key(spark):
    df = spark.createDataFrame(make_skewed_frame(100))
    numbered = collect_sorted_by_time(with_row_numbers(df, [], [F.desc("time")]))
    assert numbered["place"].tolist() == list(range(100, 0, -1))
    assert set(numbered["n_places"]) == {100}


@pytest.mark.parametrize(
    "n_rows", [14, 500], ids=["slices shorter than the reach", "long slices"]
)
def test_trailing_aggregates_span_partition_boundaries(spark, n_rows):
    pdf = make_skewed_frame(n_rows)
    aggregates = {"history": F.collect_list("time")}
    result_df = with_trailing_aggregates(
        spark.createDataFrame(pdf), ["group"], ["time"], 5, aggregates
    )
    groups = pdf["group"].tolist()
    expected = [
        [t for t in range(current) if groups[t] == groups[current]][-5:]
        for current in range(n_rows)
    ]
    assert collect_sorted_by_time(result_df)["history"].map(list).tolist() == expected


def test_rolling_form_with_skewed_player_keys(spark, small_dir):
    form_df = players.player_rolling_form(spark, small_dir, max_group_rows=40)
    assert_same_rows(form_df, run_sql(players_sql.PLAYER_ROLLING_FORM, small_dir))


def test_momentum_with_skewed_team_keys(spark, small_dir):
    momentum_df = teams.late_season_momentum(spark, small_dir, max_group_rows=30)
    assert_same_rows(momentum_df, run_sql(teams_sql.LATE_SEASON_MOMENTUM, small_dir))


def test_version_history_with_skewed_key(spark, tmp_path):
    snapshots = [
        make_team_season(
            1, fetched_at=make_timestamp(0) + timedelta(hours=n), w=n // 7 % 2, ast=ast
        )
        for n in range(100)
        for ast in [[None, np.nan, 20.0][n // 10 % 3]] * 2
    ]
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=[*snapshots, make_team_season(2)]
    )
    history_df = build_version_history(
        SourceTables(spark, data_dir).read("team_season_stats"),
        [*TEAM_PHASE_KEY, "per_mode"],
        ["w", *METRIC_INPUTS],
        max_group_rows=10,
    )
    assert_same_rows(history_df, run_sql(maintenance_sql.TEAM_STAT_REVISIONS, data_dir))
