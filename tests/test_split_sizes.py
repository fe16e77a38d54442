"""Tests that scan tasks which sort game logs use small splits, regardless of the session's split size."""

import pytest

from courtcast.execution import switched_on
from courtcast.plans import players
from tests.building import write_landed_tables, line

N_FILES = 24


@pytest.mark.parametrize(
    "job",
    [
        players.player_career_efficiency,
        players.team_features_from_player_logs,
    ],
)
def test_scan_partition_count_scales_with_file_count(spark, tmp_path, job):
    write_landed_tables(tmp_path / "one", player_game_logs=[line(1, 1, 1)])
    table_dir = tmp_path / "player_game_logs.parquet"
    table_dir.mkdir()
    for file_no in range(N_FILES):
        (table_dir / f"{file_no}.parquet").hardlink_to(
            tmp_path / "one" / table_dir.name
        )

    with switched_on(spark, "spark.sql.files.openCostInBytes", "16m"):
        result_df = job(spark, str(tmp_path))
        scan = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert scan.inputRDD().getNumPartitions() == N_FILES
    assert result_df.sparkSession is spark and result_df.count() == 1
