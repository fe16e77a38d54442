"""Landed source tables, and the views of them that most jobs use as input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import SMALL_SPLIT, SPLIT_SETTING
from courtcast.operators.ranking import latest_in_bounded_tasks, latest_per_key
from courtcast.schemas import (
    PLAYER_GAME_KEY,
    PER_GAME,
    TABLE_SCHEMAS,
    TEAM_GAME_KEY,
    TEAM_PHASE_KEY,
)


def filter_per_game(stats: DataFrame, *season_types: str) -> DataFrame:
    """Filter a season table to per-game rows, and to ``season_types`` if any are given."""
    per_game_df = stats.filter(F.col("per_mode") == PER_GAME)
    return (
        per_game_df.filter(F.col("season_type").isin(*season_types))
        if season_types
        else per_game_df
    )


@dataclass(frozen=True)
class SourceTables:
    """Reader for the landed tables, each stored as a ``<name>.parquet`` file or folder.

    Tables retain every fetched version of a key. The ``current_*`` views deduplicate to the latest.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def _read_in_small_splits(self, name: str) -> DataFrame:
        """Read a table in splits small enough for each task to sort, regardless of table size.

        A scan reads its split size at execution time, from the session that created it. The table
        is therefore opened in a separate session, and a union attaches it to this one.
        """
        scan_session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll.items() - scan_session.conf.getAll.items()
        ):
            if not key.startswith("spark.") or scan_session.conf.isModifiable(key):
                scan_session.conf.set(key, value)
        scan_session.conf.set(SPLIT_SETTING, SMALL_SPLIT)
        return (
            self.read(name)
            .limit(0)
            .union(SourceTables(scan_session, self.data_dir).read(name))
        )

    def team_seasons(self, *season_types: str) -> DataFrame:
        """Return every fetched version of the teams' per-game season stats."""
        return filter_per_game(self.read("team_season_stats"), *season_types)

    def current_team_seasons(self, *season_types: str) -> DataFrame:
        """Return the latest per-game stats for each team, season and season type."""
        return latest_per_key(self.team_seasons(*season_types), TEAM_PHASE_KEY)

    def current_team_games(self) -> DataFrame:
        """Return the latest box score for each team and game."""
        return latest_in_bounded_tasks(
            self._read_in_small_splits("team_game_logs"), TEAM_GAME_KEY
        )

    def current_lines(self) -> DataFrame:
        """Return the latest box score line for each player, team and game."""
        game_logs = self._read_in_small_splits("player_game_logs")
        return latest_in_bounded_tasks(game_logs, PLAYER_GAME_KEY, together=["team_id"])
