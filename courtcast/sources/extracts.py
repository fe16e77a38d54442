"""Landed extracts from the statistics service, partitioned by request parameters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast import schemas
from courtcast.operators.columns import nans_to_nulls
from courtcast.schemas import PER_GAME, PLAYOFFS
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import read_parquet, overwrite_partitions

SCHEMA_BY_MEASURE = {
    "Base": schemas.PLAYER_BASE_STATS,
    "Advanced": schemas.PLAYER_ADVANCED_STATS,
}
SCHEMA_BY_LOG_LEVEL = {"P": schemas.PLAYER_GAME_LOGS, "T": schemas.TEAM_GAME_LOGS}


def filter_by_request(
    df: DataFrame, seasons: Sequence[str] | None, **request_params: str
) -> DataFrame:
    """Filter to rows in ``seasons`` (all seasons if None) that match ``request_params``."""
    predicate = F.lit(True) if seasons is None else F.col("season").isin(list(seasons))
    for name, value in request_params.items():
        predicate &= F.col(name) == value
    return df.filter(predicate)


@dataclass(frozen=True)
class _ExtractTable:
    """A partitioned table of extracts that share a schema."""

    folder: Folder
    schema: StructType

    @property
    def request(self) -> list[str]:
        return [
            name
            for name in ("per_mode", "season_type", "season")
            if name in self.schema.names
        ]

    def store(self, df: DataFrame) -> None:
        overwrite_partitions(df.select(*self.schema.names), self.folder, self.request)

    def load(self, seasons: Sequence[str], **request_params: str) -> DataFrame:
        stored_df = read_parquet(self.folder, self.schema, self.request)
        return filter_by_request(stored_df, seasons, **request_params)


@dataclass(frozen=True)
class ExtractStore:
    """Extract storage. Writes overwrite only incoming partitions; reads scan only requested ones."""

    folder: Folder

    def store_player_stats(self, df: DataFrame, measure: str) -> None:
        """Write player season stats for the 'Base' or 'Advanced' measure."""
        self._players(measure).store(df)

    def store_team_stats(self, df: DataFrame) -> None:
        """Write team season stats."""
        self._teams().store(df)

    def store_game_logs(self, df: DataFrame, level: str) -> None:
        """Write player (level 'P') or team (level 'T') box scores."""
        self._logs(level).store(df)

    def player_stats(
        self,
        seasons: Sequence[str],
        per_mode: str = PER_GAME,
        season_type: str = PLAYOFFS,
        measure: str = "Base",
    ) -> DataFrame:
        """Read player season stats for the 'Base' or 'Advanced' measure."""
        return self._players(measure).load(
            seasons, per_mode=per_mode, season_type=season_type
        )

    def team_stats(
        self,
        seasons: Sequence[str],
        per_mode: str = PER_GAME,
        season_type: str = PLAYOFFS,
    ) -> DataFrame:
        """Read team season stats, converting NaN to null."""
        teams = self._teams().load(seasons, per_mode=per_mode, season_type=season_type)
        return nans_to_nulls(teams)

    def game_logs(
        self, seasons: Sequence[str], level: str = "P", season_type: str = PLAYOFFS
    ) -> DataFrame:
        """Read player (level 'P') or team (level 'T') box scores."""
        return self._logs(level).load(seasons, season_type=season_type)

    def _players(self, measure: str) -> _ExtractTable:
        return _ExtractTable(
            self.folder / "player_stats" / f"measure={measure}",
            SCHEMA_BY_MEASURE[measure],
        )

    def _teams(self) -> _ExtractTable:
        return _ExtractTable(self.folder / "team_stats", schemas.TEAM_SEASON_STATS)

    def _logs(self, level: str) -> _ExtractTable:
        return _ExtractTable(
            self.folder / "game_logs" / f"level={level}", SCHEMA_BY_LOG_LEVEL[level]
        )
