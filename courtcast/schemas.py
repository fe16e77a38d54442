"""Constants, key columns and schemas for the source tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAYOFFS = "Playoffs"
REGULAR_SEASON = "Regular Season"
PER_GAME = "PerGame"
TOTALS = "Totals"

# The ten seasons collected by default: '2015-16' to '2024-25'.
SEASONS = tuple(f"{year}-{(year + 1) % 100:02d}" for year in range(2015, 2025))

TEAM_IDENTIFIERS = ("team_id", "team_name", "season")
TEAM_SEASON_KEY = ("team_id", "season")
TEAM_PHASE_KEY = ("team_id", "season", "season_type")
PLAYER_SEASON_KEY = ("player_id", "team_id", "season")
TEAM_GAME_KEY = ("team_id", "game_id")
PLAYER_GAME_KEY = ("player_id", "team_id", "game_id")

BOX_COUNTS = tuple(
    "min fgm fga fg3m fg3a ftm fta oreb dreb reb ast tov stl blk pf pts".split()
)
BOX_COLUMNS = (*BOX_COUNTS, "plus_minus")
ADVANCED_COLUMNS = tuple(
    "off_rating def_rating net_rating ast_pct reb_pct ts_pct usg_pct pace".split()
)
TEAM_AVERAGES = tuple(
    "w_pct min fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb "
    "ast tov stl blk blka pf pfd pts plus_minus".split()
)


def _make_fields(data_type: type[DataType], *names: str) -> list[StructField]:
    return [StructField(name, data_type()) for name in names]


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


_TEAM_FIELDS = _make_fields(LongType, "team_id") + _make_fields(StringType, "team_name")
_PLAYER_FIELDS = (
    _make_fields(LongType, "player_id")
    + _make_fields(StringType, "player_name")
    + _make_fields(LongType, "team_id")
)
_WIN_LOSS_FIELDS = _make_fields(LongType, "gp", "w", "l")
_ROSTER_FIELDS = (
    _PLAYER_FIELDS
    + _make_fields(StringType, "team_abbreviation")
    + _make_fields(LongType, "age")
    + _WIN_LOSS_FIELDS
)
_GAME_FIELDS = _make_fields(StringType, "game_id") + _make_fields(DateType, "game_date")
_BOX_SCORE_FIELDS = _make_fields(StringType, "wl") + _make_fields(
    LongType, *BOX_COLUMNS
)
_FETCH_FIELDS = _make_fields(LongType, "league_id") + _make_fields(
    TimestampNTZType, "fetched_at"
)
_LOG_REQUEST_FIELDS = _make_fields(StringType, "season", "season_type")
_SEASON_REQUEST_FIELDS = _LOG_REQUEST_FIELDS + _make_fields(StringType, "per_mode")

# Per-team fields returned by the stats API, excluding ranks and request parameters.
TEAM_STATISTICS = StructType(
    _TEAM_FIELDS + _WIN_LOSS_FIELDS + _make_fields(DoubleType, *TEAM_AVERAGES)
)

TEAM_SEASON_STATS = StructType(
    TEAM_STATISTICS.fields
    + _make_fields(LongType, "w_rank", "pts_rank", "plus_minus_rank")
    + _SEASON_REQUEST_FIELDS
    + _FETCH_FIELDS
)
PLAYER_BASE_STATS = StructType(
    _ROSTER_FIELDS
    + _make_fields(DoubleType, *BOX_COLUMNS)
    + _make_fields(LongType, "gp_rank", "pts_rank")
    + _SEASON_REQUEST_FIELDS
    + _FETCH_FIELDS
)
PLAYER_ADVANCED_STATS = StructType(
    _ROSTER_FIELDS
    + _make_fields(DoubleType, "min", *ADVANCED_COLUMNS, "fgm", "fga")
    + _make_fields(LongType, "gp_rank", "net_rating_rank")
    + _SEASON_REQUEST_FIELDS
    + _FETCH_FIELDS
)
TEAM_GAME_LOGS = StructType(
    _TEAM_FIELDS
    + _GAME_FIELDS
    + _make_fields(StringType, "matchup")
    + _BOX_SCORE_FIELDS
    + _LOG_REQUEST_FIELDS
    + _FETCH_FIELDS
)
PLAYER_GAME_LOGS = StructType(
    _PLAYER_FIELDS
    + _GAME_FIELDS
    + _BOX_SCORE_FIELDS
    + _LOG_REQUEST_FIELDS
    + _FETCH_FIELDS
)
STAT_RESPONSES = StructType(
    _make_fields(LongType, "response_id", "league_id")
    + _SEASON_REQUEST_FIELDS
    + _make_fields(LongType, "attempt", "http_status")
    + _make_fields(TimestampNTZType, "fetched_at")
    + _make_fields(StringType, "payload")
)
RAW_FILES = StructType(
    _make_fields(LongType, "file_id")
    + _make_fields(StringType, "file_name")
    + _make_fields(TimestampNTZType, "landed_at")
    + _make_fields(StringType, "file_text")
)

TABLE_SCHEMAS = {
    "team_season_stats": TEAM_SEASON_STATS,
    "player_base_stats": PLAYER_BASE_STATS,
    "player_advanced_stats": PLAYER_ADVANCED_STATS,
    "team_game_logs": TEAM_GAME_LOGS,
    "player_game_logs": PLAYER_GAME_LOGS,
    "stat_responses": STAT_RESPONSES,
    "raw_files": RAW_FILES,
}
