"""Features and ratings from team game logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.metrics import effective_field_goal_pct, estimate_possessions
from courtcast.operators.columns import drop_incomplete_rows
from courtcast.operators.elo import MAX_GAMES_PER_TASK, compute_elo_by_phase
from courtcast.operators.games import explode_team_perspectives, pair_teams
from courtcast.operators.ordered import with_running_totals, apply_skew_aware_window
from courtcast.operators.skew import MAX_GROUP_ROWS
from courtcast.operators.strength import (
    MAX_MATCHUPS_PER_TASK,
    compute_adjusted_strengths,
)
from courtcast.schemas import PLAYOFFS, REGULAR_SEASON, TEAM_PHASE_KEY, TEAM_SEASON_KEY
from courtcast.sources.tables import SourceTables

WINS_PER_SERIES = 4
AVERAGE_RATING = 100.0
LATE_GAMES = 10

_OPPONENT_STATS = ("pts", "fgm", "fga", "fg3m", "fta", "oreb", "tov")


def _pair_scored_games(team_games: DataFrame, game_key: Sequence[str]) -> DataFrame:
    """Pair the teams in each game, keeping games where both scores are non-null."""
    games = pair_teams(team_games, game_key, ["pts"])
    return games.filter(F.col("a.pts").isNotNull() & F.col("b.pts").isNotNull())


def playoff_series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playoff games into one row per series with its score, dates and winner."""
    playoffs = (
        SourceTables(spark, data_dir)
        .current_team_games()
        .filter(F.col("season_type") == PLAYOFFS)
    )
    games = pair_teams(
        playoffs, ["league_id", "season", "game_id"], ["wl", "game_date"]
    )
    wins_a, wins_b = (F.count_if(F.col(f"{side}.wl") == "W") for side in "ab")
    leader = F.when(wins_a > wins_b, F.col("team_a")).when(
        wins_b > wins_a, F.col("team_b")
    )
    return (
        games.withColumns({"team_a": F.col("a.team_id"), "team_b": F.col("b.team_id")})
        .groupBy("league_id", "season", "team_a", "team_b")
        .agg(
            F.count("*").alias("n_games"),
            wins_a.alias("wins_a"),
            wins_b.alias("wins_b"),
            F.when(F.greatest(wins_a, wins_b) >= WINS_PER_SERIES, leader).alias(
                "winner_id"
            ),
            F.min(F.least("a.game_date", "b.game_date")).alias("first_date"),
            F.max(F.greatest("a.game_date", "b.game_date")).alias("last_date"),
        )
    )


def defensive_rating_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points allowed per 100 possessions and opponent eFG%, by venue and overall."""
    return compute_defensive_splits(SourceTables(spark, data_dir).current_team_games())


def compute_defensive_splits(team_games: DataFrame) -> DataFrame:
    """Compute ``defensive_rating_splits`` from box scores with one row per team and game."""
    columns = ["season", "season_type", "matchup", *_OPPONENT_STATS]
    games = pair_teams(team_games, ["game_id"], columns)
    matchup = F.col("own.matchup")
    venue = F.when(matchup.contains(" vs. "), "home").when(
        matchup.contains(" @ "), "away"
    )
    opponent_stats = explode_team_perspectives(games).select(
        *(f"own.{name}" for name in TEAM_PHASE_KEY),
        *(
            F.col(f"opponent.{name}").cast("double").alias(name)
            for name in _OPPONENT_STATS
        ),
        F.explode(F.array(venue.otherwise("unknown"), F.lit("all"))).alias("venue"),
    )
    pts, fgm, fga, fg3m, fta, oreb, tov = map(F.sum, _OPPONENT_STATS)
    return (
        drop_incomplete_rows(opponent_stats, _OPPONENT_STATS)
        .groupBy(*TEAM_PHASE_KEY, "venue")
        .agg(
            F.count("*").alias("n_games"),
            F.try_divide(100 * pts, estimate_possessions(fga, oreb, tov, fta)).alias(
                "def_rating"
            ),
            effective_field_goal_pct(fgm, fg3m, fga).alias(
                "opponent_effective_field_goal_pct"
            ),
        )
    )


def late_season_momentum(
    spark: SparkSession,
    data_dir: str,
    late_games: int = LATE_GAMES,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute wins, margin and winning streak at the end of each team's regular season.

    ``momentum`` is the late-season average margin minus the full-season average margin.
    """
    tables = SourceTables(spark, data_dir)
    raw_logs = tables.read("team_game_logs")
    return compute_momentum(
        tables.current_team_games(), late_games, max_group_rows, sized_by=raw_logs
    )


def compute_momentum(
    team_games: DataFrame,
    late_games: int = LATE_GAMES,
    max_group_rows: int = MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``late_season_momentum`` from box scores with one row per team and game."""
    games = (
        team_games.filter(F.col("season_type") == REGULAR_SEASON)
        .dropna(subset=["game_date", "plus_minus"])
        .select(
            *TEAM_SEASON_KEY,
            "game_date",
            "game_id",
            "plus_minus",
            F.lit(1).alias("games"),
            (~F.col("wl").eqNullSafe("W")).cast("int").alias("non_wins"),
        )
    )

    def with_reverse_totals(df: DataFrame, sliced: bool) -> DataFrame:
        latest_first = [F.desc("game_date"), F.desc("game_id")]
        return with_running_totals(
            df, TEAM_SEASON_KEY, latest_first, ["games", "non_wins"], sliced
        )

    is_late = F.col("games_so_far") <= late_games
    late_margin = F.avg(F.when(is_late, F.col("plus_minus")))
    return (
        apply_skew_aware_window(
            games, TEAM_SEASON_KEY, with_reverse_totals, max_group_rows, sized_by
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(is_late & (F.col("non_wins") == 0)).alias("late_wins"),
            late_margin.alias("late_margin"),
            (late_margin - F.avg("plus_minus")).alias("momentum"),
            F.count_if(F.col("non_wins_so_far") == 0).alias("closing_streak"),
        )
    )


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, max_matchups: int = MAX_MATCHUPS_PER_TASK
) -> DataFrame:
    """Rate each team by its margin adjusted for strength of schedule; 100 is league average."""
    tables = SourceTables(spark, data_dir)
    games = _pair_scored_games(
        tables.current_team_games(), ["league_id", "season", "game_id"]
    )
    return compute_adjusted_strengths(
        games, max_matchups, tables.read("team_game_logs")
    ).select(
        "league_id",
        "season",
        "team_id",
        "n_games",
        (F.col("strength") + AVERAGE_RATING).alias("rating"),
        (F.col("schedule_strength") + AVERAGE_RATING).alias("schedule_rating"),
    )


def elo_ratings(
    spark: SparkSession, data_dir: str, max_games: int = MAX_GAMES_PER_TASK
) -> DataFrame:
    """Compute each team's Elo rating before and after every regular season and postseason."""
    tables = SourceTables(spark, data_dir)
    return compute_elo_ratings(
        tables.current_team_games(), max_games, sized_by=tables.read("team_game_logs")
    )


def compute_elo_ratings(
    team_games: DataFrame,
    max_games: int = MAX_GAMES_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``elo_ratings`` from box scores with one row per team and game."""
    game_key = ["game_id", "league_id", "season", "season_type", "game_date"]
    games = _pair_scored_games(team_games, game_key).filter(
        F.col("game_date").isNotNull()
    )
    return compute_elo_by_phase(
        games, max_games, team_games if sized_by is None else sized_by
    )
