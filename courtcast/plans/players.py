"""Features from player box scores and player season statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.metrics import (
    METRIC_INPUTS,
    effective_field_goal_pct,
    efficiency_metrics,
)
from courtcast.functions.numeric import finite, weighted_mean
from courtcast.functions.stages import stage_if_playoffs
from courtcast.operators.merge import drop_overlapping_columns
from courtcast.operators.ordered import (
    with_trailing_aggregates,
    apply_skew_aware_window,
)
from courtcast.operators.ranking import top_n_per_group, latest_per_key
from courtcast.operators.skew import MAX_GROUP_ROWS
from courtcast.schemas import (
    PLAYER_SEASON_KEY,
    PLAYOFFS,
    TEAM_PHASE_KEY,
    TEAM_SEASON_KEY,
)
from courtcast.sources.parquet import store_for_reuse
from courtcast.sources.tables import SourceTables, filter_per_game

PLAYERS_ON_COURT = 5
# These stats accrue to every player on court, so the player total is five times the team value.
_ON_COURT_STATS = ("min", "plus_minus")
_NUM_SALTS = 256


def _read_playoff_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        SourceTables(spark, data_dir)
        .current_lines()
        .filter(F.col("season_type") == PLAYOFFS)
    )


def team_features_from_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each team's stage and metrics from player game logs, for when no season table exists.

    A game counts as a win if more of the team's player rows record a win than a loss.
    """
    is_win = F.count_if(F.col("wl") == "W") > F.count_if(F.col("wl") == "L")
    games = (
        SourceTables(spark, data_dir)
        .current_lines()
        .groupBy(*TEAM_PHASE_KEY, "game_id")
        .agg(is_win.alias("won"), *(F.sum(name).alias(name) for name in METRIC_INPUTS))
    )

    def per_game_average(name: str) -> Column:
        average = F.sum(name) / F.count("*")
        return average / PLAYERS_ON_COURT if name in _ON_COURT_STATS else average

    teams = games.groupBy(*TEAM_PHASE_KEY).agg(
        F.count_if("won").alias("w"),
        *(per_game_average(name).alias(name) for name in METRIC_INPUTS),
    )
    return teams.select(
        *TEAM_PHASE_KEY, stage_if_playoffs(), *efficiency_metrics(statistic=F.col)
    )


def player_career_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine efficiency metrics from each player's career playoff averages.

    ``player_name`` is the most recently fetched non-null name.
    """
    player_seasons = (
        _read_playoff_player_logs(spark, data_dir)
        .groupBy("player_id", "team_id", "season", "player_name")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("n_lines"),
            *(F.sum(name).alias(name) for name in METRIC_INPUTS),
            *(F.count(name).alias(f"n_{name}") for name in METRIC_INPUTS),
        )
    )
    fetched_at_desc = F.lit("1970-01-01").cast("timestamp_ntz") - F.col(
        "last_fetched_at"
    )
    name_sort_key = F.when(
        F.col("player_name").isNotNull(), F.struct(fetched_at_desc, "player_name")
    )
    return player_seasons.groupBy("player_id").agg(
        F.min_by("player_name", name_sort_key).alias("player_name"),
        F.sum("n_lines").alias("n_lines"),
        F.size(F.collect_set("season")).cast("bigint").alias("n_seasons"),
        F.count_distinct("team_id").alias("n_teams"),
        *efficiency_metrics(
            statistic=lambda name: F.try_divide(F.sum(name), F.sum(f"n_{name}"))
        ),
    )


def player_rolling_form(
    spark: SparkSession,
    data_dir: str,
    window_size: int = 5,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute rolling points, plus-minus and eFG% over each player's prior ``window_size`` games.

    The window excludes the current row, so the features can predict that game without leakage.
    """
    tables = SourceTables(spark, data_dir)
    id_columns = ["player_id", "game_id", "team_id", "game_date"]
    has_shooting = (
        F.col("fgm").isNotNull() & F.col("fg3m").isNotNull() & F.col("fga").isNotNull()
    )
    shooting_columns = ("fgm", "fg3m", "fga")
    game_logs = (
        tables.current_lines()
        .filter(F.col("game_date").isNotNull())
        .select(
            *id_columns,
            "pts",
            "plus_minus",
            *(
                F.when(has_shooting, F.col(name)).alias(name)
                for name in shooting_columns
            ),
        )
    )
    aggregates = {
        "n_prior": F.count("*"),
        "prior_pts": F.avg("pts"),
        "prior_plus_minus": F.avg("plus_minus"),
        **{f"prior_{name}": F.sum(name) for name in shooting_columns},
    }

    def add_rolling_stats(df: DataFrame, sliced: bool) -> DataFrame:
        order_by = ["game_date", "game_id", "team_id"]
        return with_trailing_aggregates(
            df, ["player_id"], order_by, window_size, aggregates, sliced
        )

    efg_pct = effective_field_goal_pct(
        *(F.col(f"prior_{name}") for name in shooting_columns)
    )
    raw_logs = tables.read("player_game_logs")
    return apply_skew_aware_window(
        game_logs, ["player_id"], add_rolling_stats, max_group_rows, raw_logs
    ).select(
        *id_columns,
        F.col("n_prior").cast("int"),
        "prior_pts",
        "prior_plus_minus",
        efg_pct.alias("prior_effective_field_goal_pct"),
    )


def prior_playoff_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each playoff roster's experience, measured in playoff games from earlier seasons."""
    # A single player id can appear on every roster, so salt the key by team to avoid skew.
    salted_key = ["player_id", "season", "salt"]
    player_seasons = (
        _read_playoff_player_logs(spark, data_dir)
        .groupBy(*PLAYER_SEASON_KEY)
        .count()
        .withColumn(
            "debut", F.min("season").over(Window.partitionBy("player_id", "team_id"))
        )
        .withColumn("salt", F.pmod(F.xxhash64("team_id"), F.lit(_NUM_SALTS)))
    )
    player_seasons = store_for_reuse(player_seasons)
    career_window = Window.partitionBy("player_id").orderBy("season")
    season_window = career_window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_games = F.sum("lines").over(career_window) - F.sum("lines").over(
        season_window
    )
    experience = (
        player_seasons.groupBy(*salted_key)
        .agg(F.sum("count").alias("lines"))
        .select(*salted_key, prior_games.alias("experience"))
    )
    # The exact median keeps one counter per distinct value. With n game log rows, there are fewer
    # than sqrt(2n) distinct experience counts.
    return (
        player_seasons.join(experience, salted_key)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("n_players"),
            F.count_if(F.col("experience") > 0).alias("n_veterans"),
            F.count_if(F.col("debut") < F.col("season")).alias("n_returning"),
            F.median("experience").alias("median_experience"),
        )
    )


def roster_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playoff roster's minutes-weighted age and ratings, and top-three minutes share."""
    tables = SourceTables(spark, data_dir)
    player_key = list(PLAYER_SEASON_KEY)
    team_key = list(TEAM_SEASON_KEY)
    base, advanced = (
        latest_per_key(filter_per_game(tables.read(name), PLAYOFFS), player_key)
        for name in ("player_base_stats", "player_advanced_stats")
    )
    minutes = F.col("minutes")
    players = (
        base.join(drop_overlapping_columns(advanced, base, player_key), player_key)
        .withColumn("minutes", finite(F.col("gp") * F.col("min")))
        .filter(minutes > 0)
    )
    stat_columns = ("age", "net_rating", "ts_pct")
    players = materialize(players.select(*team_key, minutes, *stat_columns))
    rosters = players.groupBy(*team_key).agg(
        F.count("*").alias("n_players"),
        *(
            weighted_mean(finite(name), minutes).alias(f"weighted_{name}")
            for name in stat_columns
        ),
        F.sum(minutes).alias("all_minutes"),
    )
    top_players = top_n_per_group(players, team_key, [minutes.desc()], 3)
    return (
        rosters.join(
            top_players.groupBy(*team_key).agg(F.sum(minutes).alias("top_minutes")),
            team_key,
        )
        .withColumn("top_three_share", F.col("top_minutes") / F.col("all_minutes"))
        .drop("top_minutes", "all_minutes")
    )
