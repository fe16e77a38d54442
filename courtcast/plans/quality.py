"""Data quality checks on the inputs to labels, features and forecasts."""

from collections.abc import Iterable
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently
from courtcast.functions.metrics import METRICS, MODEL_FEATURES, efficiency_metrics
from courtcast.functions.numeric import finite, round_for_comparison
from courtcast.functions.stages import STAGES, playoff_stage
from courtcast.functions.text import concat_matching_names
from courtcast.operators.columns import union_by_name, append_null_row
from courtcast.operators.distributions import compare_samples, profile_numeric_columns
from courtcast.operators.features import build_playoff_features
from courtcast.operators.seasons import in_season, get_max_season
from courtcast.schemas import (
    BOX_COLUMNS,
    BOX_COUNTS,
    PLAYER_SEASON_KEY,
    PLAYOFFS,
    TEAM_GAME_KEY,
    TEAM_IDENTIFIERS,
    TEAM_PHASE_KEY,
)
from courtcast.sources.tables import SourceTables, filter_per_game
from courtcast.sources.workspace import Workspace

# Pairs of box score columns in which the first must not exceed the second.
_SHOT_LIMITS = (
    ("fgm", "fga"),
    ("fg3m", "fg3a"),
    ("ftm", "fta"),
    ("fg3m", "fgm"),
    ("fg3a", "fga"),
)
_RECONCILED_STATS = ("pts", "fga", "reb", "ast", "tov")
# Published averages are rounded to one decimal.
_POINTS_TOLERANCE = 0.051
# Number of teams that finish at each stage of a 16-team bracket.
_EXPECTED_TEAMS_BY_STAGE = dict(zip(STAGES, (8, 4, 2, 1, 1)))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def box_score_violations() -> Column:
    """Return the comma-separated validation rules a row violates, or an empty string if valid."""
    return concat_matching_names(
        {
            "missing": _any_of(
                F.col(name).isNull() for name in ("game_date", *BOX_COLUMNS)
            ),
            "result": F.col("wl").isNull() | ~F.col("wl").isin("W", "L"),
            "negative": F.least(*BOX_COUNTS) < 0,
            "shots": _any_of(
                F.col(stat) > F.col(limit) for stat, limit in _SHOT_LIMITS
            ),
            "rebounds": F.col("reb") != F.col("oreb").cast("double") + F.col("dreb"),
            "points": F.col("pts") != 2.0 * F.col("fgm") + F.col("fg3m") + F.col("ftm"),
        }
    )


def validate_player_game_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid player game logs, quarantine invalid ones and return their rejection reasons."""
    workspace = Workspace(spark, output_dir)
    table_name = "player_game_logs"
    game_logs = (
        SourceTables(spark, data_dir)
        .read(table_name)
        .withColumn("reasons", box_score_violations())
    )
    is_valid = F.col("reasons") == ""
    _, invalid_df = run_concurrently(
        spark,
        [
            partial(
                workspace.processed.write,
                table_name,
                game_logs.filter(is_valid).drop("reasons"),
            ),
            partial(
                workspace.quarantine.write, table_name, game_logs.filter(~is_valid)
            ),
        ],
    )
    return invalid_df.select("game_id", "team_id", "player_id", "fetched_at", "reasons")


def incomplete_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report playoff rows dropped from modeling, their null columns and whether they were usable."""
    playoffs = SourceTables(spark, data_dir).team_seasons(PLAYOFFS)
    features_df = build_playoff_features(playoffs, [*TEAM_IDENTIFIERS, "fetched_at"])
    null_checks = {
        name: F.col(name).isNull() for name in ("team_name", "playoff_stage", *METRICS)
    }
    is_missing_required = _any_of(
        null_checks[name] for name in ("playoff_stage", *MODEL_FEATURES)
    )
    return features_df.filter(_any_of(null_checks.values())).select(
        "team_id",
        "season",
        "fetched_at",
        concat_matching_names(null_checks).alias("missing_columns"),
        (~is_missing_required).alias("model_could_use"),
    )


def player_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player keys that are unmatched or fan out when joining per-game and advanced stats."""
    tables = SourceTables(spark, data_dir)
    keys_df = union_by_name(
        filter_per_game(tables.read(name), PLAYOFFS).select(
            *PLAYER_SEASON_KEY, F.lit(is_base).alias("base")
        )
        for name, is_base in (
            ("player_base_stats", True),
            ("player_advanced_stats", False),
        )
    )
    n_base = F.count_if("base")
    n_advanced = F.count_if(~F.col("base"))
    problem = (
        F.when(n_advanced == 0, "base_only")
        .when(n_base == 0, "advanced_only")
        .otherwise("multiplied")
    )
    return (
        keys_df.groupBy(*PLAYER_SEASON_KEY)
        .agg(
            n_base.alias("n_base"),
            n_advanced.alias("n_advanced"),
            (n_base * n_advanced).alias("n_merged"),
            problem.alias("problem"),
        )
        .filter(F.col("n_merged") != 1)
    )


def reconcile_player_and_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the games and statistics where player totals do not match the team box score."""
    tables = SourceTables(spark, data_dir)
    player_totals = (
        tables.current_lines()
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.zeroifnull(F.sum(name)).alias(f"total_{name}")
                for name in _RECONCILED_STATS
            ),
        )
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("stat"),
            "n_lines",
            F.col(f"total_{name}").alias("player_total"),
            F.col(name).alias("team_value"),
        )
        for name in _RECONCILED_STATS
    )
    return (
        player_totals.join(tables.current_team_games(), list(TEAM_GAME_KEY), "left")
        .select("game_id", "team_id", F.inline(F.array(*comparisons)))
        .filter(~F.col("player_total").eqNullSafe(F.col("team_value")))
    )


def reconcile_season_stats_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's games, wins and average points from game logs with published stats."""
    tables = SourceTables(spark, data_dir)
    log_stats = (
        tables.current_team_games()
        .groupBy(*TEAM_PHASE_KEY)
        .agg(
            F.count("*").alias("log_gp"),
            F.count_if(F.col("wl") == "W").alias("log_w"),
            F.avg("pts").alias("log_pts"),
        )
    )
    published_stats = tables.current_team_seasons().select(
        *TEAM_PHASE_KEY, "gp", "w", finite("pts").alias("pts")
    )
    is_match = (
        (F.col("gp") == F.col("log_gp"))
        & (F.col("w") == F.col("log_w"))
        & (F.abs(F.col("pts") - F.col("log_pts")) <= _POINTS_TOLERANCE)
    )
    joined_df = log_stats.join(published_stats, list(TEAM_PHASE_KEY), "left")
    return joined_df.withColumn("agrees", F.coalesce(is_match, F.lit(False)))


def bracket_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teams per stage in each league season and check that they form a valid bracket."""
    stage = F.col("playoff_stage")
    stage_counts = {name: F.count_if(stage == name) for name in STAGES}
    n_unlabelled = F.count_if(stage.isNull())
    is_valid = reduce(
        and_,
        (stage_counts[name] == n for name, n in _EXPECTED_TEAMS_BY_STAGE.items()),
        n_unlabelled == 0,
    )
    return (
        SourceTables(spark, data_dir)
        .current_team_seasons(PLAYOFFS)
        .select("league_id", "season", playoff_stage())
        .groupBy("league_id", "season")
        .agg(
            *(
                stage_counts[name].alias("n_" + name.lower().replace(" ", "_"))
                for name in STAGES
            ),
            n_unlabelled.alias("n_unlabelled"),
            is_valid.alias("is_valid"),
        )
    )


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, range and spread of every numeric player game log column, by season."""
    game_logs = spark.read.parquet(
        SourceTables(spark, data_dir).path("player_game_logs")
    )
    return profile_numeric_columns(game_logs, ["season"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the latest playoffs and all earlier playoffs."""
    tables = SourceTables(spark, data_dir)
    is_latest = in_season(get_max_season(tables.team_seasons(PLAYOFFS)))
    teams = tables.current_team_seasons(PLAYOFFS)
    feature_values = (
        append_null_row(teams.select("season", *efficiency_metrics(MODEL_FEATURES)))
        .unpivot("season", list(MODEL_FEATURES), "feature", "value")
        .withColumn("value", round_for_comparison("value"))
    )
    return compare_samples(feature_values, ["feature"], "value", is_latest).toDF(
        "feature", "n_latest", "n_earlier", "mean_latest", "mean_earlier", "ks_distance"
    )
