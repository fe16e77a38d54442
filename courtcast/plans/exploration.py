"""Exploratory analysis: profiling, correlations, sketches, nearest neighbors and clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import materialize, repartition_small_scan
from courtcast.functions.literals import array_literal
from courtcast.functions.metrics import METRICS, MODEL_FEATURES, efficiency_metrics
from courtcast.models.clustering import k_means
from courtcast.models.examples import build_playoff_examples
from courtcast.operators.columns import drop_incomplete_rows
from courtcast.operators.correlation import (
    compute_pearson_pairs,
    compute_spearman_pairs,
)
from courtcast.operators.distributions import compute_exact_stats, standardize
from courtcast.operators.features import build_playoff_features
from courtcast.operators.merge import merge_prefer_left
from courtcast.operators.neighbors import find_nearest_neighbors
from courtcast.operators.seasons import holdout_split, get_max_season
from courtcast.schemas import (
    ADVANCED_COLUMNS,
    BOX_COLUMNS,
    PLAYER_SEASON_KEY,
    PLAYOFFS,
    REGULAR_SEASON,
    TEAM_SEASON_KEY,
)
from courtcast.sources.tables import SourceTables, filter_per_game

RANKED_STATS = ("ast", "fga", "fta", "min", "plus_minus", "pts", "reb", "tov")
STYLE_FEATURES = (
    "three_point_rate",
    "free_throw_rate",
    "offensive_rebound_rate",
    "assist_turnover_ratio",
)
PERCENTILES = (5, 25, 50, 75, 95)

# Quantiles have a rank error of 1/1000. HLL sketches use 2^14 registers (0.8% standard error).
_QUANTILE_ACCURACY = 1000
_SKETCH_LG_CONFIG_K = 14


def stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's mean, exact median and standard deviation by season and playoff stage.

    A null season or stage marks a rollup over that dimension.
    """
    teams_df = build_playoff_features(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS), ["season"]
    )
    cube_df = repartition_small_scan(
        materialize(teams_df.filter(F.col("playoff_stage").isNotNull()))
    )
    dimensions = ["season", "playoff_stage"]
    for dimension in dimensions:
        cube_df = cube_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    unpivoted_df = cube_df.unpivot(dimensions, list(METRICS), "metric", "value")
    return compute_exact_stats(unpivoted_df, [*dimensions, "metric"], "value")


def player_stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the merged per-game and advanced player stats."""

    def deduplicate_with_counts(
        table: str, measure_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        df = filter_per_game(SourceTables(spark, data_dir).read(table), PLAYOFFS)
        return df.groupBy(*PLAYER_SEASON_KEY, *measure_cols).agg(
            F.count("*").alias(count_col)
        )

    # Duplicates would fan out in the join, so deduplicate first and weight rows by their counts.
    per_game_cols = ["age", *BOX_COLUMNS]
    merged_df = merge_prefer_left(
        deduplicate_with_counts("player_base_stats", per_game_cols, "n_base"),
        deduplicate_with_counts(
            "player_advanced_stats", ADVANCED_COLUMNS, "n_advanced"
        ),
        PLAYER_SEASON_KEY,
    )
    weight = F.col("n_base").cast("double") * F.col("n_advanced")
    return compute_pearson_pairs(merged_df, [*per_game_cols, *ADVANCED_COLUMNS], weight)


def game_log_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of eight box score stats over current, complete log rows."""
    return compute_spearman_pairs(
        SourceTables(spark, data_dir).current_lines(), RANKED_STATS
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each single-game metric by season in one pass."""
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])
    quantile_aggs = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in METRICS
    )
    return (
        SourceTables(spark, data_dir)
        .read("player_game_logs")
        .select("season", *efficiency_metrics())
        .groupBy("season")
        .agg(F.array(*quantile_aggs).alias("sketches"))
        .select("season", F.inline("sketches"))
        .select("*", F.posexplode("quantiles").alias("position", "quantile_value"))
        .withColumn("pct", F.get(array_literal(PERCENTILES, "int"), F.col("position")))
        .select("season", "metric", "pct", "n_values", "quantile_value")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players, teams and games in the game logs by season and season type.

    A null season or season type marks a rollup over that dimension. Each row is added to one HLL
    sketch per count, and the rollups merge those sketches.
    """
    id_cols_by_alias = {
        "n_players": "player_id",
        "n_teams": "team_id",
        "n_games": "game_id",
    }
    sketches_df = (
        SourceTables(spark, data_dir)
        .read("player_game_logs")
        .groupBy("season", "season_type")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(column), _SKETCH_LG_CONFIG_K).alias(name)
                for name, column in id_cols_by_alias.items()
            ),
        )
    )
    return sketches_df.cube("season", "season_type").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_cols_by_alias
        ),
    )


def similar_team_seasons(
    spark: SparkSession, data_dir: str, n_neighbors: int = 5
) -> DataFrame:
    """Find the nearest historical neighbors of the latest playoff teams by standardized features."""
    examples_df = build_playoff_examples(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    teams_df = examples_df.select(*TEAM_SEASON_KEY, "actual", *MODEL_FEATURES)
    scaled_df = materialize(
        standardize(teams_df, MODEL_FEATURES).fillna(0.0, list(MODEL_FEATURES))
    )
    historical_df, latest_df = holdout_split(scaled_df, get_max_season(scaled_df))
    return find_nearest_neighbors(
        latest_df, historical_df, MODEL_FEATURES, TEAM_SEASON_KEY, n_neighbors
    ).select(
        *TEAM_SEASON_KEY,
        "place",
        F.col("neighbor.team_id").alias("neighbor_team_id"),
        F.col("neighbor.season").alias("neighbor_season"),
        "distance",
        F.col("neighbor.actual").alias("neighbor_deep_run"),
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster regular-season teams with k-means on style features standardized per season."""
    teams_df = SourceTables(spark, data_dir).current_team_seasons(REGULAR_SEASON)
    features_df = drop_incomplete_rows(
        teams_df.select(*TEAM_SEASON_KEY, *efficiency_metrics(STYLE_FEATURES))
    )
    scaled_df = standardize(features_df, STYLE_FEATURES, ["season"]).fillna(
        0.0, list(STYLE_FEATURES)
    )
    return k_means(scaled_df, TEAM_SEASON_KEY, STYLE_FEATURES, n_clusters)
