"""Simple baselines that the random forest model is expected to outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.literals import bigint
from courtcast.functions.metrics import METRICS, MODEL_FEATURES, efficiency_metrics
from courtcast.functions.numeric import finite, round_for_comparison
from courtcast.functions.stages import playoff_stage
from courtcast.models.examples import (
    compute_baseline_scores,
    label_complete_rows,
    build_playoff_examples,
)
from courtcast.models.forest import count_classes
from courtcast.models.linear import compute_odds_ratios
from courtcast.operators.bootstrap import auc_interval
from courtcast.operators.columns import (
    create_literal_df,
    union_by_name,
    append_null_row,
)
from courtcast.operators.ordered import with_row_numbers
from courtcast.operators.ranking import team_ranking_order, top_n_per_group
from courtcast.operators.roc import roc_auc, compute_roc_points
from courtcast.operators.seasons import (
    holdout_split,
    in_season,
    get_max_season,
    get_target_season,
)
from courtcast.plans.features import regular_beside_playoff_features
from courtcast.schemas import (
    PLAYOFFS,
    REGULAR_SEASON,
    TEAM_IDENTIFIERS,
    TEAM_SEASON_KEY,
)
from courtcast.sources.tables import SourceTables

CONFERENCE_FINALISTS = 4


def season_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of playoff point differential as a deep-run predictor, by season."""
    return roc_auc(
        compute_baseline_scores(SourceTables(spark, data_dir).team_seasons(PLAYOFFS)),
        ["season"],
    )


def auc_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 500
) -> DataFrame:
    """Compute each season's point differential ROC-AUC with a 95% bootstrap confidence interval."""
    teams_df = compute_baseline_scores(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    return auc_interval(teams_df, ["season"], resamples=resamples)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives and precision at each playoff point differential threshold."""
    return compute_roc_points(
        compute_baseline_scores(SourceTables(spark, data_dir).team_seasons(PLAYOFFS))
    )


def top_contenders(
    spark: SparkSession, data_dir: str, count: int = CONFERENCE_FINALISTS
) -> DataFrame:
    """Return the top playoff teams by point differential per league season, with their outcomes."""
    teams_df = compute_baseline_scores(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    top_teams_df = top_n_per_group(
        teams_df, ["league_id", "season"], team_ranking_order("score"), count
    )
    return top_teams_df.select(
        "league_id", "season", "place", "team_id", "team_name", "score", "actual"
    )


def actual_deep_run_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest season's playoff teams by point differential and return the deep-run teams."""
    teams_df = compute_baseline_scores(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    latest_df = teams_df.filter(in_season(get_target_season(teams_df))).drop(
        "league_id", "playoff_stage"
    )
    return (
        with_row_numbers(latest_df, [], team_ranking_order("score"))
        .filter(F.col("actual") == 1)
        .select(
            "place", *TEAM_IDENTIFIERS, "score", F.col("n_places").alias("n_ranked")
        )
    )


def top_four_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deep-run rate of each league's top four playoff teams, by season.

    Teams are ranked by regular-season point differential.
    """
    tables = SourceTables(spark, data_dir)
    league_season_key = ["league_id", "season"]
    playoffs_df = tables.current_team_seasons(PLAYOFFS).select(
        "league_id", *TEAM_IDENTIFIERS, playoff_stage()
    )
    regular_df = tables.current_team_seasons(REGULAR_SEASON).select(
        *TEAM_SEASON_KEY, finite("plus_minus").alias("score")
    )
    joined_df = playoffs_df.join(regular_df, list(TEAM_SEASON_KEY))
    candidates_df = materialize(
        label_complete_rows(joined_df, ["playoff_stage", "score"])
    )
    league_hits_df = (
        top_n_per_group(
            candidates_df,
            league_season_key,
            team_ranking_order("score"),
            CONFERENCE_FINALISTS,
        )
        .groupBy(*league_season_key)
        .agg(F.count("*").alias("picked"), F.sum("actual").alias("hits"))
    )
    return (
        union_by_name([league_hits_df, candidates_df.select("season", "actual")])
        .groupBy("season")
        .agg(
            F.count("picked").alias("n_leagues"),
            F.sum("picked").alias("n_picked"),
            F.sum("actual").alias("n_positive"),
            F.sum("hits").alias("n_hits"),
            (F.sum("hits") / F.sum("picked")).alias("hit_rate"),
            F.count_if(F.col("hits") == CONFERENCE_FINALISTS).alias(
                "n_perfect_leagues"
            ),
        )
    )


def metric_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's univariate deep-run ROC-AUC on regular-season and playoff values.

    A much higher playoff AUC indicates target leakage: the same games determine the label.
    """
    teams_df = label_complete_rows(
        regular_beside_playoff_features(spark, data_dir), ["playoff_stage"]
    )
    prefixes = {REGULAR_SEASON: "reg_", PLAYOFFS: ""}
    score_structs = (
        F.struct(
            F.lit(season_type).alias("season_type"),
            F.lit(name).alias("metric"),
            round_for_comparison(prefix + name).alias("score"),
        )
        for season_type, prefix in prefixes.items()
        for name in METRICS
    )
    scores_df = append_null_row(teams_df).select(
        "actual", F.inline(F.array(*score_structs))
    )
    return roc_auc(scores_df, ["season_type", "metric"])


def approx_game_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's ROC-AUC for classifying a player's games as wins or losses.

    Single-game metrics are ratios of small counts and have low cardinality, so an exact histogram
    is as cheap as an approximate sketch.
    """
    game_logs_df = (
        SourceTables(spark, data_dir)
        .read("player_game_logs")
        .filter(F.col("wl").isin("W", "L"))
    )
    win_label = (F.col("wl") == "W").cast("int").alias("actual")
    metrics_df = append_null_row(game_logs_df.select(win_label, *efficiency_metrics()))
    return roc_auc(
        metrics_df.unpivot("actual", list(METRICS), "metric", "score"), ["metric"]
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deep-run odds ratios per standard deviation of each feature on earlier seasons."""
    examples_df = build_playoff_examples(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    examples_df = materialize(examples_df.select("season", "actual", *MODEL_FEATURES))
    train_df, _ = holdout_split(examples_df, get_max_season(examples_df))
    class_counts = count_classes(train_df)
    odds_ratios = compute_odds_ratios(train_df, class_counts)
    terms_df = create_literal_df(
        spark, "term string, odds_ratio double", odds_ratios.items()
    )
    return terms_df.withColumn("n_train", bigint(sum(class_counts.values())))
