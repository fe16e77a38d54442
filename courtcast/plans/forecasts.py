"""Playoff forecasts for the teams of the latest season."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently, materialize
from courtcast.functions.literals import array_literal
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.functions.stages import STAGES
from courtcast.models.examples import (
    build_forecast_examples,
    label_complete_rows,
    build_playoff_examples,
    build_regular_season_examples,
)
from courtcast.models.forest import (
    ForestSettings,
    balanced_class_weights,
    count_classes,
    score,
    lookup_class_weight,
    with_class_probabilities,
)
from courtcast.models.holdout import fit_for_latest_season, split_latest_season
from courtcast.models.league_forests import forecast_each_league
from courtcast.operators.features import build_playoff_features, build_regular_features
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.ranking import team_ranking_order
from courtcast.operators.roc import roc_auc
from courtcast.operators.seasons import (
    in_season,
    mark_auxiliary_rows,
    get_target_season,
)
from courtcast.operators.skew import MAX_GROUP_ROWS
from courtcast.plans.baselines import CONFERENCE_FINALISTS
from courtcast.schemas import (
    PLAYOFFS,
    REGULAR_SEASON,
    TEAM_IDENTIFIERS,
    TEAM_SEASON_KEY,
    TEAM_SEASON_STATS,
    select_fields,
)
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

LATEST_SCORES = "latest_season_scores"
LATEST_SCORES_SCHEMA = (
    select_fields(TEAM_SEASON_STATS, TEAM_IDENTIFIERS)
    .add("predicted_probability", "double")
    .add("actual", "integer")
)


def rank_predictions(scores: DataFrame) -> DataFrame:
    """Sort by predicted probability, descending, breaking ties by team name."""
    return scores.orderBy(*team_ranking_order("predicted_probability"))


def build_forecast_reports(scores: DataFrame) -> dict[str, DataFrame]:
    """Return the reports keyed by name: full ranking, top four, actual deep runs and ROC-AUC."""
    columns = ["team_name", "predicted_probability", "actual"]
    deep_runs = scores.filter(F.col("actual") == 1)
    return {
        "latest_season_predictions": rank_predictions(scores).select(*columns),
        "top_contenders": rank_predictions(scores)
        .limit(CONFERENCE_FINALISTS)
        .select(*columns),
        "actual_deep_runs": rank_predictions(deep_runs).select(*columns),
        "roc_auc": roc_auc(scores, ["season"], "predicted_probability"),
    }


def write_forecast(
    examples: DataFrame,
    workspace: Workspace,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Forecast the latest season of ``examples``, write scores and reports, and return the scores."""
    forest, test_df = fit_for_latest_season(examples, settings)
    predictions = score(forest, test_df).select(*LATEST_SCORES_SCHEMA.names)
    scores = workspace.scores.write(LATEST_SCORES, predictions)
    reports = build_forecast_reports(scores).items()
    run_concurrently(
        workspace.spark,
        (partial(workspace.reports.write, *report) for report in reports),
    )
    return scores


def forecast_latest_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank the latest playoff teams by their probability of a deep run.

    The random forest is trained on earlier playoffs and the latest regular season. Teams are scored
    on their playoff games, which also determine the label (target leakage). Use
    ``forecast_from_regular_season`` for a forecast based only on pre-playoff data.
    """
    examples = build_forecast_examples(SourceTables(spark, data_dir))
    return rank_predictions(
        write_forecast(examples, Workspace(spark, output_dir), settings)
    )


def holdout_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples used by ``forecast_latest_season`` with label, split and class weight."""
    examples = materialize(build_forecast_examples(SourceTables(spark, data_dir)))
    is_holdout = in_season(get_target_season(examples))
    weights = balanced_class_weights(count_classes(examples.filter(~is_holdout)))
    return examples.select(
        *TEAM_IDENTIFIERS,
        "playoff_stage",
        *MODEL_FEATURES,
        F.col("actual").alias("deep_playoff_run"),
        F.when(is_holdout, "test").otherwise("train").alias("split"),
        F.when(~is_holdout, lookup_class_weight("actual", weights)).alias(
            "class_weight"
        ),
    )


def forecast_from_regular_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each team's probability of a deep run using only pre-playoff data.

    ``actual`` is null for leagues whose playoffs have not been played yet.
    """
    examples = materialize(build_regular_season_examples(SourceTables(spark, data_dir)))
    scores = score(*fit_for_latest_season(examples, settings)).select(
        "team_id", "team_name", "league_id", "season", "predicted_probability", "actual"
    )
    # A sort reads its input twice, so checkpoint first to avoid scoring twice.
    ranking = rank_predictions(materialize(scores))
    return Workspace(spark, output_dir).scores.write(
        "regular_season_predictions", ranking
    )


def _flag_latest_league_season(df: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true for rows in their league's latest season."""
    latest_seasons = df.groupBy("league_id").agg(F.max("season").alias("_latest"))
    return df.join(broadcast_if_small(latest_seasons), "league_id").select(
        *df.columns, (F.col("season") == F.col("_latest")).alias("is_latest")
    )


def league_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Forecast like ``forecast_latest_season``, but train a separate random forest per league."""
    tables = SourceTables(spark, data_dir)
    id_columns = ["league_id", *TEAM_IDENTIFIERS]
    playoffs = label_complete_rows(
        build_playoff_features(tables.team_seasons(PLAYOFFS), id_columns)
    )
    regular = _flag_latest_league_season(tables.team_seasons(REGULAR_SEASON)).filter(
        "is_latest"
    )
    auxiliary = label_complete_rows(
        mark_auxiliary_rows(build_regular_features(regular, id_columns))
    )
    examples = (
        _flag_latest_league_season(playoffs)
        .withColumnRenamed("is_latest", "held_out")
        .unionByName(auxiliary.withColumn("held_out", F.lit(False)))
    )
    return forecast_each_league(examples, settings, max_group_rows)


def predict_playoff_stage(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict the probability of each of the five stages for every team in the latest playoffs."""
    stages = array_literal(STAGES)
    stage_index = (F.array_position(stages, F.col("playoff_stage")) - 1).alias(
        "stage_no"
    )
    examples = build_playoff_examples(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    labeled_df = materialize(
        examples.select(*TEAM_SEASON_KEY, stage_index, *MODEL_FEATURES)
    )
    holdout = split_latest_season(labeled_df, "stage_no")
    forest = holdout.training_set(n_classes=len(STAGES)).fit(settings)
    return (
        with_class_probabilities(forest, holdout.test)
        .select(
            "*",
            F.posexplode_outer("probabilities").alias(
                "position", "predicted_probability"
            ),
        )
        .select(
            *TEAM_SEASON_KEY,
            F.get(stages, F.col("position")).alias("playoff_stage"),
            "predicted_probability",
            (F.col("position") == F.col("stage_no")).alias("is_actual"),
        )
    )
