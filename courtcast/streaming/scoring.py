"""Streaming inference on team statistics with a saved random forest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtcast.functions.metrics import (
    METRIC_INPUTS,
    MODEL_FEATURES,
    efficiency_metrics,
)
from courtcast.functions.numeric import finite
from courtcast.models.examples import build_playoff_examples
from courtcast.models.forest import (
    Forest,
    ForestSettings,
    TrainingSet,
    load_forest,
    save_forest,
    score,
)
from courtcast.operators.seasons import in_season, get_max_season
from courtcast.schemas import PLAYOFFS
from courtcast.sources.folders import Folder
from courtcast.sources.tables import SourceTables, filter_per_game
from courtcast.sources.workspace import Workspace
from courtcast.streaming.replay import DEFAULT_DELIVERIES, replay_tables

_ID_COLUMNS = ("team_id", "season", "fetched_at")


def score_team_stats(forest: Forest, team_stats: DataFrame) -> DataFrame:
    """Return ``predicted_probability`` for each row.

    Rows with a null or non-finite feature get a null probability and ``is_scored`` set to false.
    """
    is_scored = F.least(*(finite(name).isNotNull() for name in MODEL_FEATURES))
    features = (
        team_stats.select(*_ID_COLUMNS, *efficiency_metrics(MODEL_FEATURES))
        .withColumn("is_scored", is_scored)
        .fillna(0.0, list(MODEL_FEATURES))
    )
    probability = F.when(F.col("is_scored"), F.col("predicted_probability"))
    return score(forest, features).select(
        *_ID_COLUMNS, "is_scored", probability.alias("predicted_probability")
    )


def team_scores_writer(
    team_stats: DataFrame, forest: Forest, table: Folder
) -> DataStreamWriter:
    """Build a writer that appends scores exactly once, relying on the file sink's metadata log."""
    scores = score_team_stats(forest, team_stats)
    return scores.writeStream.format("parquet").option("path", table.path)


def stream_score_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save a model on earlier playoffs, then score the latest playoffs as a stream."""
    tables = SourceTables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model_dir = workspace.models / "live_forest"
    table = workspace.tables / "live_scores"
    playoffs = tables.team_seasons(PLAYOFFS)
    is_latest = in_season(get_max_season(playoffs))
    training_set = TrainingSet(build_playoff_examples(playoffs.filter(~is_latest)))
    save_forest(training_set.require_contrast().fit(settings), model_dir)
    forest = load_forest(model_dir)

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return team_scores_writer(
            filter_per_game(stream_df, PLAYOFFS).filter(is_latest), forest, table
        )

    input_cols = [*_ID_COLUMNS, "per_mode", "season_type", *METRIC_INPUTS]
    team_stats = tables.read("team_season_stats").select(*input_cols)
    replay_tables(
        [team_stats], build_writer, workspace.streams / "live_scores", deliveries
    )
    return spark.read.parquet(table.path)
