"""Restartable end-to-end pipeline. Each stage reads the stored output of the previous stage."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.models.examples import combine_datasets
from courtcast.models.forest import ForestSettings
from courtcast.operators.columns import union_by_name
from courtcast.operators.features import PLAYOFF_FEATURES, REGULAR_FEATURES
from courtcast.plans.collection import write_raw_datasets
from courtcast.plans.features import (
    PLAYOFF_DATASET,
    REGULAR_DATASET,
    write_feature_layer,
)
from courtcast.plans.forecasts import (
    LATEST_SCORES,
    LATEST_SCORES_SCHEMA,
    rank_predictions,
    write_forecast,
)
from courtcast.plans.processing import process_team_files, write_processed
from courtcast.schemas import SEASONS
from courtcast.sources.datasets import read_csv_catalog
from courtcast.sources.progress import ProgressTracker
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

Stages = Mapping[str, Callable[[Workspace], object]]


def process_raw_layer(
    workspace: Workspace, line_breaks: bool = True
) -> dict[str, DataFrame]:
    """Clean every raw CSV dataset (see ``read_clean_csv``) and write it to the processed layer."""
    cleaned_datasets = read_csv_catalog(workspace.raw, line_breaks=line_breaks)
    return write_processed(cleaned_datasets, workspace.processed)


def forecast_from_feature_layer(
    workspace: Workspace, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Forecast the latest season from the feature layer. The regular-season dataset is optional."""
    feature_layer = workspace.features
    has_regular_dataset = feature_layer.location(REGULAR_DATASET).exists()
    examples_df = combine_datasets(
        feature_layer.read(PLAYOFF_DATASET, PLAYOFF_FEATURES),
        (
            feature_layer.read(REGULAR_DATASET, REGULAR_FEATURES)
            if has_regular_dataset
            else None
        ),
    )
    return write_forecast(examples_df, workspace, settings)


def run_stages(
    stages: Stages, workspace: Workspace, stop_after: str | None = None
) -> list[str]:
    """Run the stages not yet checkpointed in the workspace and return their names."""
    progress = ProgressTracker(workspace.progress / "stages")
    executed_stages = []
    for name, stage in stages.items():
        if not progress.is_finished(name):
            stage(workspace)
            progress.record(name)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def _build_modeling_stages(settings: ForestSettings) -> Stages:
    return {
        "features": write_feature_layer,
        "forecast": partial(forecast_from_feature_layer, settings=settings),
    }


def _read_ranking(workspace: Workspace) -> DataFrame:
    return rank_predictions(workspace.scores.read(LATEST_SCORES, LATEST_SCORES_SCHEMA))


def raw_files_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Produce ranked predictions from raw team files, restarting once after the features stage."""
    process_stage = partial(process_team_files, SourceTables(spark, data_dir))
    stages = {"process": process_stage, **_build_modeling_stages(settings)}
    workspace = Workspace(spark, output_dir)
    run_stages(stages, workspace, stop_after="features")
    run_stages(stages, workspace)
    return _read_ranking(workspace)


def process_collected_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Write the raw CSV datasets, process them from disk and return their row and column counts."""
    workspace = Workspace(spark, output_dir)
    write_raw_datasets(SourceTables(spark, data_dir), workspace.raw, seasons)
    return union_by_name(
        df.agg(
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for dataset, df in process_raw_layer(workspace).items()
    )


def landed_tables_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Collect and process the raw CSV datasets, build features and rank the latest season's teams.

    Uses every season in the source tables unless ``seasons`` is given.
    """
    stages = {
        "collect": lambda ws: write_raw_datasets(
            SourceTables(spark, data_dir), ws.raw, seasons
        ),
        "process": process_raw_layer,
        **_build_modeling_stages(settings),
    }
    workspace = Workspace(spark, output_dir)
    run_stages(stages, workspace)
    return _read_ranking(workspace)
