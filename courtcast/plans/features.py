"""Features stage: build the modeling datasets and their correlation matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently
from courtcast.functions.metrics import METRICS, MODEL_FEATURES, efficiency_metrics
from courtcast.operators.columns import prefix_columns
from courtcast.operators.correlation import compute_pearson_matrix
from courtcast.operators.distributions import standardize
from courtcast.operators.features import (
    FEATURE_INPUTS,
    build_playoff_features,
    build_regular_features,
)
from courtcast.plans.processing import process_team_files
from courtcast.schemas import PLAYOFFS, REGULAR_SEASON, TEAM_SEASON_KEY
from courtcast.sources import datasets
from courtcast.sources.csv_files import write_csv
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

# The names of the feature layer's three outputs.
PLAYOFF_DATASET = "playoff_team_modeling_dataset"
REGULAR_DATASET = "reg_team_modeling_dataset"
CORRELATION_FILE = "correlation.csv"


def _write_correlation(playoffs: DataFrame, workspace: Workspace) -> DataFrame:
    return write_csv(
        compute_pearson_matrix(playoffs), workspace.features.folder / CORRELATION_FILE
    )


def write_feature_layer(workspace: Workspace) -> DataFrame:
    """Write all three feature outputs from the processed layer and return the playoff dataset."""
    playoff_df = build_playoff_features(
        workspace.processed.read(datasets.PLAYOFF_TEAMS, FEATURE_INPUTS)
    )
    regular_df = build_regular_features(
        workspace.processed.read(datasets.REGULAR_TEAMS, FEATURE_INPUTS)
    )
    write_tasks = [
        partial(workspace.features.write, PLAYOFF_DATASET, playoff_df),
        partial(workspace.features.write, REGULAR_DATASET, regular_df),
        partial(_write_correlation, playoff_df, workspace),
    ]
    return run_concurrently(workspace.spark, write_tasks)[0]


def build_feature_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the raw team files, then write both modeling datasets and the correlation matrix.

    Returns the playoff dataset.
    """
    workspace = Workspace(spark, output_dir)
    process_team_files(SourceTables(spark, data_dir), workspace)
    return write_feature_layer(workspace)


def playoff_modeling_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the playoff stage reached and the nine metrics for every playoff source row."""
    features_df = build_playoff_features(
        SourceTables(spark, data_dir).team_seasons(PLAYOFFS)
    )
    return Workspace(spark, output_dir).features.write(PLAYOFF_DATASET, features_df)


def regular_modeling_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine metrics for every regular-season source row."""
    features_df = build_regular_features(
        SourceTables(spark, data_dir).team_seasons(REGULAR_SEASON)
    )
    return Workspace(spark, output_dir).features.write(REGULAR_DATASET, features_df)


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Pearson matrix of the playoff dataset's numeric columns, rounded to two decimals."""
    playoff_df = build_playoff_features(
        SourceTables(spark, data_dir).team_seasons(PLAYOFFS)
    )
    return _write_correlation(playoff_df, Workspace(spark, output_dir))


def regular_beside_playoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join regular-season metrics (prefixed ``reg_``) to playoff metrics on team and season."""
    tables = SourceTables(spark, data_dir)
    regular_df = prefix_columns(
        build_regular_features(tables.current_team_seasons(REGULAR_SEASON))
    )
    playoff_df = build_playoff_features(
        tables.current_team_seasons(PLAYOFFS), TEAM_SEASON_KEY
    )
    made_playoffs = F.col("_found").isNotNull().alias("made_playoffs")
    joined_df = regular_df.join(
        playoff_df.withColumn("_found", F.lit(True)), list(TEAM_SEASON_KEY), "left"
    )
    return joined_df.select(
        *regular_df.columns, made_playoffs, "playoff_stage", *METRICS
    )


def season_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season z-scores of the six model features for playoff teams."""
    teams_df = SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    features_df = teams_df.select(*TEAM_SEASON_KEY, *efficiency_metrics(MODEL_FEATURES))
    return prefix_columns(
        standardize(features_df, MODEL_FEATURES, ["season"]), "z_", TEAM_SEASON_KEY
    )
