"""Labelled datasets for model training and evaluation. The label column is always ``actual``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.metrics import (
    DESCRIPTIVE_METRICS,
    MODEL_FEATURES,
    efficiency_metrics,
)
from courtcast.functions.numeric import finite
from courtcast.functions.stages import deep_playoff_run, playoff_stage
from courtcast.operators.columns import drop_incomplete_rows
from courtcast.operators.features import build_playoff_features, build_regular_features
from courtcast.operators.joins import broadcast_if_small
from courtcast.operators.seasons import append_latest_regular
from courtcast.schemas import (
    PLAYOFFS,
    REGULAR_SEASON,
    TEAM_IDENTIFIERS,
    TEAM_SEASON_KEY,
)
from courtcast.sources.tables import SourceTables

_ID_COLUMNS = ("league_id", *TEAM_IDENTIFIERS)


def label_complete_rows(
    dataset: DataFrame, required: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows missing a ``required`` column (default: all) and label the rest by playoff stage."""
    complete = drop_incomplete_rows(dataset, required)
    return complete.withColumn("actual", deep_playoff_run(F.col("playoff_stage")))


def combine_datasets(
    playoffs: DataFrame, regular: DataFrame | None = None
) -> DataFrame:
    """Combine the playoff and regular-season datasets into examples for the main forecast.

    If ``regular`` is given, its latest season is appended with every team labelled 0. Rows with any
    missing value are dropped, even if the model does not use that column.
    """
    combined = playoffs if regular is None else append_latest_regular(playoffs, regular)
    return label_complete_rows(combined).drop(*DESCRIPTIVE_METRICS)


def build_forecast_examples(
    tables: SourceTables, keep_columns: Sequence[str] = TEAM_IDENTIFIERS
) -> DataFrame:
    """Build ``combine_datasets`` examples from the landing table, without deduplicating fetches."""
    return combine_datasets(
        build_playoff_features(tables.team_seasons(PLAYOFFS), keep_columns),
        build_regular_features(tables.team_seasons(REGULAR_SEASON), keep_columns),
    )


def build_playoff_examples(playoff_stats: DataFrame) -> DataFrame:
    """Return labelled playoff rows that have a stage and all six model features."""
    dataset = build_playoff_features(playoff_stats, _ID_COLUMNS)
    return label_complete_rows(dataset, ["playoff_stage", *MODEL_FEATURES])


def compute_baseline_scores(playoff_stats: DataFrame) -> DataFrame:
    """Return labelled playoff rows that have a stage, using point differential as the ``score``."""
    score = finite("plus_minus").alias("score")
    scored = playoff_stats.select(*_ID_COLUMNS, playoff_stage(), score)
    return label_complete_rows(scored, ["playoff_stage", "score"])


def build_regular_season_examples(tables: SourceTables) -> DataFrame:
    """Return regular-season features labelled with the same season's playoff outcome.

    A team without a deep run is labelled 0 once its league has any playoff row for the season.
    Until then its label is null.
    """
    regular = tables.current_team_seasons(REGULAR_SEASON).select(
        *_ID_COLUMNS, *efficiency_metrics(MODEL_FEATURES)
    )
    deep_runs = (
        tables.current_team_seasons(PLAYOFFS)
        .filter(deep_playoff_run(playoff_stage()) == 1)
        .select(*TEAM_SEASON_KEY, F.lit(1).alias("_deep_run"))
    )
    playoff_seasons = (
        tables.team_seasons(PLAYOFFS).select("league_id", "season").distinct()
    )
    return (
        drop_incomplete_rows(regular, MODEL_FEATURES)
        .join(deep_runs, list(TEAM_SEASON_KEY), "left")
        .join(
            broadcast_if_small(playoff_seasons.withColumn("_no_run", F.lit(0))),
            playoff_seasons.columns,
            "left",
        )
        .select(*regular.columns, F.coalesce("_deep_run", "_no_run").alias("actual"))
    )
