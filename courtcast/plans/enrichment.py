"""Evaluate whether game log features improve on the six baseline features from the season table."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently, materialize
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.examples import build_regular_season_examples
from courtcast.models.forest import ForestSettings, TrainingSet, score
from courtcast.operators.columns import (
    drop_incomplete_rows,
    union_by_name,
    with_global_aggregates,
)
from courtcast.operators.roc import roc_auc
from courtcast.operators.seasons import get_distinct_seasons
from courtcast.plans.teams import (
    compute_defensive_splits,
    compute_elo_ratings,
    compute_momentum,
)
from courtcast.schemas import REGULAR_SEASON, TEAM_SEASON_KEY
from courtcast.sources.parquet import store_for_reuse
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

LOG_FEATURES = {
    "defense": ("def_rating", "opponent_effective_field_goal_pct"),
    "momentum": ("late_margin", "momentum"),
    "elo": ("elo_rating",),
}
_ALL_LOG_FEATURES = tuple(chain(*LOG_FEATURES.values()))


def pre_playoff_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each team's features as of the end of the regular season, with the outcome label.

    Defense, momentum and Elo features are null for teams without game logs. The Elo rating comes
    from the league in the team's season row.
    """
    tables = SourceTables(spark, data_dir)
    join_keys = list(TEAM_SEASON_KEY)
    games_df = store_for_reuse(tables.current_team_games())
    is_regular = F.col("season_type") == REGULAR_SEASON
    elo_df = (
        compute_elo_ratings(games_df)
        .filter(is_regular)
        .withColumnRenamed("end_rating", "elo_rating")
    )
    feature_sources = {
        "defense": (
            compute_defensive_splits(games_df).filter(
                is_regular & (F.col("venue") == "all")
            ),
            join_keys,
        ),
        "momentum": (compute_momentum(games_df), join_keys),
        "elo": (elo_df, [*join_keys, "league_id"]),
    }
    teams_df = build_regular_season_examples(tables)
    for group, (source_df, source_keys) in feature_sources.items():
        teams_df = teams_df.join(
            source_df.select(*source_keys, *LOG_FEATURES[group]), source_keys, "left"
        )
    return Workspace(spark, output_dir).features.write("pre_playoff_features", teams_df)


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_holdout_seasons: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute holdout ROC-AUC and the gain over the baseline for each game log feature group.

    All models use the same train/test split, with the most recent seasons held out.
    """
    examples_df = drop_incomplete_rows(
        pre_playoff_features(spark, data_dir, output_dir),
        ["actual", *_ALL_LOG_FEATURES],
    )
    is_holdout = F.col("season").isin(
        get_distinct_seasons(examples_df)[-n_holdout_seasons:]
    )
    feature_groups = {"none": (), **LOG_FEATURES, "all": _ALL_LOG_FEATURES}

    def fit_and_score(group: str) -> DataFrame:
        feature_cols = [*MODEL_FEATURES, *feature_groups[group]]
        model = TrainingSet(
            examples_df.filter(~is_holdout), features=feature_cols
        ).fit_if_possible(settings)
        scores_df = score(model, examples_df.filter(is_holdout), feature_cols)
        return materialize(scores_df.withColumn("added", F.lit(group)))

    scores_df = union_by_name(
        run_concurrently(
            spark, (partial(fit_and_score, group) for group in feature_groups)
        )
    )
    auc_df = materialize(roc_auc(scores_df, ["added"], "predicted_probability"))
    baseline_auc = F.max(F.when(F.col("added") == "none", F.col("auc")))
    return with_global_aggregates(auc_df, {"plain_auc": baseline_auc}).select(
        *auc_df.columns, (F.col("auc") - F.col("plain_auc")).alias("gain")
    )
