"""Feature importances and prediction explanations for the ``forecast_latest_season`` model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.literals import bigint
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.examples import build_forecast_examples
from courtcast.models.forest import ForestSettings, save_forest, score
from courtcast.models.holdout import fit_for_latest_season, split_latest_season
from courtcast.models.trees import compute_feature_contributions, read_nodes
from courtcast.models.validation import permute_each_feature
from courtcast.operators.columns import (
    create_literal_df,
    union_by_name,
    with_global_aggregates,
)
from courtcast.operators.ranking import latest_per_key
from courtcast.operators.roc import roc_auc
from courtcast.schemas import TEAM_IDENTIFIERS, TEAM_SEASON_KEY
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

DEEP_RUN_FOREST = "deep_run_forest"


def feature_importances(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each feature's Gini importance (its share of the total impurity decrease)."""
    training_set = split_latest_season(
        build_forecast_examples(SourceTables(spark, data_dir))
    ).training_set()
    importances = (
        training_set.require_contrast()
        .fit(settings)
        .featureImportances.toArray()
        .tolist()
    )
    importances_df = create_literal_df(
        spark, "feature string, importance double", zip(MODEL_FEATURES, importances)
    )
    return importances_df.withColumn(
        "n_train", bigint(training_set.class_counts().total())
    )


def permutation_importances(
    spark: SparkSession,
    data_dir: str,
    n_repeats: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the mean drop in holdout ROC-AUC when each feature is permuted across teams."""
    holdout = split_latest_season(
        build_forecast_examples(SourceTables(spark, data_dir))
    )
    model = holdout.training_set().fit_if_possible(settings)
    test_df = materialize(holdout.test.select("actual", *MODEL_FEATURES))
    n_test = test_df.count()

    variants_df = union_by_name(
        [permute_each_feature(test_df, n_test, n_repeats, settings.seed), test_df]
    )
    auc_df = roc_auc(
        score(model, variants_df), ["feature", "repeat"], "predicted_probability"
    )
    mean_auc_df = materialize(
        auc_df.groupBy("feature").agg(F.avg("auc").alias("shuffled_auc"))
    )
    is_baseline = F.col("feature").isNull()
    return (
        with_global_aggregates(
            mean_auc_df, {"auc": F.max(F.when(is_baseline, F.col("shuffled_auc")))}
        )
        .filter(~is_baseline)
        .select("feature", bigint(n_test).alias("n_test"), "auc", "shuffled_auc")
        .withColumn("importance", F.col("auc") - F.col("shuffled_auc"))
    )


def train_and_save_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the random forest, save it for later scoring and return one row per saved tree node."""
    model_dir = Workspace(spark, output_dir).models / DEEP_RUN_FOREST
    model, _ = fit_for_latest_season(
        build_forecast_examples(SourceTables(spark, data_dir)), settings
    )
    save_forest(model, model_dir)
    return read_nodes(model_dir).drop("root_probability", "shifts")


def explain_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Decompose each team's predicted probability into a base rate and six feature contributions.

    Covers the latest season's playoff teams, deduplicated to the latest complete row per team.
    """
    model_dir = Workspace(spark, output_dir).models / DEEP_RUN_FOREST
    examples_df = build_forecast_examples(
        SourceTables(spark, data_dir), [*TEAM_IDENTIFIERS, "fetched_at"]
    )
    model, test_df = fit_for_latest_season(examples_df, settings)
    save_forest(model, model_dir)
    teams_df = latest_per_key(test_df, TEAM_SEASON_KEY).select(
        *TEAM_IDENTIFIERS, *MODEL_FEATURES
    )
    return compute_feature_contributions(model, read_nodes(model_dir), teams_df)
