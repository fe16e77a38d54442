"""Evaluation and tuning of the random forest on held-out seasons."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import materialize
from courtcast.functions.literals import bigint, array_literal
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.deep_forest import fit_and_score_forest
from courtcast.models.examples import (
    build_forecast_examples,
    build_playoff_examples,
    build_regular_season_examples,
)
from courtcast.models.forest import (
    FULLY_GROWN_SETTINGS,
    ForestSettings,
    TrainingSet,
    score,
)
from courtcast.models.holdout import fit_for_latest_season, split_latest_season
from courtcast.models.validation import (
    Trial,
    leave_each_out,
    score_trials,
    walk_forward,
)
from courtcast.operators.columns import (
    create_literal_df,
    union_by_name,
    with_global_aggregates,
)
from courtcast.operators.roc import roc_auc
from courtcast.operators.seasons import (
    AUXILIARY_SUFFIX,
    get_distinct_seasons,
    is_auxiliary,
)
from courtcast.schemas import PLAYOFFS, REGULAR_SEASON, TEAM_IDENTIFIERS
from courtcast.sources.folders import Folder, create_scratch_folder
from courtcast.sources.parquet import store_for_reuse
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace


def _season_fold() -> Column:
    """Return the season as the fold, or null for auxiliary rows so they are never held out."""
    return F.when(~is_auxiliary(), F.col("season"))


def _score_seasons(
    examples: DataFrame,
    fold: Column,
    build_trials: Callable[[Sequence, ForestSettings], list[Trial]],
    settings: ForestSettings,
    table: Folder,
) -> DataFrame:
    training_set = TrainingSet(
        examples.withColumn("fold", fold), fold="fold", keep=TEAM_IDENTIFIERS
    )
    return score_trials(training_set, build_trials(training_set.folds, settings), table)


def _count_fold_sizes(scores: DataFrame) -> DataFrame:
    return scores.groupBy("season").agg(
        F.max("n_train").alias("n_train"),
        F.count("*").alias("n_test"),
        F.sum("actual").alias("n_positive"),
    )


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights for each ``leave_one_season_out`` fold from its training rows only."""
    labels = (0, 1)
    folds = materialize(
        build_forecast_examples(SourceTables(spark, data_dir))
        .groupBy(_season_fold().alias("held_out_season"))
        .agg(
            *(
                F.count_if(F.col("actual") == label).alias(f"own_{label}")
                for label in labels
            )
        )
    )
    folds = with_global_aggregates(
        folds, {f"all_{label}": F.sum(f"own_{label}") for label in labels}
    )
    train_counts = [F.col(f"all_{label}") - F.col(f"own_{label}") for label in labels]
    n_classes = sum((n > 0).cast("int") for n in train_counts)
    return (
        folds.filter(F.col("held_out_season").isNotNull())
        .select(
            "*",
            F.posexplode(F.array(*train_counts)).alias("deep_playoff_run", "n_rows"),
        )
        .filter(F.col("n_rows") > 0)
        .withColumn("class_weight", sum(train_counts) / (n_classes * F.col("n_rows")))
        .select("held_out_season", "deep_playoff_run", "n_rows", "class_weight")
    )


def leave_one_season_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate by holding out each playoff season, returning per-season and mean ROC-AUC.

    Unlike in ``walk_forward_backtest``, the training data includes later seasons.
    """
    examples = build_forecast_examples(SourceTables(spark, data_dir))
    table = Workspace(spark, output_dir).scores.location("held_out_season_scores")
    scores = _score_seasons(examples, _season_fold(), leave_each_out, settings, table)
    aucs = roc_auc(scores, ["season"], "predicted_probability").select("season", "auc")
    fold_metrics = materialize(_count_fold_sizes(scores).join(aucs, "season"))
    return with_global_aggregates(
        fold_metrics, {"mean_auc": F.avg("auc"), "n_folds": F.count("auc")}
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Backtest each season's forecast from regular-season stats, training on earlier seasons only.

    ``baseline_auc`` is the ROC-AUC of point differential alone on the same teams.
    """
    labelled = build_regular_season_examples(SourceTables(spark, data_dir)).filter(
        F.col("actual").isNotNull()
    )
    examples = store_for_reuse(labelled)
    table = Workspace(spark, output_dir).scores.location("walk_forward_scores")
    scores = _score_seasons(examples, F.col("season"), walk_forward, settings, table)
    score_columns = {"auc": "predicted_probability", "baseline_auc": "net_rating_proxy"}
    unpivoted_scores = scores.filter(
        F.col("predicted_probability").isNotNull()
    ).unpivot(["season", "actual"], list(score_columns.values()), "scorer", "score")
    pivot_exprs = (
        F.max(F.when(F.col("scorer") == column, F.col("auc"))).alias(name)
        for name, column in score_columns.items()
    )
    aucs = (
        roc_auc(unpivoted_scores, ["season", "scorer"])
        .groupBy("season")
        .agg(*pivot_exprs)
    )
    return _count_fold_sizes(scores).join(aucs, "season", "left")


def fully_grown_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULLY_GROWN_SETTINGS,
) -> DataFrame:
    """Score the train and test splits with fully grown trees to measure overfitting.

    Uses the same rows as ``holdout_training_frame`` and writes the ROC-AUC of each ``split`` to a
    report.
    """
    workspace = Workspace(spark, output_dir)
    examples = build_forecast_examples(SourceTables(spark, data_dir))
    holdout = split_latest_season(
        examples, testable=~F.col("season").contains(AUXILIARY_SUFFIX)
    )

    splits = {"train": holdout.train, "test": holdout.test}
    combined_df = union_by_name(
        df.withColumn("split", F.lit(name)) for name, df in splits.items()
    )
    season_without_suffix = F.left("season", F.length("season") - len(AUXILIARY_SUFFIX))
    predictions = fit_and_score_forest(
        combined_df, F.col("split") == "train", settings
    ).select(
        "team_id",
        F.when(is_auxiliary(), season_without_suffix)
        .otherwise(F.col("season"))
        .alias("season"),
        F.when(is_auxiliary(), REGULAR_SEASON).otherwise(PLAYOFFS).alias("season_type"),
        "split",
        "actual",
        "predicted_probability",
    )
    scores = workspace.scores.write("fully_grown_scores", predictions)
    workspace.reports.write(
        "fully_grown_auc", roc_auc(scores, ["split"], "predicted_probability")
    )
    return scores


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (1, 20),
    n_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search depth and leaf size with folds grouped by season, excluding the latest season.

    ``is_best`` flags the highest mean ROC-AUC. Ties go to the smallest depth, then the largest
    leaf size.
    """
    examples = build_playoff_examples(
        SourceTables(spark, data_dir).current_team_seasons(PLAYOFFS)
    )
    examples = store_for_reuse(examples.select("season", "actual", *MODEL_FEATURES))
    seasons = get_distinct_seasons(examples)[:-1]
    position = F.array_position(array_literal(seasons), F.col("season"))
    fold_examples = examples.filter(position > 0).withColumn(
        "fold", (position - 1) % n_folds
    )
    training_set = TrainingSet(fold_examples, fold="fold")

    param_grid = list(product(depths, leaf_sizes))
    trials = [
        trial
        for depth, leaf_size in param_grid
        for trial in leave_each_out(
            range(n_folds), replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        )
    ]
    trial_params = create_literal_df(
        spark,
        "trial_no int, max_depth int, min_leaf_rows int",
        (
            (i, t.settings.max_depth, t.settings.min_leaf_rows)
            for i, t in enumerate(trials)
        ),
    )
    scores = score_trials(training_set, trials, create_scratch_folder(spark, "trials"))
    results = materialize(
        trial_params.join(
            roc_auc(scores, ["trial_no"], "predicted_probability"), "trial_no", "left"
        )
        .groupBy("max_depth", "min_leaf_rows")
        .agg(
            bigint(training_set.class_counts(training_set.folds).total()).alias(
                "n_rows"
            ),
            F.count("auc").cast("int").alias("n_folds"),
            F.avg("auc").alias("mean_auc"),
        )
    )
    rank_key = F.struct(
        "mean_auc", (-F.col("max_depth")).alias("shallowness"), "min_leaf_rows"
    )
    with_best = with_global_aggregates(results, {"best": F.max(rank_key)})
    return with_best.select(
        *results.columns, (rank_key == F.col("best")).alias("is_best")
    )


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    n_bins: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Bin the latest season's predicted probabilities and compare them with observed rates."""
    scores = score(
        *fit_for_latest_season(
            build_forecast_examples(SourceTables(spark, data_dir)), settings
        )
    )
    bin_no = F.least(
        F.floor(F.col("predicted_probability") * n_bins), F.lit(n_bins - 1)
    )
    all_bins = create_literal_df(spark, "bin_no int", zip(range(n_bins)))
    bin_stats = materialize(
        union_by_name([scores.withColumn("bin_no", bin_no.cast("int")), all_bins])
        .groupBy("bin_no")
        .agg(
            F.count("actual").alias("n_rows"),
            F.count_if(F.col("actual") == 1).alias("n_positive"),
            F.avg("predicted_probability").alias("mean_probability"),
            F.avg("actual").alias("observed_rate"),
        )
    )
    totals = {"total_rows": F.sum("n_rows"), "total_positive": F.sum("n_positive")}
    return with_global_aggregates(bin_stats, totals)
