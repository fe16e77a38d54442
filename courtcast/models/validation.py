"""Cross-validation and feature permutation for out-of-sample evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.execution import run_concurrently
from courtcast.functions.literals import bigint, array_literal
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.models.forest import (
    Forest,
    ForestSettings,
    TrainingSet,
    score,
    get_num_training_partitions,
)
from courtcast.operators.skew import repartition_deterministically
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import read_parquet


@dataclass(frozen=True)
class Trial:
    """The test fold, training folds and hyperparameters for one validation fit."""

    tested: str | int
    trained_on: Sequence[str | int]
    settings: ForestSettings = ForestSettings()


def leave_each_out(
    folds: Sequence, settings: ForestSettings = ForestSettings()
) -> list[Trial]:
    """Build one trial per fold, each trained on all the other folds."""
    return [
        Trial(fold, [other for other in folds if other != fold], settings)
        for fold in folds
    ]


def walk_forward(
    folds: Sequence, settings: ForestSettings = ForestSettings()
) -> list[Trial]:
    """Build one trial per fold after the first, each trained on all the preceding folds."""
    return [Trial(folds[i], folds[:i], settings) for i in range(1, len(folds))]


def score_trials(
    training_set: TrainingSet, trials: Sequence[Trial], table: Folder
) -> DataFrame:
    """Write each trial's test rows with ``trial_no``, ``n_train`` and ``predicted_probability``.

    The distributed fits run concurrently, and each writes its own partition of the table.
    Probabilities are null for trials whose training rows contain fewer than two classes.
    """
    examples = training_set.rows.withColumnRenamed("label", "actual").drop("copy_no")

    def score_fold(forest: Forest | None, df: DataFrame, n_train: int) -> DataFrame:
        return score(forest, df.drop("fold")).withColumn("n_train", bigint(n_train))

    def run_trial(path: str, trial_no: int, trial: Trial) -> None:
        forest = training_set.fit_if_possible(trial.settings, trial.trained_on)
        n_train = training_set.class_counts(trial.trained_on).total()
        test_df = examples.filter(F.col("fold") == trial.tested)
        score_fold(forest, test_df, n_train).write.parquet(
            f"{path}/trial_no={trial_no}"
        )

    def run_all_trials(path: str) -> None:
        run_concurrently(
            table.spark,
            (partial(run_trial, path, *trial_args) for trial_args in enumerate(trials)),
        )
        Folder(table.spark, path).mark("_SUCCESS")

    table.replace(run_all_trials)
    return read_parquet(
        table, score_fold(None, examples, 0).withColumn("trial_no", F.lit(0)).schema
    )


def permute_each_feature(
    df: DataFrame,
    n_rows: int,
    repeats: int,
    seed: int = 1,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return a copy of ``df`` per ``feature`` and ``repeat``, with that feature permuted.

    Rows are hashed into buckets of bounded size, and values are cyclically shifted by one row
    within each bucket. This gives a true permutation without a global sort or a join.
    """
    n_buckets = get_num_training_partitions(n_rows)
    partitioned_df = repartition_deterministically(df, n_buckets)
    bucketed_df = (
        partitioned_df.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
        )
        .withColumn("_seat", F.xxhash64(*partitioned_df.columns, "repeat", F.lit(seed)))
        .withColumn("_circle", F.pmod("_seat", F.lit(n_buckets)))
        .repartition(n_buckets * repeats, "repeat", "_circle")
    )
    bucket_window = Window.partitionBy("repeat", "_circle").orderBy("_seat")
    values = F.struct(*features)
    next_values = F.coalesce(
        F.lead(values).over(bucket_window), F.first(values).over(bucket_window)
    )
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("_neighbor")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    return (
        bucketed_df.withColumn("_neighbor", next_values)
        .withColumn("feature", F.explode(array_literal(features)))
        .withColumns(permuted_cols)
        .select("feature", "repeat", *df.columns)
    )
