"""Class-balanced random forests on Spark ML."""

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.operators.skew import repartition_deterministically
from courtcast.sources.folders import Folder

Forest = RandomForestClassificationModel

# Each row is processed once per tree and level, so size tasks by row count rather than bytes.
_ROWS_PER_TASK = 200_000
_MIN_ROWS_PER_TASK = 1_000
_TASKS_FOR_SMALL_DATA = 8
# Split statistics are shuffled all-to-all, which limits the useful number of tasks.
_MAX_TASKS = 8192
# Beyond this depth, caching node IDs is faster than traversing from the root at every level.
_DEEP_TREE_THRESHOLD = 12

# Weights quantized to binary fractions sum exactly, so task completion order cannot affect splits.
_WEIGHT_QUANTIZATION_SCALE = 2.0**16


class _LazyForestModel(Forest):
    """Random forest model that creates the Python wrappers for its trees lazily.

    PySpark evaluates the cached property ``trees`` whenever it lists a new model's parameters.
    That makes thousands of JVM calls and takes longer than fitting a small model.
    """

    @property
    def trees(self):
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> Forest:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``max_depth`` bounds the model size regardless of data volume; Spark allows up to 30.
    """

    num_trees: int = 100
    seed: int = 1
    max_depth: int = 6
    min_leaf_rows: int = 1
    max_bins: int = 32


# Split until leaves are pure or Spark's depth limit is reached. Model size grows with the data.
FULLY_GROWN_SETTINGS = ForestSettings(max_depth=30, max_bins=256)


def features_per_split(n_features: int) -> int:
    """Return the square root of ``n_features``, rounded down. Spark's 'sqrt' strategy rounds up."""
    return math.isqrt(n_features)


def feature_vector(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Assemble the unscaled features into a Spark ML vector column."""
    return array_to_vector(F.array(*features)).alias("features")


def balanced_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give every class the same total weight."""
    n_rows = sum(class_counts.values())
    return {
        label: n_rows / (len(class_counts) * n) for label, n in class_counts.items()
    }


def lookup_class_weight(label_col: str, weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, or null if its class is not in ``weights``."""
    cases = (
        F.when(F.col(label_col) == value, weight) for value, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))


def count_classes(examples: DataFrame, label_col: str = "actual") -> dict[int, int]:
    """Count the rows for each label."""
    return dict(examples.groupBy(label_col).count().collect())


def require_contrast(class_counts: Mapping[int, int]) -> None:
    """Raise ``ValueError`` if there are fewer than two classes."""
    if len(class_counts) < 2:
        raise ValueError(
            f"Training needs teams with and without a deep run; rows by label: {dict(class_counts)}"
        )


def get_num_training_partitions(n_rows: int, concurrent_fits: int = 1) -> int:
    """Return the training partition count, which ignores cluster size for reproducibility."""
    by_parallelism = min(
        _TASKS_FOR_SMALL_DATA / concurrent_fits, n_rows / _MIN_ROWS_PER_TASK
    )
    by_size = min(_MAX_TASKS, n_rows / _ROWS_PER_TASK)
    # Round up to a power of two so that tasks run in full waves on typical core counts.
    return 2 ** math.ceil(math.log2(max(1, by_parallelism, by_size)))


class TrainingSet:
    """Labelled examples, partitioned once and reused across fits.

    A fitted forest depends only on the training values, not on input order or partitioning. With a
    ``fold`` column, each fit specifies its training folds; rows with a null fold are always used.
    ``rows`` holds ``fold``, ``label``, the features and the ``keep`` columns. Pass precomputed row
    ``counts`` per fold and label to skip the aggregation.
    """

    def __init__(
        self,
        examples: DataFrame,
        label_col: str = "actual",
        n_classes: int = 2,
        fold: str | None = None,
        features: Sequence[str] = MODEL_FEATURES,
        keep: Sequence[str] = (),
        counts: Sequence[tuple] | None = None,
    ):
        fold_column = F.col(fold) if fold else F.lit(None).cast("string")
        labelled_df = examples.filter(F.col(label_col).isNotNull())
        fold_and_label = fold_column.alias("fold"), F.col(label_col).alias("label")
        df = labelled_df.select(*fold_and_label, *features, *keep)
        self._features = features
        self._n_classes = n_classes
        self._counts = counts or df.groupBy("fold", "label").count().collect()
        self.folds = sorted({fold for fold, _, _ in self._counts if fold is not None})
        n_rows = sum(n for _, _, n in self._counts)
        self.rows = repartition_deterministically(
            df, get_num_training_partitions(n_rows, max(1, len(self.folds) // 2))
        )

    def class_counts(self, folds: Collection = ()) -> Counter:
        """Return the number of training rows per class."""
        counts = Counter()
        for fold, label, n in self._counts:
            if fold is None or fold in folds:
                counts[label] += n
        return counts

    def has_contrast(self, folds: Collection = ()) -> bool:
        """Return whether the training rows contain at least two classes."""
        return len(self.class_counts(folds)) > 1

    def require_contrast(self) -> Self:
        """Raise ``ValueError`` if the rows with a null fold contain fewer than two classes."""
        require_contrast(self.class_counts())
        return self

    def fit(
        self, settings: ForestSettings = ForestSettings(), folds: Collection = ()
    ) -> Forest:
        """Fit a forest, with class weights computed from this fit's training rows only."""
        weights = {
            label: round(weight * _WEIGHT_QUANTIZATION_SCALE)
            / _WEIGHT_QUANTIZATION_SCALE
            for label, weight in balanced_class_weights(
                self.class_counts(folds)
            ).items()
        }
        if not weights:
            raise ValueError("There are no rows to train on.")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self._n_classes}}
        train_df = self.rows.filter(
            F.col("fold").isNull() | F.col("fold").isin(*folds)
        ).select(
            feature_vector(self._features),
            F.col("label").cast("double").alias("label", metadata=label_metadata),
            lookup_class_weight("label", weights).alias("weight"),
        )
        estimator = _LazyForestClassifier(
            numTrees=settings.num_trees,
            seed=settings.seed,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(features_per_split(len(self._features))),
            weightCol="weight",
            cacheNodeIds=settings.max_depth > _DEEP_TREE_THRESHOLD,
        )
        return estimator.fit(train_df)

    def fit_if_possible(
        self, settings: ForestSettings, folds: Collection = ()
    ) -> Forest | None:
        """Fit a forest, or return None if the training rows contain fewer than two classes."""
        return self.fit(settings, folds) if self.has_contrast(folds) else None


def with_class_probabilities(
    forest: Forest, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class. Supports streaming DataFrames."""
    scored_df = forest.transform(df.select("*", feature_vector(features)))
    return scored_df.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )


def score(
    forest: Forest | None, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add ``predicted_probability`` for label 1, which is null if ``forest`` is None."""
    if forest is None:
        return df.withColumn("predicted_probability", F.lit(None).cast("double"))
    return with_class_probabilities(forest, df, features).select(
        *df.columns, F.col("probabilities")[1].alias("predicted_probability")
    )


def save_forest(forest: Forest, folder: Folder) -> None:
    """Save a forest, overwriting any existing model."""
    folder.replace(forest.save)


def load_forest(folder: Folder) -> Forest:
    """Load a forest written by ``save_forest``."""
    return Forest.load(folder.path)
