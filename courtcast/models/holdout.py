"""Train/test split that holds out the latest season."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.models.forest import Forest, ForestSettings, TrainingSet
from courtcast.operators.seasons import in_season, is_auxiliary


@dataclass(frozen=True)
class HoldoutSplit:
    """The ``train`` and ``test`` DataFrames, with the training row ``counts`` per label."""

    train: DataFrame
    test: DataFrame
    label: str
    counts: list[tuple]

    def training_set(self, n_classes: int = 2) -> TrainingSet:
        return TrainingSet(self.train, self.label, n_classes, counts=self.counts)


def split_latest_season(
    examples: DataFrame, label_col: str = "actual", testable: Column | None = None
) -> HoldoutSplit:
    """Hold out the latest season of the ``testable`` rows. Raise ``ValueError`` if there is none.

    By default, if ``examples`` has a ``playoff_stage`` column, auxiliary rows always go to the
    training set. A single aggregation computes both the latest season and the label counts.
    """
    if testable is None:
        testable = (
            ~is_auxiliary() if "playoff_stage" in examples.columns else F.lit(True)
        )
    season_counts = (
        examples.groupBy(F.when(testable, F.col("season")), label_col).count().collect()
    )
    latest_season = max(
        (season for season, _, _ in season_counts if season is not None), default=None
    )
    if latest_season is None:
        raise ValueError("There is no season with complete rows to hold out.")
    is_held_out = testable & in_season(latest_season)
    counts = [
        (None, label, n)
        for season, label, n in season_counts
        if season != latest_season and label is not None
    ]
    return HoldoutSplit(
        examples.filter(~is_held_out), examples.filter(is_held_out), label_col, counts
    )


def fit_for_latest_season(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> tuple[Forest, DataFrame]:
    """Fit a deep-run forest with the latest season held out, and return it with the test rows."""
    holdout = split_latest_season(examples)
    return holdout.training_set().require_contrast().fit(settings), holdout.test
