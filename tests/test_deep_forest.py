"""Check that fully grown trees are never collected to the driver, and that local and distributed splits score alike."""

import pytest
from pyspark.sql import functions as F

from courtcast.models.deep_forest import fit_and_score_forest
from courtcast.models.examples import build_forecast_examples
from courtcast.models.forest import ForestSettings, TrainingSet
from courtcast.plans.validation import fully_grown_forest
from courtcast.sources.tables import SourceTables
from tests.building import write_landed_tables, make_league_history, make_team_season
from tests.comparing import collect_sorted_rows

DEEP_FOREST_SETTINGS = ForestSettings(num_trees=5, max_depth=30, max_bins=256)


def test_does_not_build_model_on_driver(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(TrainingSet, "fit")
    data_dir = write_landed_tables(tmp_path, team_season_stats=make_league_history(1))
    assert (
        fully_grown_forest(spark, data_dir, settings=DEEP_FOREST_SETTINGS)
        .dropna()
        .count()
        == 200
    )


def test_distributed_node_splits_match_single_task_splits(spark, tmp_path):
    duplicate_rows = [make_team_season(1, season="2021-22", plus_minus=-50)] * 200
    data_dir = write_landed_tables(
        tmp_path, team_season_stats=make_league_history(1) + duplicate_rows
    )
    examples = build_forecast_examples(SourceTables(spark, data_dir))
    is_train = F.col("season") < "2024"
    flipped_label = F.when(is_train, F.col("actual")).otherwise(1 - F.col("actual"))
    single_task_df = fit_and_score_forest(examples, is_train, DEEP_FOREST_SETTINGS)
    distributed_df = fit_and_score_forest(
        examples.withColumn("actual", flipped_label),
        is_train,
        DEEP_FOREST_SETTINGS,
        100,
    )
    assert collect_sorted_rows(distributed_df.drop("actual")) == collect_sorted_rows(
        single_task_df.drop("actual")
    )


def test_raises_on_single_class_training_data(spark, tmp_path):
    rows = [make_team_season(1, season="a", w=0), make_team_season(1, season="b", w=16)]
    with pytest.raises(ValueError, match="with and without a deep run"):
        fully_grown_forest(spark, write_landed_tables(tmp_path, team_season_stats=rows))
