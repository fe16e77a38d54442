"""In-task training for normal-sized leagues must match distributed training for oversized ones."""

import pandas as pd

from courtcast.models import league_forests
from courtcast.models.forest import ForestSettings
from courtcast.plans.forecasts import league_forecasts
from tests.building import write_landed_tables, make_league_history, make_team_season


def test_in_task_training_matches_distributed_without_exploding_rows_per_tree(
    spark, tmp_path, monkeypatch
):
    tiny_league_rows = [
        make_team_season(
            team_id, league_id=3, season=season, w=8 * team_id, plus_minus=team_id
        )
        for season in "ab"
        for team_id in (0, 1)
    ]
    history = make_league_history(1)
    data_dir = write_landed_tables(
        tmp_path,
        team_season_stats=history
        + history[:9]
        + make_league_history(2)
        + tiny_league_rows,
    )

    def compute_scores(**limits) -> pd.DataFrame:
        scores_df = league_forecasts(
            spark, data_dir, ForestSettings(20, max_depth=3), **limits
        )
        return scores_df.toPandas().sort_values("team_id", ignore_index=True)

    distributed_scores = compute_scores(max_group_rows=1)
    monkeypatch.delattr(league_forests, "_at_roots")
    pd.testing.assert_frame_equal(
        compute_scores(), distributed_scores, rtol=1e-12, atol=1e-12
    )
