"""DuckDB SQL equivalents of the ``forecasts`` plans that need no trained model."""

from courtcast.plans.shared_sql import FEATURE_NAMES, FORECAST_EXAMPLES

HOLDOUT_TRAINING_FRAME = f"""
WITH examples AS (
    SELECT *, CASE WHEN season = max(season) FILTER (NOT contains(season, '-reg')) OVER ()
        THEN 'test' ELSE 'train' END AS split
    FROM {FORECAST_EXAMPLES})
SELECT team_id, team_name, season, playoff_stage, {FEATURE_NAMES},
    actual AS deep_playoff_run, split,
    CASE WHEN split = 'train' THEN count(*) OVER part
        / (count(DISTINCT actual) OVER part * count(*) OVER (PARTITION BY split, actual))
    END AS class_weight
FROM examples WINDOW part AS (PARTITION BY split)"""
