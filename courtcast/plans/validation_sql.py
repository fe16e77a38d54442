"""DuckDB SQL equivalents of the ``validation`` queries that do not need a trained model."""

from courtcast.plans.shared_sql import FORECAST_EXAMPLES

FOLD_CLASS_WEIGHTS = f"""
WITH examples AS {FORECAST_EXAMPLES},
    folds AS (SELECT DISTINCT season AS held_out_season FROM examples WHERE NOT auxiliary),
    counts AS (
        SELECT held_out_season, actual AS deep_playoff_run, count(*) AS n_rows
        FROM folds JOIN examples ON auxiliary OR season <> held_out_season
        GROUP BY held_out_season, actual)
SELECT *, sum(n_rows) OVER fold / (count(*) OVER fold * n_rows) AS class_weight
FROM counts WINDOW fold AS (PARTITION BY held_out_season)"""
