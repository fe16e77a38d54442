"""Batch DuckDB SQL for the expected final output of each streaming job."""

from courtcast.functions.metrics import METRIC_INPUTS
from courtcast.plans.shared_sql import (
    CSV_FILES_CTES,
    CURRENT_ADVANCED,
    CURRENT_BASE,
    CURRENT_TEAM_GAMES,
    METRIC_FORMULAS,
    PLAYOFF_STAGE_EXPR,
    team_records_sql,
    merge_players_sql,
)

STREAM_LAND_GAME_LOGS = """
SELECT league_id, season, season_type, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
    coalesce(sum(pts), 0)::BIGINT AS total_pts, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM player_game_logs) GROUP BY league_id, season, season_type"""

STREAM_RAW_FILES_TO_FEATURES = f"""
WITH {CSV_FILES_CTES}
SELECT file_id, team_id, team_name, season, {METRIC_FORMULAS}
FROM {team_records_sql("regular_team_stats")}"""

STREAM_TEAM_FEATURES = f"""
SELECT team_id, season, season_type,
    CASE WHEN season_type = 'Playoffs' THEN {PLAYOFF_STAGE_EXPR} END AS playoff_stage, {METRIC_FORMULAS}
FROM (
    SELECT team_id, season, season_type, count(*) FILTER (wl = 'W') AS w,
        {", ".join(f"avg({name}) AS {name}" for name in METRIC_INPUTS)}
    FROM {CURRENT_TEAM_GAMES} GROUP BY team_id, season, season_type)"""

STREAM_STAGE_ALERTS = f"""
SELECT team_id, season, {PLAYOFF_STAGE_EXPR} AS playoff_stage, game_id, game_date,
    (w >= 8)::INT AS deep_playoff_run
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS w
    FROM {CURRENT_TEAM_GAMES}
    WHERE season_type = 'Playoffs' AND wl = 'W' AND game_date IS NOT NULL)
WHERE w IN (4, 8, 12, 16)"""

STREAM_WEEKLY_FEED_HEALTH = f"""
SELECT league_id, date_trunc('week', game_date)::DATE AS week_start, count(*) AS n_rows,
    count(*) FILTER (fetched_at::DATE - game_date > 1) AS n_late,
    max(fetched_at::DATE - game_date)::INT AS max_delay_days,
    count(*) FILTER ({" + ".join(METRIC_INPUTS)} IS NULL) AS n_incomplete
FROM player_game_logs WHERE game_date IS NOT NULL GROUP BY league_id, week_start"""

STREAM_MERGE_PLAYER_STATS = merge_players_sql(CURRENT_BASE, CURRENT_ADVANCED)
