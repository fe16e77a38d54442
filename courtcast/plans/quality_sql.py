"""DuckDB SQL equivalents of the queries in ``quality``."""

from courtcast.functions.metrics import METRICS
from courtcast.plans.shared_sql import (
    CURRENT_PLAYER_GAMES,
    CURRENT_PLAYOFF_TEAMS,
    CURRENT_TEAM_GAMES,
    FEATURE_NAMES,
    PLAYOFF_ADVANCED,
    PLAYOFF_BASE,
    PLAYOFF_TEAMS,
    TEAM_METRICS,
    latest,
)

_COUNT_COLUMNS = (
    "min, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, tov, stl, blk, pf, pts"
)

VALIDATE_PLAYER_GAME_LOGS = f"""
SELECT game_id, team_id, player_id, fetched_at, concat_ws(',',
    CASE WHEN game_date IS NULL OR plus_minus IS NULL OR list_count([{_COUNT_COLUMNS}]) < 16
        THEN 'missing' END,
    CASE WHEN coalesce(wl, '') NOT IN ('W', 'L') THEN 'result' END,
    CASE WHEN list_min([{_COUNT_COLUMNS}]) < 0 THEN 'negative' END,
    CASE WHEN fgm > fga OR fg3m > fg3a OR ftm > fta OR fg3m > fgm OR fg3a > fga THEN 'shots' END,
    CASE WHEN reb <> oreb + dreb THEN 'rebounds' END,
    CASE WHEN pts <> 2 * fgm + fg3m + ftm THEN 'points' END) AS reasons
FROM player_game_logs WHERE reasons <> ''"""

_MISSING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in ("team_name", "playoff_stage", *METRICS)
)

INCOMPLETE_ROW_REPORT = f"""
SELECT team_id, season, fetched_at, concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS missing_columns,
    playoff_stage IS NOT NULL AND list_count([{FEATURE_NAMES}]) = 6 AS model_could_use
FROM {PLAYOFF_TEAMS} WHERE missing_columns <> ''"""

PLAYER_MERGE_AUDIT = f"""
SELECT player_id, team_id, season,
    count(*) FILTER (is_base) AS n_base, count(*) FILTER (NOT is_base) AS n_advanced,
    n_base * n_advanced AS n_merged,
    CASE WHEN n_advanced = 0 THEN 'base_only' WHEN n_base = 0 THEN 'advanced_only'
        ELSE 'multiplied' END AS problem
FROM (SELECT player_id, team_id, season, true AS is_base FROM {PLAYOFF_BASE}
      UNION ALL SELECT player_id, team_id, season, false FROM {PLAYOFF_ADVANCED})
GROUP BY player_id, team_id, season HAVING NOT (n_base = 1 AND n_advanced = 1)"""

RECONCILE_PLAYER_AND_TEAM_LOGS = f"""
WITH totals AS (
        SELECT game_id, team_id, stat, count(*) AS n_lines,
            coalesce(sum(amount), 0)::BIGINT AS player_total
        FROM {CURRENT_PLAYER_GAMES} UNPIVOT INCLUDE NULLS (amount FOR stat IN (pts, fga, reb, ast, tov))
        GROUP BY game_id, team_id, stat),
    teams AS (
        SELECT game_id, team_id, stat, team_value
        FROM {CURRENT_TEAM_GAMES} UNPIVOT (team_value FOR stat IN (pts, fga, reb, ast, tov)))
SELECT * FROM totals LEFT JOIN teams USING (game_id, team_id, stat)
WHERE team_value IS DISTINCT FROM player_total"""

RECONCILE_SEASON_STATS_WITH_LOGS = f"""
WITH logged AS (
        SELECT team_id, season, season_type, count(*) AS log_gp,
            count(*) FILTER (wl = 'W') AS log_w, avg(pts) AS log_pts
        FROM {CURRENT_TEAM_GAMES} GROUP BY team_id, season, season_type),
    published AS (
        SELECT team_id, season, season_type, gp, w, CASE WHEN isfinite(pts) THEN pts END AS pts
        FROM {latest(TEAM_METRICS, "team_id, season, season_type")})
SELECT *, coalesce(gp = log_gp AND w = log_w AND abs(pts - log_pts) <= 0.051, false) AS agrees
FROM logged LEFT JOIN published USING (team_id, season, season_type)"""

BRACKET_LABEL_CHECK = f"""
SELECT league_id, season,
    count(*) FILTER (w BETWEEN 0 AND 3) AS n_first_round,
    count(*) FILTER (w BETWEEN 4 AND 7) AS n_second_round,
    count(*) FILTER (w BETWEEN 8 AND 11) AS n_conference_finals,
    count(*) FILTER (w BETWEEN 12 AND 15) AS n_finals,
    count(*) FILTER (w BETWEEN 16 AND 20) AS n_champion,
    count(*) FILTER (playoff_stage IS NULL) AS n_unlabelled,
    [n_first_round, n_second_round, n_conference_finals, n_finals, n_champion, n_unlabelled]
        = [8, 4, 2, 1, 1, 0] AS is_valid
FROM {CURRENT_PLAYOFF_TEAMS} GROUP BY league_id, season"""

NUMERIC_COLUMN_PROFILE = f"""
SELECT season, column_name, count(x) AS n_values, count(*) - count(x) AS n_null,
    count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value,
    sqrt((n_values * sum(x::HUGEINT * x) - sum(x) * sum(x)) / nullif(n_values * (n_values - 1), 0))
        AS std_value
FROM player_game_logs
UNPIVOT INCLUDE NULLS (x FOR column_name IN (player_id, team_id, {_COUNT_COLUMNS}, plus_minus, league_id))
GROUP BY season, column_name"""

FEATURE_DRIFT = f"""
WITH teams AS (SELECT *, season = max(season) OVER () AS is_latest FROM {CURRENT_PLAYOFF_TEAMS}),
    rounded AS (
        SELECT feature, is_latest, round(raw, 9) AS x
        FROM teams UNPIVOT INCLUDE NULLS (raw FOR feature IN ({FEATURE_NAMES}))),
    shares AS (
        SELECT *,
            count(x) FILTER (is_latest) OVER up_to
                / nullif(count(x) FILTER (is_latest) OVER whole, 0) AS latest_share,
            count(x) FILTER (NOT is_latest) OVER up_to
                / nullif(count(x) FILTER (NOT is_latest) OVER whole, 0) AS earlier_share
        FROM rounded
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(x) FILTER (is_latest) AS n_latest,
    count(x) FILTER (NOT is_latest) AS n_earlier, avg(x) FILTER (is_latest) AS mean_latest,
    avg(x) FILTER (NOT is_latest) AS mean_earlier,
    max(abs(latest_share - earlier_share)) AS ks_distance
FROM shares GROUP BY feature"""
