"""DuckDB SQL equivalents of the ``players`` plans."""

from courtcast.functions.metrics import METRIC_INPUTS
from courtcast.plans.shared_sql import (
    CURRENT_ADVANCED,
    CURRENT_BASE,
    CURRENT_PLAYER_GAMES,
    METRIC_FORMULAS,
    PLAYOFF_STAGE_EXPR,
)

_PER_GAME_AGGREGATES = ", ".join(
    f"sum({name}) / count(DISTINCT game_id) / {5 if name in ('min', 'plus_minus') else 1} AS {name}"
    for name in METRIC_INPUTS
)

TEAM_FEATURES_FROM_PLAYER_LOGS = f"""
WITH lines AS (
        SELECT *, count(*) FILTER (wl = 'W') OVER game > count(*) FILTER (wl = 'L') OVER game AS won
        FROM {CURRENT_PLAYER_GAMES} WINDOW game AS (PARTITION BY team_id, season, season_type, game_id)),
    teams AS (
        SELECT team_id, season, season_type, count(DISTINCT game_id) FILTER (won) AS w, {_PER_GAME_AGGREGATES}
        FROM lines GROUP BY team_id, season, season_type)
SELECT team_id, season, season_type,
    CASE WHEN season_type = 'Playoffs' THEN {PLAYOFF_STAGE_EXPR} END AS playoff_stage, {METRIC_FORMULAS}
FROM teams"""

PLAYER_CAREER_EFFICIENCY = f"""
SELECT player_id, player_name, n_lines, n_seasons, n_teams, {METRIC_FORMULAS}
FROM (
    SELECT player_id, count(*) AS n_lines, count(DISTINCT season) AS n_seasons,
        count(DISTINCT team_id) AS n_teams,
        first(player_name ORDER BY fetched_at DESC, player_name)
            FILTER (player_name IS NOT NULL) AS player_name,
        {", ".join(f"avg({name}) AS {name}" for name in METRIC_INPUTS)}
    FROM {CURRENT_PLAYER_GAMES} WHERE season_type = 'Playoffs' GROUP BY player_id)"""

PLAYER_ROLLING_FORM = f"""
SELECT player_id, game_id, team_id, game_date, (count(*) OVER history)::INT AS n_prior,
    avg(pts) OVER history AS prior_pts, avg(plus_minus) OVER history AS prior_plus_minus,
    sum(fgm + 0.5e0 * fg3m) FILTER (fga IS NOT NULL) OVER history
        / nullif(sum(fga) FILTER (fgm + fg3m IS NOT NULL) OVER history, 0)
        AS prior_effective_field_goal_pct
FROM {CURRENT_PLAYER_GAMES} WHERE game_date IS NOT NULL
WINDOW history AS (PARTITION BY player_id ORDER BY game_date, game_id, team_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

PRIOR_PLAYOFF_EXPERIENCE = f"""
WITH lines AS (SELECT * FROM {CURRENT_PLAYER_GAMES} WHERE season_type = 'Playoffs'),
    rosters AS (
        SELECT DISTINCT player_id, team_id, season,
            rank() OVER (PARTITION BY player_id ORDER BY season) - 1 AS experience,
            rank() OVER (PARTITION BY player_id, team_id ORDER BY season) - 1 AS with_team
        FROM lines)
SELECT team_id, season, count(*) AS n_players, count(*) FILTER (experience > 0) AS n_veterans,
    count(*) FILTER (with_team > 0) AS n_returning, median(experience) AS median_experience
FROM rosters GROUP BY team_id, season"""

_WEIGHTED_AVERAGES = ", ".join(
    f"sum({name} * played) FILTER (isfinite({name})) / sum(played) FILTER (isfinite({name}))"
    f" AS weighted_{name}"
    for name in ("age", "net_rating", "ts_pct")
)

ROSTER_WEIGHTED_RATINGS = f"""
SELECT team_id, season, count(*) AS n_players, {_WEIGHTED_AVERAGES},
    list_sum(max(played, 3)) / sum(played) AS top_three_share
FROM (
    SELECT team_id, season, b.gp * b.min AS played, b.age, a.net_rating, a.ts_pct
    FROM {CURRENT_BASE} b JOIN {CURRENT_ADVANCED} a USING (player_id, team_id, season))
WHERE isfinite(played) AND played > 0 GROUP BY team_id, season"""
