"""DuckDB SQL equivalents of the queries in ``teams``."""

from courtcast.plans.shared_sql import CURRENT_TEAM_GAMES

PLAYOFF_SERIES_RESULTS = f"""
WITH sides AS (
    SELECT * FROM {CURRENT_TEAM_GAMES} WHERE season_type = 'Playoffs'
    QUALIFY count(*) OVER (PARTITION BY league_id, season, game_id) = 2)
SELECT league_id, season, a.team_id AS team_a, b.team_id AS team_b, count(*) AS n_games,
    count(*) FILTER (a.wl = 'W') AS wins_a, count(*) FILTER (b.wl = 'W') AS wins_b,
    CASE WHEN wins_a >= 4 AND wins_a > wins_b THEN team_a
        WHEN wins_b >= 4 AND wins_b > wins_a THEN team_b END AS winner_id,
    least(min(a.game_date), min(b.game_date)) AS first_date,
    greatest(max(a.game_date), max(b.game_date)) AS last_date
FROM sides a JOIN sides b USING (league_id, season, game_id) WHERE a.team_id < b.team_id
GROUP BY league_id, season, team_a, team_b"""

DEFENSIVE_RATING_SPLITS = f"""
WITH sides AS (
        SELECT * FROM {CURRENT_TEAM_GAMES} QUALIFY count(*) OVER (PARTITION BY game_id) = 2),
    allowed AS (
        SELECT t.team_id, t.season, t.season_type,
            o.pts, o.fgm, o.fga, o.fg3m, o.fta, o.oreb, o.tov,
            CASE WHEN contains(t.matchup, ' vs. ') THEN 'home'
                WHEN contains(t.matchup, ' @ ') THEN 'away' ELSE 'unknown' END AS place
        FROM sides t JOIN sides o ON t.game_id = o.game_id AND t.team_id <> o.team_id)
SELECT team_id, season, season_type, coalesce(place, 'all') AS venue, count(*) AS n_games,
    100e0 * sum(pts) / nullif(sum(fga - oreb + tov) + 0.44e0 * sum(fta), 0) AS def_rating,
    (sum(fgm) + 0.5e0 * sum(fg3m)) / nullif(sum(fga), 0) AS opponent_effective_field_goal_pct
FROM allowed WHERE pts + fgm + fga + fg3m + fta + oreb + tov IS NOT NULL
GROUP BY team_id, season, season_type, ROLLUP (place)"""

LATE_SEASON_MOMENTUM = f"""
SELECT team_id, season, count(*) AS n_games,
    count(*) FILTER (from_end <= 10 AND wl = 'W') AS late_wins,
    avg(plus_minus) FILTER (from_end <= 10) AS late_margin,
    late_margin - avg(plus_minus) AS momentum,
    coalesce(min(from_end) FILTER (wl IS DISTINCT FROM 'W') - 1, count(*)) AS closing_streak
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY team_id, season ORDER BY game_date DESC, game_id DESC) AS from_end
    FROM {CURRENT_TEAM_GAMES}
    WHERE season_type = 'Regular Season' AND game_date IS NOT NULL AND plus_minus IS NOT NULL)
GROUP BY team_id, season"""
