"""DuckDB SQL reference queries for ``baselines``."""

from courtcast.plans.shared_sql import (
    CURRENT_PLAYOFF_TEAMS,
    CURRENT_REGULAR_TEAMS,
    METRIC_FORMULAS,
    METRIC_NAMES,
    PLAYOFF_TEAMS,
    auc_by_group_sql,
)

_RANKING_ORDER = "score DESC, team_name NULLS LAST, team_id"


def _scored_teams_sql(teams_table: str) -> str:
    return f"""(
    SELECT league_id, team_id, team_name, season, plus_minus + 0e0 AS score, (w >= 8)::INT AS actual
    FROM {teams_table} WHERE w BETWEEN 0 AND 20 AND plus_minus IS NOT NULL)"""


SEASON_ROC_AUC = auc_by_group_sql("season", _scored_teams_sql(PLAYOFF_TEAMS))

ROC_CURVE = f"""
SELECT DISTINCT score AS threshold,
    count(*) FILTER (actual = 1) OVER at_least AS true_positives,
    count(*) FILTER (actual = 0) OVER at_least AS false_positives,
    true_positives / nullif(count(*) FILTER (actual = 1) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(count(*) FILTER (actual = 0) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_rate
FROM {_scored_teams_sql(PLAYOFF_TEAMS)} WINDOW at_least AS (ORDER BY score DESC)"""

TOP_CONTENDERS = f"""
SELECT league_id, season,
    (row_number() OVER (PARTITION BY league_id, season ORDER BY {_RANKING_ORDER}))::INT AS place,
    team_id, team_name, score, actual
FROM {_scored_teams_sql(CURRENT_PLAYOFF_TEAMS)} QUALIFY place <= 4"""

ACTUAL_DEEP_RUN_RANKS = f"""
WITH teams AS {_scored_teams_sql(CURRENT_PLAYOFF_TEAMS)}
SELECT row_number() OVER (ORDER BY {_RANKING_ORDER}) AS place, team_id, team_name, season, score,
    count(*) OVER () AS n_ranked
FROM teams WHERE season = (SELECT max(season) FROM teams WHERE NOT contains(season, '-reg'))
QUALIFY actual = 1"""

TOP_FOUR_HIT_RATE = f"""
WITH candidates AS (
        SELECT p.league_id, season, team_id, p.team_name, r.plus_minus AS score, p.w >= 8 AS deep
        FROM {CURRENT_PLAYOFF_TEAMS} p JOIN {CURRENT_REGULAR_TEAMS} r USING (team_id, season)
        WHERE p.w BETWEEN 0 AND 20 AND r.plus_minus IS NOT NULL),
    picks AS (
        SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY {_RANKING_ORDER}) <= 4
            AS picked
        FROM candidates),
    leagues AS (
        SELECT season, count(*) FILTER (picked) AS picks, count(*) FILTER (deep) AS positives,
            count(*) FILTER (picked AND deep) AS hits
        FROM picks GROUP BY league_id, season)
SELECT season, count(*) AS n_leagues, sum(picks)::BIGINT AS n_picked,
    sum(positives)::BIGINT AS n_positive, sum(hits)::BIGINT AS n_hits,
    n_hits / n_picked AS hit_rate, count(*) FILTER (hits = 4) AS n_perfect_leagues
FROM leagues GROUP BY season"""

METRIC_AUC_SCREEN = f"""
WITH playoffs AS {CURRENT_PLAYOFF_TEAMS}, regular AS {CURRENT_REGULAR_TEAMS},
    outcomes AS (
        SELECT team_id, season, (w >= 8)::INT AS actual
        FROM playoffs SEMI JOIN regular USING (team_id, season) WHERE w BETWEEN 0 AND 20),
    labelled AS (
        SELECT * FROM (FROM playoffs UNION ALL FROM regular) JOIN outcomes USING (team_id, season)),
    scores AS (
        SELECT season_type, metric, actual, round(x, 9) AS score
        FROM labelled UNPIVOT INCLUDE NULLS (x FOR metric IN ({METRIC_NAMES})))
{auc_by_group_sql("season_type, metric", "scores")}"""

APPROX_GAME_AUC = f"""
WITH lines AS (
        SELECT (wl = 'W')::INT AS actual, {METRIC_FORMULAS}
        FROM player_game_logs WHERE wl IN ('W', 'L')),
    scores AS (SELECT * FROM lines UNPIVOT INCLUDE NULLS (score FOR metric IN ({METRIC_NAMES})))
{auc_by_group_sql("metric", "scores")}"""
