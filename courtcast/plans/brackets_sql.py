"""DuckDB SQL reference queries for ``brackets``."""

from courtcast.plans.shared_sql import CURRENT_PLAYOFF_TEAMS, CURRENT_REGULAR_TEAMS


def _next_round_sql(
    teams_table: str, p_reach_col: str, sub_bracket_size: int, p_advance_col: str
) -> str:
    """Build a subquery that adds each team's probability of advancing to the next round.

    Winning a best-of-seven series is as likely as winning at least four of seven games.
    """
    return f"""(
    SELECT a.*, (
        SELECT a.{p_reach_col} * sum(
            chance * (35 * p^4 * (1-p)^3 + 21 * p^5 * (1-p)^2 + 7 * p^6 * (1-p) + p^7))
        FROM (
            SELECT b.{p_reach_col} AS chance, a.strength / (a.strength + b.strength) AS p FROM {teams_table} b
            WHERE b.league_id = a.league_id AND b.season = a.season
                AND b.slot // {2 * sub_bracket_size} = a.slot // {2 * sub_bracket_size}
                AND b.slot // {sub_bracket_size} <> a.slot // {sub_bracket_size})
        ) AS {p_advance_col}
    FROM {teams_table} a)"""


PLAYOFF_BRACKET_ODDS = f"""
WITH seeded AS (
    SELECT league_id, season, team_id, (w + 1) / (l + 1) AS strength, 1e0 AS p_first_round,
        (row_number() OVER (PARTITION BY league_id, season ORDER BY strength DESC, team_id))::INT
            AS seed
    FROM {CURRENT_REGULAR_TEAMS} WHERE w >= 0 AND l >= 0
    QUALIFY seed <= 16 AND count(*) OVER (PARTITION BY league_id, season) >= 16),
    sixteen AS (
        SELECT *, list_position([1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15], seed) - 1
            AS slot
        FROM seeded),
    eight AS {_next_round_sql("sixteen", "p_first_round", 1, "p_second_round")},
    four AS {_next_round_sql("eight", "p_second_round", 2, "p_deep_run")},
    two AS {_next_round_sql("four", "p_deep_run", 4, "p_finals")}
SELECT league_id, season, team_id, seed, p_second_round, p_deep_run, p_finals, p_champion
FROM {_next_round_sql("two", "p_finals", 8, "p_champion")}"""

TEAM_PLAYOFF_HISTORY = f"""
SELECT r.team_id, r.league_id, r.season, count(p.w) AS n_appearances,
    coalesce(sum(p.w), 0)::BIGINT AS prior_wins, count(*) FILTER (p.w >= 8) AS n_deep_runs,
    max(p.season) AS last_playoff_season, arg_max(p.w, p.season) AS last_playoff_wins
FROM {CURRENT_REGULAR_TEAMS} r LEFT JOIN {CURRENT_PLAYOFF_TEAMS} p
    ON p.team_id = r.team_id AND p.season < r.season AND p.w BETWEEN 0 AND 20
GROUP BY r.team_id, r.league_id, r.season"""
