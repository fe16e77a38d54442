"""DuckDB SQL equivalents of the ``collection`` plans."""

from courtcast.plans.shared_sql import (
    PLAYOFF_PER_GAME_FILTER,
    DEFAULT_SEASONS,
    nan_to_null_sql,
)
from courtcast.schemas import TEAM_AVERAGES

COLLECT_RAW_DATASETS = f"""
SELECT dataset, season, count(*) AS n_rows, count(DISTINCT team_id) AS n_teams,
    sum(min) FILTER (isfinite(min)) AS total_min
FROM (
    SELECT 'player_per_game_playoffs' AS dataset, season, team_id, min
    FROM player_base_stats WHERE {PLAYOFF_PER_GAME_FILTER}
    UNION ALL SELECT 'player_advanced_playoffs', season, team_id, min
    FROM player_advanced_stats WHERE {PLAYOFF_PER_GAME_FILTER}
    UNION ALL SELECT 'playoff_team_stats', season, team_id, min
    FROM team_season_stats WHERE {PLAYOFF_PER_GAME_FILTER}
    UNION ALL SELECT 'regular_team_stats', season, team_id, min
    FROM team_season_stats WHERE season_type = 'Regular Season' AND per_mode = 'PerGame'
    UNION ALL SELECT 'game_logs', season, team_id, min
    FROM player_game_logs WHERE season_type = 'Playoffs')
WHERE season IN ({DEFAULT_SEASONS})
GROUP BY dataset, season"""

COLLECT_RESUME_AFTER_STOP = f"""
SELECT season, CASE WHEN season <= '2019-20' THEN 1 ELSE 2 END AS finished_by_run,
    count(game_id) AS n_rows, count(DISTINCT game_id) AS n_games,
    coalesce(sum(pts), 0)::BIGINT AS total_pts
FROM (SELECT unnest([{DEFAULT_SEASONS}]) AS season)
LEFT JOIN (SELECT * FROM player_game_logs WHERE season_type = 'Playoffs') USING (season)
GROUP BY season"""

_VALIDATED_RESPONSES_CTES = """
    parsed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END -> '$.resultSets[0]' AS result
        FROM stat_responses),
    judged AS (
        SELECT *, coalesce(http_status = 200 AND json_type(result, '$.headers') = 'ARRAY'
            AND json_type(result, '$.rowSet') = 'ARRAY', false) AS good
        FROM parsed)"""


def _typed_cell_sql(name: str, sql_type: str, json_types: str) -> str:
    cell_expr = f"cells[list_position(headers, '{name}')]"
    cast_expr = f"try_cast({cell_expr} ->> '$' AS {sql_type})"
    is_finite = f"isfinite({cast_expr})" if sql_type == "DOUBLE" else "true"
    is_valid = f"json_type({cell_expr}) IN ({json_types}) AND {is_finite}"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_DECIMAL_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE', 'VARCHAR'"

INGEST_STAT_RESPONSES = f"""
WITH {_VALIDATED_RESPONSES_CTES},
    chosen AS (
        SELECT * FROM judged WHERE good
        QUALIFY row_number() OVER (PARTITION BY league_id, season, season_type, per_mode
            ORDER BY fetched_at DESC, response_id DESC) = 1),
    entries AS (
        SELECT *, list_transform(result ->> '$.headers[*]', lambda h: lower(h)) AS headers,
            unnest(result -> '$.rowSet[*]') AS entry
        FROM chosen)
SELECT response_id, league_id, season, season_type, per_mode,
    {_typed_cell_sql("team_id", "BIGINT", _JSON_INTEGER_TYPES)}, {_typed_cell_sql("team_name", "VARCHAR", "'VARCHAR'")},
    {", ".join(_typed_cell_sql(name, "BIGINT", _JSON_INTEGER_TYPES) for name in ("gp", "w", "l"))},
    {", ".join(_typed_cell_sql(name, "DOUBLE", _JSON_DECIMAL_TYPES) for name in TEAM_AVERAGES)}
FROM (SELECT *, entry -> '$[*]' AS cells FROM entries)
WHERE json_type(entry) = 'ARRAY' AND len(cells) = len(headers)"""

COLLECTION_COVERAGE = f"""
WITH {_VALIDATED_RESPONSES_CTES},
    expected AS (
        SELECT *, unnest(['Playoffs', 'Regular Season']) AS season_type
        FROM (SELECT DISTINCT league_id, unnest([{DEFAULT_SEASONS}]) AS season FROM stat_responses))
SELECT league_id, season, season_type, count(response_id) AS n_attempts,
    count(*) FILTER (good) AS n_good,
    CASE WHEN n_attempts = 0 THEN 'never_asked'
        WHEN last(json_array_length(result, '$.rowSet') ORDER BY fetched_at, response_id)
            FILTER (good) = 0 THEN 'empty'
        WHEN n_good > 0 THEN 'complete'
        WHEN bool_or(attempt >= 5 AND http_status IS NULL) THEN 'retries_exhausted'
        ELSE 'failed' END AS outcome
FROM expected
LEFT JOIN (SELECT * FROM judged WHERE per_mode = 'PerGame') USING (league_id, season, season_type)
GROUP BY league_id, season, season_type"""

LOAD_PLAYER_STATS = """
SELECT * FROM player_advanced_stats
WHERE per_mode = 'Totals' AND season_type = 'Playoffs'
    AND season IN ('2022-23', '2023-24', '2024-25')"""

LOAD_TEAM_STATS = f"""
SELECT * REPLACE ({nan_to_null_sql(TEAM_AVERAGES)})
FROM team_season_stats
WHERE per_mode = 'PerGame' AND season_type = 'Regular Season'
    AND season IN ('2011-12', '2023-24', '2024-25')"""

LOAD_GAME_LOGS = f"""
SELECT * FROM team_game_logs WHERE season_type = 'Playoffs' AND season IN ({DEFAULT_SEASONS})"""

EXPORT_GAME_LOGS_CSV = """
SELECT * REPLACE (nullif(player_name, '') AS player_name, nullif(game_id, '') AS game_id,
    nullif(wl, '') AS wl, nullif(season, '') AS season, nullif(season_type, '') AS season_type)
FROM player_game_logs"""
