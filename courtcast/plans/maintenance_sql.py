"""DuckDB SQL equivalents of the ``maintenance`` plans."""

from courtcast.functions.metrics import METRIC_INPUTS
from courtcast.plans.shared_sql import (
    CURRENT_PLAYER_GAMES,
    METRIC_NAMES,
    TEAM_METRICS,
    latest,
    nan_to_null_sql,
)

UPSERT_PLAYER_GAME_LOGS = f"SELECT * FROM {CURRENT_PLAYER_GAMES}"

REFRESH_CHANGED_SEASONS = f"""
SELECT team_id, season, season_type, team_name, {METRIC_NAMES},
    max(fetched_at) OVER (PARTITION BY season, season_type) >= TIMESTAMP '2024-06-25' AS rewritten
FROM {latest(TEAM_METRICS, "team_id, season, season_type")}"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER history THEN '{name}' END"
    for name in ("w", *METRIC_INPUTS)
)
_HISTORY_WINDOW = "history AS (PARTITION BY team_id, season, season_type, per_mode ORDER BY fetched_at)"

TEAM_STAT_REVISIONS = f"""
WITH fetches AS (
        SELECT DISTINCT team_id, season, season_type, per_mode, fetched_at, w,
            {nan_to_null_sql(METRIC_INPUTS)}
        FROM team_season_stats),
    compared AS (
        SELECT *, CASE WHEN row_number() OVER history > 1
            THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
        FROM fetches WINDOW {_HISTORY_WINDOW})
SELECT team_id, season, season_type, per_mode, (row_number() OVER history)::INT AS version_no,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to, changed_columns,
    w, {", ".join(METRIC_INPUTS)}
FROM compared WHERE changed_columns IS DISTINCT FROM '' WINDOW {_HISTORY_WINDOW}"""
