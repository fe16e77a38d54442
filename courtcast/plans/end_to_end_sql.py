"""DuckDB SQL equivalents of the ``end_to_end`` plans that do not require a trained model."""

from courtcast.plans.processing_sql import MERGE_PLAYER_STATS
from courtcast.plans.shared_sql import (
    PLAYOFF_ADVANCED,
    PLAYOFF_PER_GAME_FILTER,
    PLAYOFF_BASE,
    DEFAULT_SEASONS,
)

_REGULAR_PER_GAME_FILTER = "season_type = 'Regular Season' AND per_mode = 'PerGame'"
_PROCESSED_SOURCES = {
    "player_per_game_playoffs": f"FROM {PLAYOFF_BASE}",
    "player_advanced_playoffs": f"FROM {PLAYOFF_ADVANCED}",
    "playoff_team_stats": f"FROM team_season_stats WHERE {PLAYOFF_PER_GAME_FILTER}",
    "regular_team_stats": f"FROM team_season_stats WHERE {_REGULAR_PER_GAME_FILTER}",
    "game_logs": "FROM player_game_logs WHERE season_type = 'Playoffs'",
    "player_stats": MERGE_PLAYER_STATS,
}

PROCESS_COLLECTED_CSV = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, count(*) AS n_rows,
        (SELECT count(*)::INT FROM (DESCRIBE {query}) WHERE NOT suffix(column_name, '_rank'))
            AS n_columns
    FROM ({query}) WHERE season IN ({DEFAULT_SEASONS})"""
    for dataset, query in _PROCESSED_SOURCES.items()
)
