"""DuckDB SQL equivalents of the ``exploration`` plans."""

from collections.abc import Iterable
from itertools import combinations

from courtcast.plans.processing_sql import MERGE_PLAYER_STATS
from courtcast.plans.shared_sql import (
    CURRENT_PLAYER_GAMES,
    CURRENT_PLAYOFF_TEAMS,
    METRIC_NAMES,
)
from courtcast.schemas import ADVANCED_COLUMNS, BOX_COLUMNS

STAGE_PROFILES = f"""
SELECT season, playoff_stage, metric, count(x) AS n_values, avg(x) AS mean_value,
    median(x) AS median_value, stddev_samp(x) AS std_value
FROM {CURRENT_PLAYOFF_TEAMS} UNPIVOT INCLUDE NULLS (x FOR metric IN ({METRIC_NAMES}))
WHERE playoff_stage IS NOT NULL GROUP BY metric, CUBE (season, playoff_stage)"""


def _correlations_sql(source: str, columns: Iterable[str]) -> str:
    def pair_struct_sql(col_a: str, col_b: str) -> str:
        finite_filter = f"FILTER (isfinite({col_a}) AND isfinite({col_b}))"
        return f"""{{'feature_a': '{col_a}', 'feature_b': '{col_b}', 'n_rows': count(*) {finite_filter},
            'correlation': nullif(corr({col_a}, {col_b}) {finite_filter}, 'NaN')}}"""

    pair_structs = ", ".join(
        pair_struct_sql(col_a, col_b)
        for col_a, col_b in combinations(sorted(columns), 2)
    )
    return f"SELECT unnest(pairs, recursive := true) FROM (SELECT [{pair_structs}] AS pairs FROM {source})"


PLAYER_STAT_CORRELATIONS = _correlations_sql(
    f"({MERGE_PLAYER_STATS})", ["age", *BOX_COLUMNS, *ADVANCED_COLUMNS]
)

_RANKED_STATS = "ast fga fta min plus_minus pts reb tov".split()
_AVERAGE_RANKS = ", ".join(
    f"(rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS {name}"
    for name in _RANKED_STATS
)

GAME_LOG_RANK_CORRELATIONS = _correlations_sql(
    f"(SELECT {_AVERAGE_RANKS} FROM {CURRENT_PLAYER_GAMES} WHERE {' + '.join(_RANKED_STATS)} IS NOT NULL)",
    _RANKED_STATS,
)
