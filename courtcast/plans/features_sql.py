"""DuckDB SQL equivalents of the ``features`` plans."""

from courtcast.functions.metrics import METRICS, MODEL_FEATURES
from courtcast.plans.shared_sql import (
    CSV_FILES_CTES,
    CURRENT_PLAYOFF_TEAMS,
    CURRENT_REGULAR_TEAMS,
    METRIC_FORMULAS,
    METRIC_NAMES,
    PLAYOFF_TEAMS,
    REGULAR_TEAMS,
    PLAYOFF_STAGE_EXPR,
    team_records_sql,
)

PLAYOFF_MODELING_DATASET = f"""
SELECT team_id, team_name, season, playoff_stage, {METRIC_NAMES} FROM {PLAYOFF_TEAMS}"""

REGULAR_MODELING_DATASET = (
    f"SELECT team_id, team_name, season, {METRIC_NAMES} FROM {REGULAR_TEAMS}"
)

BUILD_FEATURE_LAYER = f"""
WITH {CSV_FILES_CTES}
SELECT team_id, team_name, season, {PLAYOFF_STAGE_EXPR} AS playoff_stage, {METRIC_FORMULAS}
FROM {team_records_sql("playoff_team_stats")}"""


def _matrix_row_sql(row: str) -> str:
    corr_exprs = (
        f"round_even(nullif(corr({row}, {column}), 'NaN') * 100, 0) / 100 + 0e0 AS {column}"
        for column in ("team_id", *METRICS)
    )
    return f"SELECT '{row}' AS feature, {', '.join(corr_exprs)} FROM teams"


CORRELATION_MATRIX = f"""
WITH teams AS {PLAYOFF_TEAMS}
{" UNION ALL ".join(map(_matrix_row_sql, ("team_id", *METRICS)))}"""

REGULAR_BESIDE_PLAYOFF_FEATURES = f"""
SELECT team_id, r.team_name, season, {", ".join(f"r.{name} AS reg_{name}" for name in METRICS)},
    p.fetched_at IS NOT NULL AS made_playoffs, p.playoff_stage,
    {", ".join(f"p.{name}" for name in METRICS)}
FROM {CURRENT_REGULAR_TEAMS} r LEFT JOIN {CURRENT_PLAYOFF_TEAMS} p USING (team_id, season)"""


def _z_score_sql(name: str) -> str:
    return f"""CASE WHEN min({name}) OVER peers < max({name}) OVER peers
        THEN ({name} - avg({name}) OVER peers) / stddev_samp({name}) OVER peers END AS z_{name}"""


SEASON_STANDARDIZED_FEATURES = f"""
SELECT team_id, season, {", ".join(map(_z_score_sql, MODEL_FEATURES))}
FROM {CURRENT_PLAYOFF_TEAMS} WINDOW peers AS (PARTITION BY season)"""
