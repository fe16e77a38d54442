"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

FINITE_INPUTS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in "min fgm fga fg3m fg3a fta oreb dreb reb ast tov plus_minus".split()
)

METRIC_FORMULAS = """
    (fgm + 0.5e0 * fg3m) / nullif(fga, 0) AS effective_field_goal_pct,
    tov * 100e0 / nullif(fga + fta * 0.44e0 + ast + tov, 0) AS turnover_ratio,
    oreb / nullif(reb, 0) AS offensive_rebound_rate,
    ast / nullif(tov, 0) AS assist_turnover_ratio,
    fg3a / nullif(fga, 0) AS three_point_rate,
    fta / nullif(fga, 0) AS free_throw_rate,
    reb / nullif(min, 0) AS rebound_rate,
    dreb / nullif(reb, 0) AS defensive_rebound_rate,
    plus_minus::DOUBLE AS net_rating_proxy"""

METRIC_NAMES = """effective_field_goal_pct, turnover_ratio, offensive_rebound_rate,
    assist_turnover_ratio, three_point_rate, free_throw_rate, rebound_rate,
    defensive_rebound_rate, net_rating_proxy"""

FEATURE_NAMES = """effective_field_goal_pct, turnover_ratio, offensive_rebound_rate,
    assist_turnover_ratio, free_throw_rate, net_rating_proxy"""

PLAYOFF_STAGE_EXPR = """CASE
    WHEN w BETWEEN 0 AND 3 THEN 'First Round'
    WHEN w BETWEEN 4 AND 7 THEN 'Second Round'
    WHEN w BETWEEN 8 AND 11 THEN 'Conference Finals'
    WHEN w BETWEEN 12 AND 15 THEN 'Finals'
    WHEN w BETWEEN 16 AND 20 THEN 'Champion' END"""

DEFAULT_SEASONS = """'2015-16', '2016-17', '2017-18', '2018-19', '2019-20',
    '2020-21', '2021-22', '2022-23', '2023-24', '2024-25'"""

PLAYOFF_PER_GAME_FILTER = "season_type = 'Playoffs' AND per_mode = 'PerGame'"


def nan_to_null_sql(columns: Iterable[str]) -> str:
    """Build SELECT expressions that replace NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) OR isinf({name}) THEN {name} END AS {name}"
        for name in columns
    )


def latest(source: str, key: str) -> str:
    """Build a subquery that keeps the most recently fetched row for each key."""
    return f"""(SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC) = 1)"""


def auc_by_group_sql(group: str, source: str) -> str:
    """Build a rank-sum ROC-AUC query per group. ``source`` must have ``score`` and ``actual``."""
    return f"""
    SELECT {group},
        count(score) FILTER (actual = 1) AS n_positive,
        count(score) FILTER (actual = 0) AS n_negative,
        (sum(mid_rank) FILTER (actual = 1 AND score IS NOT NULL)
            - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group} ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY {group}, score) - 1) / 2 AS mid_rank
        FROM {source})
    GROUP BY {group}"""


TEAM_METRICS = f"""(
    SELECT *, {PLAYOFF_STAGE_EXPR} AS playoff_stage, {METRIC_FORMULAS}
    FROM (SELECT * REPLACE ({FINITE_INPUTS}) FROM team_season_stats WHERE per_mode = 'PerGame'))"""
PLAYOFF_TEAMS = f"(SELECT * FROM {TEAM_METRICS} WHERE season_type = 'Playoffs')"
REGULAR_TEAMS = f"(SELECT * FROM {TEAM_METRICS} WHERE season_type = 'Regular Season')"
CURRENT_PLAYOFF_TEAMS = latest(PLAYOFF_TEAMS, "team_id, season")
CURRENT_REGULAR_TEAMS = latest(REGULAR_TEAMS, "team_id, season")
CURRENT_TEAM_GAMES = latest("team_game_logs", "game_id, team_id")
CURRENT_PLAYER_GAMES = latest("player_game_logs", "game_id, team_id, player_id")

PLAYOFF_BASE = f"(SELECT * FROM player_base_stats WHERE {PLAYOFF_PER_GAME_FILTER})"
PLAYOFF_ADVANCED = (
    f"(SELECT * FROM player_advanced_stats WHERE {PLAYOFF_PER_GAME_FILTER})"
)
CURRENT_BASE = latest(PLAYOFF_BASE, "player_id, team_id, season")
CURRENT_ADVANCED = latest(PLAYOFF_ADVANCED, "player_id, team_id, season")


def merge_players_sql(base: str, advanced: str) -> str:
    """Build a query that joins base and advanced player stats on player, season and team."""
    return f"""
    SELECT b.* EXCLUDE (gp_rank, pts_rank), a.off_rating, a.def_rating, a.net_rating,
        a.ast_pct, a.reb_pct, a.ts_pct, a.usg_pct, a.pace
    FROM {base} b JOIN {advanced} a
        ON b.player_id = a.player_id AND b.season = a.season
        AND b.team_id IS NOT DISTINCT FROM a.team_id"""


FORECAST_EXAMPLES = f"""(
    SELECT * FROM (
        SELECT *, (w >= 8)::INT AS actual, false AS auxiliary FROM {PLAYOFF_TEAMS}
        UNION ALL
        SELECT * REPLACE (season || '-reg' AS season, 'Unknown' AS playoff_stage), 0, true
        FROM {REGULAR_TEAMS} WHERE season = (SELECT max(season) FROM {REGULAR_TEAMS}))
    WHERE team_name IS NOT NULL AND playoff_stage IS NOT NULL
        AND list_count([{METRIC_NAMES}]) = 9)"""

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""


def _split_fields_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


# CSV parsing CTEs: ``headers`` has one row per file and ``records`` has one row per data line.
CSV_FILES_CTES = rf"""
    files AS (
        SELECT *, replace(file_name[:-5], '_2015_2025', '') AS dataset,
            regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM raw_files WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/')),
    split_lines AS (
        SELECT *, {_split_fields_sql("line")} AS fields,
            line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
        FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
              FROM files)
        WHERE line <> ''),
    headers AS (
        SELECT file_id, file_name, dataset, fields AS raw_names,
            list_transform(fields, lambda f:
                replace(regexp_replace(lower(f), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_'))
                AS names,
            coalesce(list_unique(names) = len(names), false) AS accepted
        FROM files LEFT JOIN (SELECT * FROM split_lines WHERE is_header) USING (file_id)),
    records AS (
        SELECT file_id, file_name, dataset, line_no, names, fields,
            coalesce(len(fields) <= len(names), false) AS kept
        FROM split_lines JOIN headers USING (file_id) WHERE accepted AND NOT is_header)"""


def csv_columns_sql(sql_type: str, columns: str) -> str:
    """Build SELECT expressions that parse the given ``records`` columns as ``sql_type``."""

    def parse_column(name: str) -> str:
        raw_expr = f"fields[list_position(names, '{name}')]"
        if sql_type == "VARCHAR":
            return f"CASE WHEN {raw_expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {raw_expr} END"
        cast_expr = f"try_cast({raw_expr} AS {sql_type})"
        if sql_type == "BIGINT":
            # Reject fractional values, which DuckDB would otherwise round when casting.
            return rf"CASE WHEN trim({raw_expr}) SIMILAR TO '[+-]?\d+(\.0+)?' THEN {cast_expr} END"
        return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"

    return ", ".join(f"{parse_column(name)} AS {name}" for name in columns.split())


def team_records_sql(dataset: str) -> str:
    """Build a subquery that selects one team dataset's metric inputs from ``records``."""
    return f"""(
    SELECT file_id, {csv_columns_sql("BIGINT", "team_id w")},
        {csv_columns_sql("VARCHAR", "team_name season")},
        {csv_columns_sql("DOUBLE", "min fgm fga fg3m fg3a fta oreb dreb reb ast tov plus_minus")}
    FROM records WHERE kept AND file_name = '{dataset}_2015_2025.csv')"""
