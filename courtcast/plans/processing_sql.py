"""DuckDB SQL equivalents of the ``processing`` plans."""

from courtcast.plans.shared_sql import (
    CSV_FILES_CTES,
    PLAYOFF_ADVANCED,
    PLAYOFF_BASE,
    csv_columns_sql,
    merge_players_sql,
)
from courtcast.schemas import BOX_COLUMNS, TEAM_AVERAGES

PROCESS_RAW_FOLDER = f"""
WITH {CSV_FILES_CTES}
SELECT dataset, count(*) AS n_files, count(*) FILTER (NOT accepted) AS n_rejected_files,
    (SELECT count(*) FROM records r WHERE r.dataset = h.dataset AND kept) AS n_rows,
    (SELECT count(*) FROM records r WHERE r.dataset = h.dataset AND NOT kept) AS n_quarantined,
    coalesce(array_to_string(list_sort(list_filter(
        list_distinct(flatten(list(names) FILTER (accepted))),
        lambda name: NOT suffix(name, '_rank'))), ','), '') AS column_names
FROM headers h GROUP BY dataset"""

CLEAN_CSV_HEADERS = f"""
WITH {CSV_FILES_CTES}
SELECT *, suffix(clean_name, '_rank') AS is_dropped,
    count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
FROM (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM headers)"""

SCAN_TEAM_STATS_CSV = f"""
WITH {CSV_FILES_CTES}
SELECT file_id, dataset, {csv_columns_sql("BIGINT", "team_id")}, {csv_columns_sql("VARCHAR", "team_name")},
    {csv_columns_sql("BIGINT", "gp w l")}, {csv_columns_sql("DOUBLE", " ".join(TEAM_AVERAGES))},
    {csv_columns_sql("VARCHAR", "season")}
FROM records
WHERE kept
    AND file_name IN ('playoff_team_stats_2015_2025.csv', 'regular_team_stats_2015_2025.csv')"""

SCAN_GAME_LOG_CSV = f"""
WITH {CSV_FILES_CTES}
SELECT file_id, line_no, {csv_columns_sql("BIGINT", "player_id")},
    {csv_columns_sql("VARCHAR", "player_name")},
    {csv_columns_sql("BIGINT", "team_id")}, {csv_columns_sql("VARCHAR", "game_id")},
    {csv_columns_sql("DATE", "game_date")}, {csv_columns_sql("VARCHAR", "wl")},
    {csv_columns_sql("BIGINT", " ".join(BOX_COLUMNS))}, {csv_columns_sql("VARCHAR", "season")}
FROM records WHERE kept AND file_name = 'game_logs_2015_2025.csv'"""

MERGE_PLAYER_STATS = merge_players_sql(PLAYOFF_BASE, PLAYOFF_ADVANCED)
