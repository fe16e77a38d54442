"""Streaming jobs that incrementally update team standings from game results and corrections.

Tables and changelogs are bucketed by team, so a batch reads only the buckets for its own teams.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtcast.functions.metrics import METRIC_INPUTS, METRICS, efficiency_metrics
from courtcast.functions.stages import (
    STAGE_WIN_RANGES,
    deep_playoff_run,
    playoff_stage,
    stage_if_playoffs,
)
from courtcast.operators.ranking import top_n_per_group
from courtcast.schemas import (
    PLAYOFFS,
    TEAM_GAME_KEY,
    TEAM_GAME_LOGS,
    TEAM_PHASE_KEY,
    TEAM_SEASON_KEY,
    select_fields,
)
from courtcast.sources.batch_tables import NUM_BUCKETS, HashBuckets, KeyedTable
from courtcast.sources.folders import Folder
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace
from courtcast.streaming.ledger import GameChangelog
from courtcast.streaming.replay import DEFAULT_DELIVERIES, replay_tables

_RESULT_COLUMNS = (*TEAM_GAME_KEY, "fetched_at", "season", "season_type", "wl")
_FEATURE_COLUMNS = (*_RESULT_COLUMNS, *METRIC_INPUTS)
_ALERT_COLUMNS = (*_RESULT_COLUMNS, "game_date")
_TOTAL_COLUMNS = ("gp", "w", *METRIC_INPUTS, *(f"n_{name}" for name in METRIC_INPUTS))
_ALERT_KEY = (*TEAM_SEASON_KEY, "playoff_stage")
_STAGE_WIN_THRESHOLDS = [
    min_wins for min_wins, _ in STAGE_WIN_RANGES.values() if min_wins
]


def team_features_table(folder: Folder, buckets: int = NUM_BUCKETS) -> KeyedTable:
    """Return the table of each team's playoff stage, metrics and underlying running totals."""
    schema = select_fields(TEAM_GAME_LOGS, TEAM_PHASE_KEY).add(
        "playoff_stage", "string"
    )
    for name in (*METRICS, *_TOTAL_COLUMNS):
        schema.add(name, "double" if name in METRICS else "long")
    return KeyedTable(folder, schema, TEAM_PHASE_KEY, HashBuckets("team_id", buckets))


def team_features_writer(
    games: DataFrame, table: KeyedTable, state: Folder
) -> DataStreamWriter:
    """Build a writer that applies each batch's changes to the team totals and upserts them."""
    changelog = GameChangelog(state, _FEATURE_COLUMNS, table.buckets)
    sign = F.col("sign")
    delta_cols = [
        sign.alias("gp"),
        F.when(F.col("wl") == "W", sign).alias("w"),
        *((F.col(name) * sign).alias(name) for name in METRIC_INPUTS),
        *(
            F.when(F.col(name).isNotNull(), sign).alias(f"n_{name}")
            for name in METRIC_INPUTS
        ),
    ]
    sum_cols = [F.zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS]
    derived_cols = [
        stage_if_playoffs(),
        *efficiency_metrics(statistic=lambda name: F.try_divide(name, f"n_{name}")),
        (F.col("gp") == 0).alias(KeyedTable.WITHDRAWN),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = changelog.post(batch_df, batch_id)
        existing_df = table.read(
            before=batch_id, matching=changes.select(*TEAM_PHASE_KEY)
        )
        totals = (
            existing_df.select(*TEAM_PHASE_KEY, *_TOTAL_COLUMNS)
            .unionByName(changes.select(*TEAM_PHASE_KEY, *delta_cols))
            .groupBy(*TEAM_PHASE_KEY)
            .agg(*sum_cols)
        )
        table.upsert(totals.select("*", *derived_cols), batch_id)

    return games.select(*_FEATURE_COLUMNS).writeStream.foreachBatch(process_batch)


def stream_team_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each team's season-to-date metrics and playoff stage from streamed game logs."""
    workspace = Workspace(spark, output_dir)
    table = team_features_table(workspace.tables / "live_team_features", buckets)
    folder = workspace.streams / "live_team_features"
    build_writer = partial(team_features_writer, table=table, state=folder / "ledger")
    games = (
        SourceTables(spark, data_dir).read("team_game_logs").select(*_FEATURE_COLUMNS)
    )
    replay_tables([games], build_writer, folder, deliveries)
    return table.read().drop(*_TOTAL_COLUMNS)


def stage_alerts_table(folder: Folder, buckets: int = NUM_BUCKETS) -> KeyedTable:
    """Return the table of active alerts. Its ``changes`` hold the inserts, updates and deletes."""
    schema = select_fields(TEAM_GAME_LOGS, TEAM_SEASON_KEY).add(
        "playoff_stage", "string"
    )
    schema.add("game_id", "string").add("game_date", "date").add(
        "deep_playoff_run", "integer"
    )
    return KeyedTable(folder, schema, _ALERT_KEY, HashBuckets("team_id", buckets))


def filter_advancing_wins(wins: DataFrame) -> DataFrame:
    """Return the playoff wins that advance a team to a new stage within a season."""
    order_by = ["game_date", "game_id"]
    ranked_wins = top_n_per_group(
        wins, TEAM_SEASON_KEY, order_by, max(_STAGE_WIN_THRESHOLDS), "w"
    )
    return ranked_wins.filter(F.col("w").isin(_STAGE_WIN_THRESHOLDS)).select(
        *TEAM_SEASON_KEY, playoff_stage(), "game_id", "game_date"
    )


def stage_alerts_writer(
    games: DataFrame, table: KeyedTable, state: Folder
) -> DataStreamWriter:
    """Build a writer that recomputes alerts for teams whose wins changed and upserts the diff."""
    changelog = GameChangelog(state, _ALERT_COLUMNS, table.buckets)
    is_playoff_win = (
        (F.col("season_type") == PLAYOFFS)
        & (F.col("wl") == "W")
        & F.col("game_date").isNotNull()
    )
    game = F.struct("game_id", "game_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_teams = (
            changelog.post(batch_df, batch_id).filter(is_playoff_win).select("team_id")
        )
        team_games = changelog.games.read(before=batch_id + 1, matching=affected_teams)
        existing_alerts = table.read(before=batch_id, matching=affected_teams)
        changes = (
            filter_advancing_wins(team_games.filter(is_playoff_win))
            .join(
                existing_alerts.select(*_ALERT_KEY, game.alias("announced")),
                list(_ALERT_KEY),
                "full",
            )
            .filter(~game.eqNullSafe(F.col("announced")))
            .withColumn("deep_playoff_run", deep_playoff_run(F.col("playoff_stage")))
            .withColumn(KeyedTable.WITHDRAWN, F.col("game_id").isNull())
        )
        table.upsert(changes, batch_id)

    return games.select(*_ALERT_COLUMNS).writeStream.foreachBatch(process_batch)


def stream_stage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Emit an alert when a team reaches a new playoff stage, and return the active alerts."""
    workspace = Workspace(spark, output_dir)
    table = stage_alerts_table(workspace.tables / "stage_alerts", buckets)
    folder = workspace.streams / "stage_alerts"
    build_writer = partial(stage_alerts_writer, table=table, state=folder / "ledger")
    games = SourceTables(spark, data_dir).read("team_game_logs").select(*_ALERT_COLUMNS)
    replay_tables([games], build_writer, folder, deliveries)
    return table.read()
