"""Stateful streaming aggregations that upsert the keys changed by each micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtcast.functions.metrics import METRIC_INPUTS
from courtcast.operators.columns import drop_rank_columns, union_by_name
from courtcast.schemas import PLAYER_SEASON_KEY, PLAYOFFS
from courtcast.sources.batch_tables import KeyedTable
from courtcast.sources.tables import SourceTables, filter_per_game
from courtcast.sources.workspace import Workspace
from courtcast.streaming.replay import DEFAULT_DELIVERIES, replay_tables

WEEK_KEY = ("league_id", "week_start")
EXPECTED_DELAY_DAYS = 1


def upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the updates of a streaming aggregation into ``table``."""
    return aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)


def aggregate_weekly_health(lines: DataFrame) -> DataFrame:
    """Aggregate row counts, lateness and completeness by league and game week (starting Monday)."""
    delay_days = F.datediff(F.col("fetched_at").cast("date"), "game_date")
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in METRIC_INPUTS))
    return (
        lines.filter(F.col("game_date").isNotNull())
        .groupBy("league_id", F.trunc("game_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(delay_days > EXPECTED_DELAY_DAYS).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
            F.count_if(is_incomplete).alias("n_incomplete"),
        )
    )


def weekly_health_writer(lines: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the results of ``aggregate_weekly_health`` into ``table``."""
    return upsert_writer(aggregate_weekly_health(lines), table)


def stream_weekly_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain weekly volume, lateness and completeness metrics for the box score feed."""
    workspace = Workspace(spark, output_dir)
    lines = SourceTables(spark, data_dir).read("player_game_logs")
    lines = lines.select("league_id", "game_date", "fetched_at", *METRIC_INPUTS)
    table = KeyedTable(
        workspace.tables / "feed_health",
        aggregate_weekly_health(lines).schema,
        WEEK_KEY,
    )
    writer = partial(weekly_health_writer, table=table)
    replay_tables([lines], writer, workspace.streams / "feed_health", deliveries)
    return table.read()


def merge_latest_player_stats(base: DataFrame, advanced: DataFrame) -> DataFrame:
    """Merge the latest base and advanced per-game playoff stats for each player and season.

    This uses an aggregation instead of a stream-stream join, so the state holds one row per key and
    side. A join would retain every fetched version and emit every matching pair.
    """
    key = PLAYER_SEASON_KEY
    base, advanced = (
        drop_rank_columns(filter_per_game(df, PLAYOFFS)) for df in (base, advanced)
    )
    base_value_columns = [name for name in base.columns if name not in key]
    advanced_only_columns = [
        name for name in advanced.columns if name not in base.columns
    ]
    unioned_df = union_by_name(
        [
            base.select(*key, F.struct(*base_value_columns).alias("base")),
            advanced.select(
                *key, F.struct(*advanced_only_columns, "fetched_at").alias("advanced")
            ),
        ]
    )
    sides = ("base", "advanced")
    return (
        unioned_df.groupBy(*key)
        .agg(*(F.max_by(side, f"{side}.fetched_at").alias(side) for side in sides))
        .dropna(subset=sides)
        .select(*key, "base.*", *(f"advanced.{name}" for name in advanced_only_columns))
        .select(*base.columns, *advanced_only_columns)
    )


def merged_players_writer(
    base: DataFrame, advanced: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts the results of ``merge_latest_player_stats`` into ``table``."""
    return upsert_writer(merge_latest_player_stats(base, advanced), table)


def stream_merge_player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Merge the per-game and advanced player feeds, regardless of arrival order."""
    tables = SourceTables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    source_dfs = [
        tables.read("player_base_stats"),
        tables.read("player_advanced_stats"),
    ]
    schema = merge_latest_player_stats(*source_dfs).schema
    table = KeyedTable(
        workspace.tables / "live_player_stats", schema, PLAYER_SEASON_KEY
    )
    writer = partial(merged_players_writer, table=table)
    replay_tables(
        source_dfs, writer, workspace.streams / "live_player_stats", deliveries
    )
    return table.read()
