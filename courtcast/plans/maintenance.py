"""Incremental updates of stored tables from new and corrected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.literals import array_literal
from courtcast.functions.metrics import METRIC_INPUTS, METRICS
from courtcast.operators.features import build_regular_features
from courtcast.operators.history import build_version_history
from courtcast.operators.ranking import latest_per_key
from courtcast.schemas import PLAYER_GAME_KEY, TEAM_PHASE_KEY
from courtcast.sources.batch_tables import NUM_BUCKETS, HashBuckets, KeyedTable
from courtcast.sources.folders import Folder
from courtcast.sources.parquet import read_parquet, overwrite_partitions, write_parquet
from courtcast.sources.tables import SourceTables
from courtcast.sources.workspace import Workspace

# Day-of-month range in which each batch was fetched. Batches are out of order and one is replayed.
_BATCH_DAY_RANGES = ((21, 31), (1, 10), (11, 20), (21, 31))
_PARTITION_COLUMNS = ["season", "season_type"]


def upsert_player_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_day_ranges: Sequence[tuple[int, int]] = _BATCH_DAY_RANGES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert batches of player game logs into a table, keeping the latest record per key."""
    game_logs = SourceTables(spark, data_dir).read("player_game_logs")
    folder = Workspace(spark, output_dir).tables / "current_lines"
    table = KeyedTable(
        folder, game_logs.schema, PLAYER_GAME_KEY, HashBuckets("game_id", buckets)
    )
    for first_day, last_day in batch_day_ranges:
        batch = game_logs.filter(
            F.dayofmonth("fetched_at").between(first_day, last_day)
        )
        table.merge_newer(batch)
    return table.read(seldom_replaced=True)


def _build_feature_rows(team_stats: DataFrame) -> DataFrame:
    return build_regular_features(
        team_stats, [*TEAM_PHASE_KEY, "team_name", "fetched_at"]
    )


def build_team_features(team_stats: DataFrame, table: Folder) -> None:
    """Write the metrics of each team's latest record, partitioned by season and season type."""
    latest_df = latest_per_key(_build_feature_rows(team_stats), TEAM_PHASE_KEY)
    write_parquet(
        latest_df.withColumn("rewritten", F.lit(False)), table, _PARTITION_COLUMNS
    )


def refresh_team_features(team_stats: DataFrame, table: Folder) -> DataFrame:
    """Upsert new records into the feature table, reading and overwriting only affected partitions.

    Returns the full table, where ``rewritten`` marks partitions refreshed since the initial build.
    """
    updates_df = _build_feature_rows(team_stats).withColumn("rewritten", F.lit(True))
    # Only literals guarantee partition pruning. Collects one value per partition to overwrite.
    partitions = array_literal(
        team_stats.select(*_PARTITION_COLUMNS).distinct().collect(), "array<string>"
    )
    is_affected = F.array_contains(partitions, F.array(*_PARTITION_COLUMNS))
    existing_df = read_parquet(table, updates_df.schema, _PARTITION_COLUMNS).filter(
        is_affected
    )
    latest_df = latest_per_key(existing_df.unionByName(updates_df), TEAM_PHASE_KEY)
    overwrite_partitions(
        latest_df.withColumn("rewritten", F.lit(True)), table, _PARTITION_COLUMNS
    )
    return read_parquet(table, updates_df.schema, _PARTITION_COLUMNS)


def refresh_changed_seasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: str = "2024-06-25 00:00:00",
) -> DataFrame:
    """Build the team features as of ``built_at``, then refresh them with all later records."""
    team_stats = SourceTables(spark, data_dir).team_seasons()
    table = Workspace(spark, output_dir).tables / "team_features"
    is_before_cutoff = F.col("fetched_at") < F.lit(built_at).cast("timestamp_ntz")
    build_team_features(team_stats.filter(is_before_cutoff), table)
    refreshed_df = refresh_team_features(team_stats.filter(~is_before_cutoff), table)
    return refreshed_df.select(*TEAM_PHASE_KEY, "team_name", *METRICS, "rewritten")


def team_stat_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history (SCD Type 2) of the statistics used for labels and metrics."""
    team_stats = SourceTables(spark, data_dir).read("team_season_stats")
    history = build_version_history(
        team_stats, [*TEAM_PHASE_KEY, "per_mode"], ["w", *METRIC_INPUTS]
    )
    return write_parquet(
        history, Workspace(spark, output_dir).tables / "team_stat_revisions"
    )
